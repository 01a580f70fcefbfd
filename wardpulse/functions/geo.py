"""Expressions for coordinates in degrees and zone bounding boxes (min inclusive, max exclusive)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(lat: str = "incident_lat", lon: str = "incident_lon") -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def has_known_location(lat: str = "incident_lat", lon: str = "incident_lon") -> Column:
    """Return whether the coordinates are valid and not (0, 0), the sentinel for unknown."""
    return is_valid_coordinate(lat, lon) & ((F.col(lat) != 0) | (F.col(lon) != 0))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null, since JSON can't represent them."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def box_has_area() -> Column:
    """Return whether the row's bounding box has min < max on both axes."""
    return (F.col("lat_min") < F.col("lat_max")) & (F.col("lon_min") < F.col("lon_max"))


def box_holds(box: Column) -> Column:
    """Return whether ``box`` contains the incident location."""
    lat = F.col("incident_lat")
    lon = F.col("incident_lon")
    return (
        (box.lat_min <= lat)
        & (lat < box.lat_max)
        & (box.lon_min <= lon)
        & (lon < box.lon_max)
    )


def distance_to_box(box: Column) -> Column:
    """Return the shortest Euclidean distance in degrees from the incident location to ``box``."""
    lat = F.col("incident_lat")
    lon = F.col("incident_lon")
    dlat = F.greatest(box.lat_min - lat, lat - box.lat_max, F.lit(0.0))
    dlon = F.greatest(box.lon_min - lon, lon - box.lon_max, F.lit(0.0))
    return F.sqrt(dlat * dlat + dlon * dlon)


def axis_overlap(box: Column, other: Column, axis: str) -> Column:
    """Return the overlap of two boxes on the ``lat`` or ``lon`` axis; negative for a gap."""
    min_field = f"{axis}_min"
    max_field = f"{axis}_max"
    return F.least(box[max_field], other[max_field]) - F.greatest(
        box[min_field], other[min_field]
    )


def great_circle_metres(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two structs with ``lat`` and ``lon`` fields."""
    lat_term = F.sin(F.radians(destination.lat - origin.lat) / 2)
    lon_term = F.sin(F.radians(destination.lon - origin.lon) / 2)
    cos_lat_product = F.cos(F.radians(origin.lat)) * F.cos(F.radians(destination.lat))
    haversine = F.least(
        lat_term * lat_term + cos_lat_product * lon_term * lon_term, F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine))


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the incident location on a square grid."""
    return [
        F.floor(F.col("incident_lat") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("incident_lon") * cells_per_degree).alias("cell_x"),
    ]
