"""Geospatial analytics: heatmaps, hotspots, incident locations, nearby events and crew bases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_columns
from wardpulse.functions.geo import box_holds, has_known_location, grid_cell
from wardpulse.functions.payload import ACTIVE
from wardpulse.functions.rules import is_new
from wardpulse.functions.time import MINUTE, parse_instant
from wardpulse.operators.clusters import cluster
from wardpulse.operators.components import with_component
from wardpulse.operators.joins import Lookup
from wardpulse.operators.medians import geometric_medians
from wardpulse.operators.neighbours import SearchRadius, nearby
from wardpulse.operators.spatial import ZoneGrid
from wardpulse.schemas import POSITION
from wardpulse.session import materialize
from wardpulse.sources.tables import read_table

HEATMAP_CELLS_PER_DEGREE = (10, 100, 1000)

HOTSPOT_CELLS_PER_DEGREE = 1000
MIN_HOTSPOT_INCIDENTS = 3

NEARBY_RADIUS = SearchRadius(metres=2_000.0, duration=30 * MINUTE)

BASES_PER_DISTRICT = 3
BASE_TOLERANCE_DEGREES = 0.0004


def _located_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reports").filter(
        is_new() & has_known_location()
    )


def report_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of opening reports at three zoom levels, with the top type per cell."""
    tile_keys = ["cells_per_degree", "cell_y", "cell_x"]
    reports = (
        _located_openings(spark, data_dir)
        .withColumn(
            "cells_per_degree", F.explode(F.lit(list(HEATMAP_CELLS_PER_DEGREE)))
        )
        .select(
            "cells_per_degree",
            *grid_cell(F.col("cells_per_degree")),
            "incident_id",
            "type",
        )
    )
    counts = reports.groupBy(*tile_keys).agg(
        F.count("*").alias("report_count"),
        F.count_distinct("incident_id").alias("incident_count"),
    )
    top_types = (
        reports.filter(F.col("type").isNotNull())
        .groupBy(*tile_keys, "type")
        .count()
        .groupBy(*tile_keys)
        .agg(F.min(F.struct(-F.col("count"), "type"))["type"].alias("top_type"))
    )
    return counts.join(top_types, tile_keys, "left")


def report_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots: connected components of grid cells with several distinct incidents each."""
    # Cell ids are row-major, with a stride large enough that adjacency never wraps across rows.
    stride = 1000 * HOTSPOT_CELLS_PER_DEGREE
    cell_incidents = materialize(
        _located_openings(spark, data_dir)
        .filter(F.col("incident_id").isNotNull())
        .groupBy(*grid_cell(HOTSPOT_CELLS_PER_DEGREE), "incident_id")
        .agg(F.count("*").alias("report_count"), *sum_columns(*POSITION))
        .withColumn("cell", F.col("cell_y") * stride + F.col("cell_x"))
    )
    dense_cells = materialize(
        cell_incidents.groupBy("cell", "cell_y", "cell_x")
        .agg(F.count("*").alias("incidents"), *sum_columns("report_count", *POSITION))
        .filter(F.col("incidents") >= MIN_HOTSPOT_INCIDENTS)
    )
    neighbours = F.array(
        *[F.col("cell") + step for step in (1, stride - 1, stride, stride + 1)]
    )
    edges = dense_cells.select(
        F.col("cell").alias("a"), F.explode(neighbours).alias("b")
    ).join(dense_cells.select(F.col("cell").alias("b")), "b", "semi")
    cell_lookup = Lookup(with_component(dense_cells, "cell", edges), ["cell"])
    incident_counts = (
        cell_lookup.join(cell_incidents.select("cell", "incident_id"))
        .groupBy("component")
        .agg(F.count_distinct("incident_id").alias("incident_count"))
    )
    hotspots = cell_lookup.rows.groupBy("component").agg(
        *[F.min_by(axis, "cell").alias(axis) for axis in ("cell_y", "cell_x")],
        F.count("*").alias("cell_count"),
        *sum_columns("report_count", *POSITION),
    )
    return hotspots.join(incident_counts, "component").select(
        "cell_y",
        "cell_x",
        "cell_count",
        "report_count",
        "incident_count",
        (F.col("incident_lat") / F.col("report_count")).alias("lat_avg"),
        (F.col("incident_lon") / F.col("report_count")).alias("lon_avg"),
    )


def incident_median_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each incident at the geometric median of its reports, which is robust to outliers."""
    points = (
        read_table(spark, data_dir, "reports")
        .filter(F.col("incident_id").isNotNull() & has_known_location())
        .select("incident_id", *POSITION)
        .toDF("incident_id", "lat", "lon")
    )
    medians = geometric_medians(points, "incident_id")
    return medians.withColumnRenamed("mean_distance", "mean_distance_deg")


def nearby_active_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active event in the API's store, find others in the same category within 2 km and
    30 minutes, regardless of zone boundaries."""
    start_micros = F.unix_micros(parse_instant("start_ts_utc"))
    events = (
        read_table(spark, data_dir, "api_incidents")
        .filter((F.col("status") == ACTIVE) & has_known_location("lat", "lon"))
        .select(
            F.col("event_id").alias("id"),
            "category",
            start_micros.alias("t"),
            "lat",
            "lon",
        )
        .filter(F.col("t").isNotNull())
    )
    return nearby(events, NEARBY_RADIUS).select(
        F.col("id").alias("event_id"),
        "near_count",
        F.col("nearest.id").alias("nearest_event_id"),
        F.col("nearest.metres").alias("nearest_metres"),
    )


def crew_base_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to three crew bases per district by clustering reported incident positions.

    Only positions that fall inside their reported district are used.
    """
    reports = (
        read_table(spark, data_dir, "reports")
        .filter(is_new())
        .select("district", *POSITION)
    )
    box = F.col("box")
    points = materialize(
        ZoneGrid(read_table(spark, data_dir, "zones"))
        .summarize(
            reports.dropna().distinct(),
            box_holds(box) & (box.district == F.col("district")),
            F.count(box).alias("holders"),
        )
        .filter(F.col("holders") > 0)
        .drop("holders")
        .toDF("district", "lat", "lon")
    )
    return cluster(
        points, "district", BASES_PER_DISTRICT, BASE_TOLERANCE_DEGREES
    ).select(
        "district",
        F.col("centre_no").alias("base_no"),
        F.col("centre.lat").alias("base_lat"),
        F.col("centre.lon").alias("base_lon"),
        "point_count",
        "squared_error",
    )
