"""Per-group k-means for many groups of points, any of which may be very large.

Each group's points are aggregated into a grid over its bounding box, and the initial centres are
computed from the weighted cell means. Lloyd's algorithm then runs as aggregations over the original
points until the centres converge.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardpulse.operators.joins import Lookup
from wardpulse.schemas import DOUBLE, schema_of
from wardpulse.session import materialize

SEEDING_GRID_SIZE = 32
SEEDING_RESTARTS = 12
MAX_ITERATIONS = 200

_POINT_SCHEMA = schema_of(lat=DOUBLE, lon=DOUBLE)
_EXACT_DECIMAL_TYPE = "decimal(28, 16)"


def seed_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the best centres of several weighted k-means++ restarts, as complex numbers."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)

    def squared_distances() -> np.ndarray:
        return np.abs(points - centres[:, :, None]) ** 2

    centres = rng.choice(points, (SEEDING_RESTARTS, 1), p=weights / weights.sum())
    for _ in range(k - 1):
        sampling_weights = weights * squared_distances().min(axis=1)
        sampled = (
            sampling_weights / rng.exponential(size=sampling_weights.shape)
        ).argmax(axis=1)
        centres = np.column_stack([centres, points[sampled]])
    for _ in range(MAX_ITERATIONS):
        membership = weights * (
            squared_distances().argmin(axis=1)[:, None, :] == np.arange(k)[:, None]
        )
        sizes = membership.sum(axis=2)
        means = np.where(
            sizes > 0, (membership * points).sum(axis=2) / np.maximum(sizes, 1), centres
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres[(squared_distances().min(axis=1) @ weights).argmin()]


def _cells(points: DataFrame, key: str) -> DataFrame:
    """Return the mean position and point count (``weight``) of each cell in each group's grid."""
    low, high = (
        F.struct(*[agg(a).alias(a) for a in _POINT_SCHEMA.names])
        for agg in (F.min, F.max)
    )
    extents = Lookup(
        points.groupBy(key).agg(low.alias("low"), high.alias("high")), [key]
    )

    def cell_index(axis: str) -> Column:
        axis_min = F.col("low")[axis]
        axis_max = F.col("high")[axis]
        return F.floor(
            F.try_divide(F.col(axis) - axis_min, axis_max - axis_min)
            * SEEDING_GRID_SIZE
        )

    # Decimal addition is exact, which keeps the means deterministic across runs.
    means = [
        F.avg(F.col(axis).try_cast(_EXACT_DECIMAL_TYPE)).cast(DOUBLE).alias(axis)
        for axis in _POINT_SCHEMA.names
    ]
    cells = extents.join(points).groupBy(key, *map(cell_index, _POINT_SCHEMA.names))
    return cells.agg(*means, F.count("*").alias("weight"))


def _initial_centres(points: DataFrame, key: str, k: int) -> DataFrame:
    @F.arrow_udf(ArrayType(_POINT_SCHEMA))
    def seed(groups: pa.Array) -> pa.Array:
        lat, lon, weight = (
            field.fill_null(0).to_numpy() for field in groups.flatten().flatten()
        )
        offsets = np.cumsum(groups.value_lengths().to_numpy())[:-1]
        per_group = zip(np.split(lat + 1j * lon, offsets), np.split(weight, offsets))
        return pa.array(
            [
                [{"lat": c.real, "lon": c.imag} for c in seed_centres(*group, k)]
                for group in per_group
            ]
        )

    cells = F.sort_array(F.collect_list(F.struct("lat", "lon", "weight")))
    target_count = F.least(F.sum("weight"), F.lit(k)).alias("wanted")
    return (
        _cells(points, key).groupBy(key).agg(target_count, seed(cells).alias("centres"))
    )


def _squared_distance(a: Column, b: Column) -> Column:
    return F.pow(a.lat - b.lat, 2) + F.pow(a.lon - b.lon, 2)


def _assign_to_centres(
    points: DataFrame, key: str, k: int, candidates: Lookup
) -> DataFrame:
    """Assign points to the nearest centre; return each non-empty cluster's size, error and mean."""
    point = F.struct("lat", "lon")
    centre_no = F.col("nearest.centre_no")
    centre_errors = [
        F.when(
            F.size("centres") > index,
            F.struct(
                _squared_distance(point, F.get("centres", index)).alias("error"),
                F.lit(index + 1).alias("centre_no"),
            ),
        )
        for index in range(k)
    ]
    return (
        candidates.join(points)
        .withColumn("nearest", F.array_min(F.array(*centre_errors)))
        .groupBy(
            key, "wanted", centre_no, F.get("centres", centre_no - 1).alias("centre")
        )
        .agg(
            F.count("*").alias("point_count"),
            F.sum("nearest.error").alias("squared_error"),
            F.struct(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).alias(
                "mean"
            ),
            F.max(F.struct("nearest.error", point.alias("point"))).alias("farthest"),
        )
    )


def cluster(points: DataFrame, key: str, k: int, tolerance: float) -> DataFrame:
    """Cluster distinct ``lat``/``lon`` points into at most ``k`` clusters per ``key``.

    Returns each ``centre`` with its ``centre_no`` (ordered by position) and the ``point_count`` and
    ``squared_error`` of its assigned points. Each centre is within ``tolerance`` of their mean.
    """
    key_window = Window.partitionBy(key)
    shift = F.sqrt(_squared_distance(F.col("centre"), F.col("mean")))
    is_converged = F.count_if(shift <= tolerance).over(key_window) == F.col("wanted")
    # Reseed an empty cluster at the point farthest from its assigned centre.
    reseed_point = F.when(F.count("*") < F.col("wanted"), F.max("farthest")["point"])
    new_centres = F.array_compact(F.array_append(F.collect_list("mean"), reseed_point))

    centres = _initial_centres(points, key, k)
    converged = []
    for _ in range(MAX_ITERATIONS):
        candidates = Lookup(
            centres.withColumn("centres", F.sort_array("centres")), [key]
        )
        clusters = materialize(
            _assign_to_centres(points, key, k, candidates).withColumn(
                "settled", is_converged
            )
        )
        converged.append(clusters.filter("settled"))
        unconverged = clusters.filter(~F.col("settled"))
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged).select(
                key, "centre_no", "centre", "point_count", "squared_error"
            )
        centres = unconverged.groupBy(key, "wanted").agg(new_centres.alias("centres"))
    raise RuntimeError(
        f"Some clusters were not settled after {MAX_ITERATIONS} iterations"
    )
