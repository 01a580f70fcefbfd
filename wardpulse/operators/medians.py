"""Geometric medians: the position that minimizes the mean distance to each group's points.

Groups that fit in one task are solved in memory with Weiszfeld's algorithm. Larger groups are
summarized on a polar grid around a candidate position. Replacing points with their cell's centroid
never increases the mean distance, so solving the summary yields either a lower bound that proves
the candidate is within tolerance, or a better candidate.
"""

from functools import partial, reduce
from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.hot_keys import HotKeys
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import DOUBLE, schema_of
from wardpulse.session import materialize

# A median's mean distance is at most (1 + RELATIVE_ERROR) times the optimum, plus ABSOLUTE_ERROR.
RELATIVE_ERROR = 1e-3
ABSOLUTE_ERROR = 1e-6

# Polar grid resolution; fewer than 140,000 cells cover the whole globe.
SECTORS = 256
RINGS_PER_DOUBLING = 16
INNERMOST_RING = ABSOLUTE_ERROR / 10
MAX_PASSES = 30

_MEDIAN_COLUMNS = ("point_count", "median_lat", "median_lon", "mean_distance")
_SOLUTION_SCHEMA = schema_of(
    median_lat=DOUBLE, median_lon=DOUBLE, mean_distance=DOUBLE, floor=DOUBLE
)


def weiszfeld(points: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Solve many groups at once; ``points`` are complex numbers in contiguous groups of ``sizes``.

    Returns one row per group: the median's two coordinates, its mean distance, and a dual lower
    bound on the optimal mean distance. A group converges when the duality gap is within tolerance.
    """
    solutions = np.empty((len(sizes), 4))
    unsolved = np.arange(len(sizes))

    def mean(values: np.ndarray) -> np.ndarray:
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(weights * values, starts) / np.add.reduceat(
            weights, starts
        )

    centres = mean(points)
    while len(unsolved):
        offsets = points - np.repeat(centres, sizes)
        cost = mean(np.abs(offsets))
        tolerance = (RELATIVE_ERROR * cost + ABSOLUTE_ERROR) / 3
        # Clamp the distance to avoid dividing by zero when a point coincides with the centre.
        inv_dist = 1 / np.maximum(np.abs(offsets), np.repeat(tolerance, sizes))
        neg_grad = mean(inv_dist * offsets)
        dual_value = (
            mean(inv_dist * np.abs(offsets) ** 2)
            - (neg_grad.conj() * mean(offsets)).real
        )
        lower_bound = dual_value / (1 + np.abs(neg_grad))
        solutions[unsolved] = np.column_stack(
            [centres.real, centres.imag, cost, lower_bound]
        )

        unconverged = cost - lower_bound > tolerance
        centres = (centres + neg_grad / mean(inv_dist))[unconverged]
        point_mask = np.repeat(unconverged, sizes)
        points, weights = points[point_mask], weights[point_mask]
        sizes, unsolved = sizes[unconverged], unsolved[unconverged]
    return solutions


def _solve_lists(groups: pa.Array) -> pa.Array:
    lat, lon, weight = (field.to_numpy() for field in groups.flatten().flatten())
    solutions = weiszfeld(lat + 1j * lon, weight, groups.value_lengths().to_numpy())
    return pa.StructArray.from_arrays(list(solutions.T), _SOLUTION_SCHEMA.names)


def _solve(weighted_points: Column) -> Column:
    return F.arrow_udf(_solve_lists, _SOLUTION_SCHEMA)(weighted_points)


def _evaluate_candidates(points: DataFrame, key: str, candidates: Lookup) -> DataFrame:
    """Return each candidate's exact mean distance and the ``solution`` of its grid summary."""
    d_lat = F.col("lat") - F.col("median_lat")
    d_lon = F.col("lon") - F.col("median_lon")
    distance = F.sqrt(d_lat * d_lat + d_lon * d_lon)
    ring = F.floor(
        F.log2(F.greatest(distance, F.lit(INNERMOST_RING))) * RINGS_PER_DOUBLING
    )
    sector = F.floor(F.atan2(d_lat, d_lon) * SECTORS / (2 * pi))
    candidate_cols = (key, "median_lat", "median_lon")
    return (
        candidates.join(points)
        .groupBy(*candidate_cols, ring, sector)
        .agg(
            F.struct(F.avg("lat"), F.avg("lon"), F.count("*").alias("weight")).alias(
                "cell"
            ),
            F.sum(distance).alias("distance"),
        )
        .groupBy(*candidate_cols)
        .agg(
            F.sum("cell.weight").alias("point_count"),
            (F.sum("distance") / F.sum("cell.weight")).alias("mean_distance"),
            _solve(F.collect_list("cell")).alias("solution"),
        )
    )


def _solve_in_memory(points: DataFrame, key: str) -> DataFrame:
    all_points = F.sort_array(
        F.collect_list(F.struct("lat", "lon", F.lit(1).alias("weight")))
    )
    return (
        points.groupBy(key)
        .agg(F.count("*").alias("point_count"), _solve(all_points).alias("solution"))
        .select(key, "point_count", "solution.*")
        .select(key, *_MEDIAN_COLUMNS)
    )


def _solve_distributed(points: DataFrame, key: str) -> DataFrame:
    initial = [
        F.percentile_approx(axis, 0.5).alias(f"median_{axis}")
        for axis in ("lat", "lon")
    ]
    candidates = Lookup(points.groupBy(key).agg(*initial), [key])
    medians = []
    threshold = F.col("solution.floor") * (1 + RELATIVE_ERROR) + ABSOLUTE_ERROR
    is_converged = F.col("mean_distance") <= threshold
    for _ in range(MAX_PASSES):
        evaluated = materialize(_evaluate_candidates(points, key, candidates))
        medians.append(evaluated.filter(is_converged).select(key, *_MEDIAN_COLUMNS))
        refined = evaluated.filter(~is_converged).select(
            key, "solution.median_lat", "solution.median_lon"
        )
        candidates = Lookup(refined, [key])
        if candidates.is_empty:
            return reduce(DataFrame.union, medians)
    raise RuntimeError(f"Some medians were not settled after {MAX_PASSES} passes")


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return ``point_count``, ``median_lat``, ``median_lon`` and the ``mean_distance`` to the
    median for each ``key``. ``lat`` and ``lon`` must be finite."""
    in_memory = partial(_solve_in_memory, key=key)
    distributed = partial(_solve_distributed, key=key)
    return HotKeys(points, [key]).apply(points, in_memory, distributed)
