"""Deterministic range partitioning by id, with roughly equal bytes per partition.

Spark's built-in range partitioning samples randomly, so its boundaries differ between runs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 16
MAX_RANGES = 200_000


def sample_range_boundaries(sizes: DataFrame, range_bytes: int) -> np.ndarray:
    """Return the lower bound of each id range, ascending, given rows of ``id`` and ``size``.

    Rows are sampled by id hash, weighted by size, and every sixteenth sampled id starts a range.
    Ranges are widened to stay within ``MAX_RANGES``, which limits the data collected to the driver.
    """
    sizes = sizes.filter(F.col("id").isNotNull())
    min_id, total_bytes = sizes.agg(F.min("id"), F.sum("size")).first()
    if min_id is None:
        return np.zeros(1, np.int64)
    bytes_per_sample = (
        max(range_bytes, total_bytes // MAX_RANGES) // SAMPLES_PER_RANGE + 1
    )
    sampled = sizes.filter(
        F.pmod(F.xxhash64("id"), F.lit(bytes_per_sample)) < F.col("size")
    )
    ids = np.union1d(sampled.select("id").toArrow()["id"].to_numpy(), [min_id])
    return ids[::SAMPLES_PER_RANGE]


def range_partition_id(
    ids: Column, boundaries: np.ndarray, side: str = "right"
) -> Column:
    """Return the range partition index of each id, treating null as the minimum id.

    With ``side="left"``, an id equal to a boundary gets the previous index.
    """

    def find_partition(values: pa.Array) -> pa.Array:
        filled_ids = values.fill_null(int(boundaries[0])).to_numpy()
        return pa.array(np.searchsorted(boundaries, filled_ids, side) - 1, pa.int32())

    return F.arrow_udf(find_partition, "int")(ids)
