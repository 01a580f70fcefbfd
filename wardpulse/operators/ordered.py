"""Running aggregates over window partitions too large for one task.

A window function sorts each of its partitions in a single task. Here rows are range-partitioned
into chunks of roughly equal size, windows run within each chunk, and only per-chunk totals are
exchanged between chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardpulse.operators.joins import null_safe_join
from wardpulse.session import materialize

CHUNK = "_chunk"


def preceding(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class RangeChunks:
    """Range-partitioned rows with a ``CHUNK`` id that is non-decreasing in ``order``.

    There is one chunk per shuffle partition. Range partitioning samples its boundaries
    nondeterministically, so chunk ids are materialized before use.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]):
        partitioned = df.repartitionByRange(*order)
        self.rows = materialize(partitioned.withColumn(CHUNK, F.spark_partition_id()))
        self.count = max(self.rows.rdd.getNumPartitions(), 1)

    def one_per_task(self) -> DataFrame:
        """Repartition to one ``CHUNK`` per task for windowing, avoiding hash partition collisions."""
        return self.rows.repartitionById(self.count, CHUNK)


def _carried(
    totals: DataFrame, keys: Sequence[str], agg_funcs: Mapping[str, Callable]
) -> DataFrame:
    """Compute each key's carry-over into a chunk from the ``totals`` of its preceding chunks.

    Only one key can span a chunk boundary, so the result has at most one row per chunk.
    """
    window = preceding(Window.partitionBy(*keys).orderBy(CHUNK))
    prior_totals = F.struct(
        *[agg(name).over(window).alias(name) for name, agg in agg_funcs.items()]
    )
    carry_over = F.when(F.count("*").over(window) > 0, prior_totals).alias("_carried")
    return totals.select(*keys, CHUNK, carry_over).filter(F.col("_carried").isNotNull())


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows with the same ``keys``.

    ``order`` must have no ties within a key. For a key's first row, sums are 0 and maxima are null.
    """
    sums, maxima = sums or {}, maxima or {}
    values = {**sums, **maxima}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    chunks = RangeChunks(df, [*keys, *order])

    window = preceding(Window.partitionBy(*keys, CHUNK).orderBy(*order))
    partials = {
        name: [agg(values[name]).over(window)] for name, agg in agg_funcs.items()
    }
    chunked = chunks.one_per_task()
    if chunks.count > 1:
        totals = chunks.rows.groupBy(*keys, CHUNK).agg(
            *[agg(values[name]).alias(name) for name, agg in agg_funcs.items()]
        )
        carry_over = F.broadcast(_carried(totals, keys, agg_funcs))
        chunked = null_safe_join(chunked, carry_over, [*keys, CHUNK], "left")
        partials = {
            name: [*in_chunk, F.col("_carried")[name]]
            for name, in_chunk in partials.items()
        }

    def merge_partials(name: str) -> Column:
        if name in maxima:
            return reduce(F.greatest, partials[name])
        return sum(F.coalesce(partial, F.lit(0)) for partial in partials[name])

    return chunked.select(
        *df.columns, *[merge_partials(name).alias(name) for name in agg_funcs]
    )
