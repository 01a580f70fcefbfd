"""Merge closely spaced time spans into longer runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F

from wardpulse.operators.ordered import so_far


def group_runs(
    df: DataFrame, keys: Sequence[str], window: WindowSpec, continues_run: Column
) -> GroupedData:
    """Group rows by ``keys`` and ``run_no``, a 1-based run number within each key.

    A row extends the previous row's run if ``continues_run`` is true. ``window`` is ordered and
    partitioned by ``keys``, so each key is processed in a single task: the input should already
    be bounded per key, such as one row per time slot.
    """
    run_start_flag = F.when(continues_run, 0).otherwise(1)
    numbered = df.withColumn("run_no", run_start_flag).withColumn(
        "run_no", F.sum("run_no").over(so_far(window))
    )
    return numbered.groupBy(*keys, "run_no")
