"""Handle data skew by processing keys that are too large for one task separately.

Most keys are small and are cheapest to process within a single task. Only hot keys incur the
overhead of being distributed across the cluster.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.operators.joins import Lookup
from wardpulse.session import get_max_rows_per_task

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The values of ``keys`` whose row count in ``df`` exceeds the per-task limit."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        counts = df.groupBy(*keys).count()
        self._keys = keys
        self._hot = Lookup(
            counts.filter(F.col("count") > get_max_rows_per_task(df.sparkSession)), keys
        )
        self.exist = not self._hot.is_empty

    def apply(
        self, df: DataFrame, gathering: Transform, spreading: Transform
    ) -> DataFrame:
        """Apply ``spreading`` to hot-key rows and ``gathering`` to the rest, then union them."""
        if not self.exist:
            return gathering(df)
        regular, hot = (self._hot.join(df, how) for how in ("anti", "semi"))
        return gathering(regular).unionByName(spreading(hot))

    def with_totals(self, df: DataFrame, **totals: Column) -> DataFrame:
        """Add per-key numeric aggregates to every row."""
        key_window = Window.partitionBy(*self._keys)

        def add_via_window(subset: DataFrame) -> DataFrame:
            return subset.withColumns(
                {name: agg.over(key_window) for name, agg in totals.items()}
            )

        def add_via_join(subset: DataFrame) -> DataFrame:
            measures = [agg.alias(name) for name, agg in totals.items()]
            return self._hot.rejoin(subset)(subset.groupBy(*self._keys).agg(*measures))

        return self.apply(df, add_via_window, add_via_join)
