"""Null-safe joins for skewed data, where one key may account for a third of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wardpulse.session import (
    get_broadcast_threshold,
    materialize,
    get_max_rows_per_task,
)

# Any key beyond this limit holds under 1/MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on null-safe ``keys`` and an optional ``condition``."""
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(aliases), reduce(and_, predicates), how)
    return joined.drop(*aliases.values())


class SaltedFacts:
    """A large fact table with precomputed hot keys, which joins salt across multiple tasks.

    Only lookup rows for hot keys are replicated. The salt is derived from a fact row's content and
    input partition, never from row order, so exact duplicates are distributed too and a retried
    task sends each row to the same partition.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self._facts, self._keys = facts, keys
        self._hot = materialize(
            facts.groupBy(F.xxhash64(*keys).alias("_hot"))
            .agg(
                F.ceil(F.count("*") / get_max_rows_per_task(facts.sparkSession)).alias(
                    "_splits"
                )
            )
            .filter(F.col("_splits") > 1)
            .orderBy(F.desc("_splits"), "_hot")
            .limit(MAX_HOT_KEYS)
        )
        self._is_even = self._hot.isEmpty()

    def join(
        self, lookup: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join the facts (left) to ``lookup`` (right) with ``null_safe_join`` semantics."""
        facts, keys = self._facts, self._keys
        if self._is_even:
            return null_safe_join(facts, lookup, keys, how, condition)
        num_buckets = F.least(F.coalesce("_splits", F.lit(1)), F.lit(MAX_SALT_BUCKETS))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(
                F.broadcast(self._hot), F.xxhash64(*keys) == F.col("_hot"), "left"
            )
            return joined.withColumn("_salt", salt).drop("_hot", "_splits")

        salted = add_salt(
            facts,
            F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), num_buckets),
        )
        replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        return null_safe_join(
            salted, replicated, [*keys, "_salt"], how, condition
        ).drop("_salt")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` on two large tables, salting the hot keys of ``facts``."""
    return SaltedFacts(facts, keys).join(lookup, how, condition)


def _bytes_in_memory(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = [
            _bytes_in_memory(value[field.name], field.dataType) for field in data_type
        ]
        return reduce(add, field_sizes, F.lit(16))
    if isinstance(data_type, ArrayType):
        element_sizes = F.transform(
            value, lambda x: _bytes_in_memory(x, data_type.elementType)
        )
        return (
            F.coalesce(
                F.aggregate(element_sizes, F.lit(0), lambda a, b: a + b), F.lit(0)
            )
            + 16
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    return F.lit(8)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` when broadcast. Returns 0 if it is empty."""
    return df.agg(F.sum(_bytes_in_memory(F.struct("*"), df.schema))).first()[0] or 0


class Lookup:
    """A materialized lookup table with few rows per key, for joining to large skewed tables.

    Uses a broadcast join if its estimated size is below the threshold, otherwise a salted join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = materialize(df)
        self.keys = keys
        size_bytes = estimate_size_bytes(self.rows)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes < get_broadcast_threshold(df.sparkSession)

    def join(
        self, facts: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``facts`` (left) to this table (right) with ``null_safe_join`` semantics."""
        if self.is_small:
            return null_safe_join(
                facts, F.broadcast(self.rows), self.keys, how, condition
            )
        return salted_join(facts, self.rows, self.keys, how, condition)

    def rejoin(self, facts: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins ``facts`` to new numeric values for this table's keys.

        The join strategy and hot keys are determined once, for loops that update the values.
        """
        if self.is_small:
            return lambda df: null_safe_join(facts, F.broadcast(df), self.keys)
        return SaltedFacts(facts, self.keys).join
