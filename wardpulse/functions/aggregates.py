"""Aggregation helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Return the sum of ``column`` over rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def min_if(condition: Column, column: str) -> Column:
    """Return the minimum of ``column`` over rows matching ``condition``, or null if none match."""
    return F.min(F.when(condition, F.col(column)))


def max_if(condition: Column, column: str) -> Column:
    """Return the maximum of ``column`` over rows matching ``condition``, or null if none match."""
    return F.max(F.when(condition, F.col(column)))
