"""Helpers to avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer doesn't inline it downstream."""
    return F.explode(F.array(value))


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per SparkContext.

    Without caching, building a large expression takes hundreds of JVM calls in every micro-batch.
    """

    @cache
    def cached_build(context: SparkContext, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
