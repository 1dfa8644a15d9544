"""Helpers for combining, aliasing and caching column expressions."""

import operator
from collections.abc import Callable, Hashable, Iterable
from functools import cache, reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. Requires at least one condition."""
    return reduce(operator.and_, conditions)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `groupBy` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a large constant expression, since building each operator requires JVM calls.

    A Column is bound to the JVM that created it, so the cache is keyed by SparkContext.
    """
    cached_build = cache(lambda spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper
