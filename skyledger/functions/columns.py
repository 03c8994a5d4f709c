"""Helpers for building and aliasing column expressions."""

import operator
from collections.abc import Callable, Mapping
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping with its key, preserving order."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def built_once(build: Callable[[], list[Column]]) -> Callable[[], list[Column]]:
    """Memoize a constant projection per SparkContext, since building one takes hundreds of JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return lambda: cached_build(SparkContext.getOrCreate())


def all_not_null(*column_names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet reader."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in column_names])


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(count: ColumnOrName) -> Column:
    """Replace a null count with zero, e.g. after an outer join or a sum over no rows."""
    return F.coalesce(count, F.lit(0))
