"""Exact quantiles from a histogram.

Spark's `percentile` holds all distinct values of a group in memory. Counting the values first and accumulating the
counts in a window gives the same results and can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total non-null counts for `quantile` to a histogram with one row per group and value."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    frequency = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    return histogram.withColumns(
        {
            "_values_so_far": F.sum(frequency).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_values": F.sum(frequency).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def quantile(value_col: str, q: float) -> Column:
    """Return an aggregate for the linearly interpolated value at sorted position q * (n - 1); null if n is 0."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_values_so_far") > position, F.col(value_col))).cast(
            "double"
        )

    position = q * (F.col("_values") - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
