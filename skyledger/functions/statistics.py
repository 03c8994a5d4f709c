"""Statistical aggregates that return null when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(name: str) -> Column:
    """Check whether a column has multiple distinct values, avoiding the floating-point error of a variance check."""
    return F.min(name) < F.max(name)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two non-null columns. Spark's `corr` raises on constant input in ANSI mode."""
    return F.when(
        varies(x) & varies(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
