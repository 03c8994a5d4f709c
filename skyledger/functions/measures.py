"""Aggregates over staged flights, and the ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.aviation import is_cancelled, is_delayed
from skyledger.functions.columns import ColumnOrName, as_column


def delay_measures(*measure_names: str) -> list[Column]:
    """Return the requested delay aggregates. Null delays are ignored; early arrivals count towards the mean."""
    measures = {
        "total_flights": F.count("*"),
        "cancelled_flights": F.count_if(is_cancelled()),
        "delayed_flights": F.count_if(is_delayed()),
        "avg_delay_minutes": F.avg("arr_delay_minutes"),
        "max_delay_minutes": F.max("arr_delay_minutes"),
        "delay_sum": F.sum("arr_delay_minutes"),
        "delay_count": F.count("arr_delay_minutes"),
    }
    return [measures[name].alias(name) for name in measure_names]


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial aggregates."""
    return [F.sum(name).alias(name) for name in column_names]


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate non-null values into a weighted mean, returning null if there are none."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(
        F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight))
    )
