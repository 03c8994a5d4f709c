"""Forecast next-day hourly traffic at each monitored airport from its daily seasonality."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import zero_if_null
from skyledger.functions.times import HOUR, from_epoch, period_number, to_epoch
from skyledger.plans.congestion import timed_airport_positions

_HOURS_PER_DAY = 24

# Smoothing weights by hour offset. With only a few days of history, the mean for a single hour is mostly noise.
_SMOOTHING_WEIGHTS = {-1: 1, 0: 2, 1: 1}


def forecast_congestion(positions: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast hourly distinct aircraft counts for the 24 hours from `cutoff`, a naive UTC datetime on the hour.

    The forecast is the airport's smoothed mean count for that hour of day before the cutoff. The output also includes
    the actual count and a baseline, the mean over all historical hours. Hours without positions count as 0.
    """
    cutoff_epoch = int(cutoff.replace(tzinfo=UTC).timestamp())
    offset = F.col("offset")
    aircraft_count = F.col("aircraft")
    hourly_counts = (
        timed_airport_positions(positions)
        .groupBy(
            "airport_iata",
            period_number(to_epoch("position_timestamp") - cutoff_epoch, HOUR).alias(
                "offset"
            ),
        )
        .agg(F.count_distinct("icao24").alias("aircraft"))
        .filter(offset < _HOURS_PER_DAY)
    )
    by_hour_of_day = hourly_counts.groupBy(
        "airport_iata", F.pmod(offset, F.lit(_HOURS_PER_DAY)).alias("hour")
    ).agg(
        F.sum(F.when(offset < 0, aircraft_count)).alias("past"),
        F.sum(F.when(offset >= 0, aircraft_count)).alias("actual"),
        F.min(offset).alias("first_offset"),
    )
    profiles = by_hour_of_day.groupBy("airport_iata").agg(
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.struct("past", "actual")))
        ).alias("profile"),
        F.sum("past").alias("past"),
        (-F.min("first_offset")).alias("history_hours"),
    )

    def count_samples(hour: Column) -> Column:
        return period_number(F.col("history_hours") + hour, _HOURS_PER_DAY)

    def get_aircraft_count(hour: Column, field: str) -> Column:
        return zero_if_null(F.try_element_at("profile", hour)[field])

    hour = F.col("hour")
    kernel = [
        (F.pmod(hour + shift, F.lit(_HOURS_PER_DAY)), weight)
        for shift, weight in _SMOOTHING_WEIGHTS.items()
    ]
    weighted_sum = sum(
        weight * get_aircraft_count(kernel_hour, "past")
        for kernel_hour, weight in kernel
    )
    total_weight = sum(
        weight * count_samples(kernel_hour) for kernel_hour, weight in kernel
    )
    baseline = F.col("past") / F.col("history_hours")
    return (
        profiles.filter(F.col("history_hours") > 0)
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_HOURS_PER_DAY - 1))),
        )
        .select(
            "airport_iata",
            from_epoch(cutoff_epoch + hour * HOUR).alias("hour_window"),
            get_aircraft_count(hour, "actual").alias("actual_aircraft"),
            baseline.alias("baseline_aircraft"),
            F.coalesce(F.try_divide(weighted_sum, total_weight), baseline).alias(
                "forecast_aircraft"
            ),
        )
    )
