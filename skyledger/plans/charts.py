"""Dashboard chart metrics, aggregated in Spark so that a page never loads row-level data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.airports import MONITORED_CODES
from skyledger.functions.aviation import is_monitored
from skyledger.functions.columns import zero_if_null
from skyledger.functions.measures import percent, sum_columns, weighted_mean
from skyledger.plans.pairing import copies, count_where


def airport_summary(airport_delay_mart: DataFrame) -> DataFrame:
    """Compute the mean delay and cancellation rate per monitored airport, weighted by flight count."""
    return (
        airport_delay_mart.filter(is_monitored("airport_iata"))
        .groupBy("airport_iata")
        .agg(*_headline_metrics())
    )


def totals(airport_delay_mart: DataFrame) -> DataFrame:
    """Return the front page's headline metrics as exactly one row."""
    return airport_delay_mart.filter(is_monitored("airport_iata")).agg(
        *_headline_metrics()
    )


def delay_by_category(impact: DataFrame) -> DataFrame:
    """Aggregate delay minutes per flight category from the weather impact mart or its pre-aggregated form."""
    delay = F.col("delay_minutes")
    weight = copies(impact)
    by_category = impact.filter(is_monitored("airport_iata")).groupBy("flight_category")
    return by_category.agg(
        F.sum(weight).alias("row_count"),
        count_where(impact, delay.isNotNull()).alias("rows_with_delay"),
        F.sum(delay * weight).alias("total_delay_minutes"),
        weighted_mean(delay, weight).alias("avg_delay_minutes"),
    )


def severity_by_airport(impact: DataFrame) -> DataFrame:
    """Compute mean weather severity per monitored airport from the weather impact mart or its pre-aggregated form."""
    rank = F.col("weather_severity_rank")
    weight = copies(impact)
    by_airport = impact.filter(is_monitored("airport_iata")).groupBy("airport_iata")
    return by_airport.agg(
        F.sum(weight).alias("row_count"),
        count_where(impact, rank.isNotNull()).alias("ranked_rows"),
        weighted_mean(rank, weight).alias("avg_severity_rank"),
    )


def aircraft_by_airport(congestion_mart: DataFrame) -> DataFrame:
    """Sum the hourly tracked, airborne and on-ground aircraft counts per airport, and include the hourly peak."""
    return congestion_mart.groupBy("airport_iata").agg(
        *sum_columns("aircraft_count", "aircraft_airborne", "aircraft_on_ground"),
        F.max("aircraft_count").alias("peak_aircraft_count"),
    )


def congestion_series(congestion_mart: DataFrame) -> DataFrame:
    """Pivot hourly aircraft counts to one column per monitored airport, oldest first. Missing counts are null."""
    airport_columns = [
        F.sum(F.when(F.col("airport_iata") == code, F.col("aircraft_count"))).alias(
            code.lower()
        )
        for code in MONITORED_CODES
    ]
    return (
        congestion_mart.dropna(subset="hour_window")
        .groupBy("hour_window")
        .agg(*airport_columns)
        .orderBy("hour_window")
    )


def _headline_metrics() -> list[Column]:
    return [
        zero_if_null(F.sum("total_flights")).alias("total_flights"),
        weighted_mean("avg_delay_minutes", "total_flights").alias("avg_delay_minutes"),
        percent(F.sum("cancelled_flights"), F.sum("total_flights")).alias(
            "cancellation_rate_pct"
        ),
    ]
