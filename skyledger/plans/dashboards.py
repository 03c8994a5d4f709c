"""Datasets for the dashboard pages. Each is derived from a mart and filtered to the monitored airports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import is_cancelled, is_delayed, is_monitored
from skyledger.functions.measures import percent, weighted_mean
from skyledger.operators.sorting import salted_sort, sort_with_duplicates
from skyledger.plans import marts
from skyledger.plans.pairing import ROW_COUNT_COLUMN, copies, counted_pairs, count_where
from skyledger.runtime.sizing import task_count

MOST_DELAYED_ROWS = 20

_DELAY_TIEBREAK = (
    "flight_iata",
    "flight_date",
    "arr_iata",
    "dep_iata",
    "airline_iata",
    "weather_category",
)


def airport_delays(airport_delay_mart: DataFrame) -> DataFrame:
    """Return the front page's ranking, sorted by date and flight count descending."""
    return airport_delay_mart.filter(is_monitored("airport_iata")).orderBy(
        *marts.sort_order(marts.AIRPORT_DELAYS)
    )


def flight_details_order() -> list[Column]:
    """Return the sort keys for flight details: date and arrival delay descending, nulls last."""
    return [F.desc("flight_date"), F.desc("arr_delay_minutes")]


def flight_details(flight_detail_mart: DataFrame) -> DataFrame:
    """Return all arrivals at monitored airports, sorted by date and arrival delay descending."""
    arrivals = flight_detail_mart.filter(is_monitored("arr_iata"))
    # Size tasks by row count: the data compresses so well that tasks sized by shuffle bytes would not fit in memory.
    return salted_sort(
        arrivals,
        flight_details_order(),
        task_count(arrivals.sparkSession, arrivals.count()),
    )


def most_delayed(flight_detail_mart: DataFrame) -> DataFrame:
    """Return the 20 most delayed rows. A flight has one row per observation, so a single flight can fill the result."""
    projected = flight_detail_mart.select(
        "flight_iata",
        "airline_iata",
        "dep_iata",
        "arr_iata",
        "arr_delay_minutes",
        "weather_category",
        "flight_date",
    )
    return _top_delayed_arrivals(projected)


def most_delayed_from_staging(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the same rows as `most_delayed` without building the mart.

    Every flight has at least one row in the mart, so the top N rows all come from the top N flights, and at most N
    duplicates of any row are needed.
    """
    flight_columns = [
        "flight_iata",
        "airline_iata",
        "dep_iata",
        "arr_delay_minutes",
        "flight_date",
    ]
    pair_counts = counted_pairs(_top_delayed_arrivals(flights), weather, flight_columns)
    copy_indices = F.sequence(
        F.lit(1), F.least(ROW_COUNT_COLUMN, F.lit(MOST_DELAYED_ROWS))
    )
    candidates = pair_counts.withColumn("place", F.explode(copy_indices))
    return most_delayed(
        candidates.withColumnRenamed("arr_flight_category", "weather_category")
    )


def airline_delays(details: DataFrame) -> DataFrame:
    """Rank airlines by mean arrival delay, with cancellations, from the detail mart or its pre-aggregated form."""
    by_airline = details.filter(is_monitored("arr_iata")).groupBy("airline_iata")
    return by_airline.agg(
        F.sum(copies(details)).alias("total_flights"),
        weighted_mean("arr_delay_minutes", copies(details)).alias("avg_delay_minutes"),
        count_where(details, is_cancelled()).alias("cancellations"),
    ).orderBy(F.desc("avg_delay_minutes"))


def weather_impact(weather_impact_mart: DataFrame) -> DataFrame:
    """Return the weather page's rows, sorted by date and weather severity descending."""
    monitored = weather_impact_mart.filter(is_monitored("airport_iata"))
    return sort_with_duplicates(monitored, marts.sort_order(marts.WEATHER_IMPACT))


def congestion(congestion_mart: DataFrame) -> DataFrame:
    """Return the congestion page's rows, sorted by hour and aircraft count descending."""
    return congestion_mart.filter(is_monitored("airport_iata")).orderBy(
        *marts.sort_order(marts.AIRPORT_CONGESTION)
    )


def holding(congestion_mart: DataFrame) -> DataFrame:
    """Compute the percentage of airborne aircraft that may be holding, for hours with at least one, latest first."""
    return (
        congestion_mart.filter(
            is_monitored("airport_iata") & (F.col("possible_holding") > 0)
        )
        .select(
            "airport_iata",
            "airport_name",
            "hour_window",
            "possible_holding",
            "aircraft_airborne",
        )
        .withColumn(
            "holding_pct", F.round(percent("possible_holding", "aircraft_airborne"), 1)
        )
        .orderBy(F.desc("hour_window"))
    )


def _top_delayed_arrivals(df: DataFrame) -> DataFrame:
    """Return the most delayed arrivals from flights or detail rows, longest delay first."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in _DELAY_TIEBREAK if name in df.columns
    ]
    delayed_arrivals = df.filter(is_monitored("arr_iata") & is_delayed())
    return delayed_arrivals.orderBy(F.desc("arr_delay_minutes"), *tiebreakers).limit(
        MOST_DELAYED_ROWS
    )
