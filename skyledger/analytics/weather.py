"""Relate flight delays to weather using as-of joins, so that each flight is counted once.

`flights` is `staging.current_flights` and `weather` is `staging.weather`. `arrivals` comes from `with_arrival_weather`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import (
    REPORT_VALID_SECONDS,
    is_delayed,
    severity_rank,
    station_airport,
)
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import delay_measures, percent
from skyledger.functions.statistics import correlation
from skyledger.operators.asof import AsOfLookup
from skyledger.operators.latest import greatest_per_key, top_per_key
from skyledger.operators.regression import fit_least_squares
from skyledger.plans.staging import FLIGHT_KEY

WORST_DELAYS_PER_DAY = 20
MIN_FLIGHTS_FOR_FIT = 10

_REPORT_COLUMNS = ("flight_category", "temp_c", "wind_speed_knots")


def build_weather_timeline(
    weather: DataFrame, columns: Sequence[str] = _REPORT_COLUMNS
) -> AsOfLookup:
    """Build an as-of lookup of the given report columns by airport and observation time.

    Duplicate reports are resolved by the latest `fetched_at`, with ties broken by the greatest values in `columns`.
    """
    keys = {"airport": station_airport("icao_id"), "obs_time": "obs_timestamp"}
    observations = weather.dropna(subset="obs_timestamp").select(
        *alias_columns(keys), "fetched_at", *columns
    )
    reports = greatest_per_key(observations, list(keys), ["fetched_at", *columns]).drop(
        "fetched_at"
    )
    return AsOfLookup(reports, "airport", "obs_time", REPORT_VALID_SECONDS)


def _with_weather_at(
    prefix: str, flights: DataFrame, timeline: AsOfLookup
) -> DataFrame:
    weather_columns = {
        f"{prefix}_{name}": F.col("report")[name]
        for name in ("obs_time", *_REPORT_COLUMNS)
    }
    matched = timeline.attach(
        flights, f"{prefix}_iata", f"{prefix}_scheduled_utc", "report"
    )
    return matched.withColumns(weather_columns).drop("report")


def with_arrival_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Add `arr_obs_time`, `arr_flight_category`, `arr_temp_c` and `arr_wind_speed_knots` as of scheduled arrival."""
    return _with_weather_at("arr", flights, build_weather_timeline(weather))


def with_weather_at_both_ends(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the `with_arrival_weather` columns, plus their `dep_` equivalents as of scheduled departure."""
    timeline = build_weather_timeline(weather)
    return _with_weather_at("arr", _with_weather_at("dep", flights, timeline), timeline)


def aggregate_airport_delays(arrivals: DataFrame) -> DataFrame:
    """Aggregate delays and cancellations by airport, date and arrival weather category, without rounding."""
    keys = alias_columns(
        {
            "airport_iata": "arr_iata",
            "flight_date": "flight_date",
            "weather_category": "arr_flight_category",
        }
    )
    measures = (
        "total_flights",
        "cancelled_flights",
        "delayed_flights",
        "avg_delay_minutes",
        "max_delay_minutes",
    )
    rates = {
        "cancellation_rate_pct": percent("cancelled_flights", "total_flights"),
        "delay_rate_pct": percent("delayed_flights", "total_flights"),
    }
    return arrivals.groupBy(*keys).agg(*delay_measures(*measures)).withColumns(rates)


def get_worst_delays(
    flights: DataFrame, weather: DataFrame, limit: int = WORST_DELAYS_PER_DAY
) -> DataFrame:
    """Return the `limit` most delayed flights per airport and day. Weather is looked up for those flights only."""
    keys = ["arr_iata", "flight_date"]
    order_by = [F.desc("arr_delay_minutes"), *map(F.asc_nulls_last, FLIGHT_KEY)]
    most_delayed = top_per_key(
        flights.dropna(subset=keys).filter(is_delayed()),
        keys,
        order_by,
        limit,
        "delay_rank",
    )
    return with_arrival_weather(most_delayed, weather).select(
        F.col("arr_iata").alias("airport_iata"),
        "flight_date",
        "delay_rank",
        *FLIGHT_KEY,
        "arr_delay_minutes",
        F.col("arr_flight_category").alias("weather_category"),
    )


def _complete_cases(arrivals: DataFrame) -> DataFrame:
    columns = {
        "airport_iata": "arr_iata",
        "delay": "arr_delay_minutes",
        "severity": severity_rank("arr_flight_category"),
        "wind": "arr_wind_speed_knots",
        "temp": "arr_temp_c",
    }
    return arrivals.select(*alias_columns(columns)).dropna()


def compute_delay_correlation(arrivals: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of arrival delay with weather severity, wind and temperature per airport."""
    correlations = {
        f"corr_{name}": correlation("delay", name)
        for name in ("severity", "wind", "temp")
    }
    return (
        _complete_cases(arrivals)
        .groupBy("airport_iata")
        .agg(F.count("*").alias("flights"), *alias_columns(correlations))
    )


def fit_delay_regression(
    arrivals: DataFrame, min_flights: int = MIN_FLIGHTS_FOR_FIT
) -> DataFrame:
    """Fit a linear regression of delay minutes on weather severity rank, wind speed and temperature per airport."""
    coefficient_names = {
        "severity": "per_severity_step",
        "wind": "per_knot",
        "temp": "per_degree",
    }
    fits = fit_least_squares(
        _complete_cases(arrivals),
        ["airport_iata"],
        "delay",
        list(coefficient_names),
        min_flights,
    )
    return fits.withColumnsRenamed({"rows": "flights", **coefficient_names})
