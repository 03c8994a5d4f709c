"""Analyses of weather reports and the impact of weather on flights."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import reports, stations, weather, winds
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.queries import inputs
from skyledger.runtime.sizing import repartition_for_parallelism


def flights_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each flight to the weather report in effect at departure and at arrival."""
    flights = weather.with_weather_at_both_ends(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )
    flight_columns = (
        *FLIGHT_KEY,
        "dep_iata",
        "arr_iata",
        "flight_status",
        "arr_delay_minutes",
    )
    dep_weather_columns = ("dep_obs_time", "dep_flight_category")
    arr_weather_columns = (
        "arr_obs_time",
        "arr_flight_category",
        "arr_temp_c",
        "arr_wind_speed_knots",
    )
    return flights.select(*flight_columns, *dep_weather_columns, *arr_weather_columns)


def airport_delays_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations by airport, date and arrival weather, counting each flight once."""
    return weather.aggregate_airport_delays(_arrivals_with_weather(spark, data_dir))


def worst_delays_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most delayed flights per airport and day, with their arrival weather."""
    return weather.get_worst_delays(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of arrival delay with weather severity, wind and temperature per airport."""
    return weather.compute_delay_correlation(_arrivals_with_weather(spark, data_dir))


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of arrival delay on weather severity, wind and temperature per airport."""
    return weather.fit_delay_regression(_arrivals_with_weather(spark, data_dir))


def low_visibility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's periods of instrument weather conditions and the affected arrivals."""
    return stations.low_visibility_episodes(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )


def weather_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight category transition probabilities between consecutive reports for each station."""
    return stations.count_category_transitions(inputs.weather(spark, data_dir))


def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to use as a proxy for each airfield's weather."""
    return stations.find_nearest_stations(
        inputs.airfields(spark, data_dir), inputs.weather(spark, data_dir)
    )


def approach_winds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headwind, crosswind and tailwind on final approach per monitored airport and hour."""
    return winds.compute_approach_winds(
        inputs.positions(spark, data_dir), inputs.weather(spark, data_dir)
    )


def ceiling_and_gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's ceiling, numeric visibility, gust speed and implied flight category."""
    return reports.ceiling_and_gusts(inputs.weather(spark, data_dir))


def metar_full_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each report's METAR text into typed fields and use them to fill values missing from the feed."""
    return reports.decode_reports(
        repartition_for_parallelism(inputs.weather(spark, data_dir))
    )


def _arrivals_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.with_arrival_weather(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )
