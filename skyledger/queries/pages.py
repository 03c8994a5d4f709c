"""Dashboard datasets and chart metrics computed directly from the raw tables.

Results match `plans.dashboards` and `plans.charts` run on the published marts. Bypassing the stored marts allows two
optimizations: summaries use flight-weather pair counts, and row-level pages join only the flights they display.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.aviation import is_monitored, station_airport
from skyledger.plans import charts, dashboards, marts, pairing
from skyledger.queries import inputs


def dash_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport delay ranking for the front page."""
    return dashboards.airport_delays(_delay_mart(spark, data_dir))


def dash_flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all detail rows for arrivals at monitored airports, sorted by date and delay descending."""
    arrivals_df = _monitored_arrivals(spark, data_dir)
    return marts.flight_details(
        arrivals_df,
        _monitored_weather(spark, data_dir),
        dashboards.flight_details_order(),
    )


def dash_most_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 detail rows by delay."""
    return dashboards.most_delayed_from_staging(
        inputs.flights(spark, data_dir), _monitored_weather(spark, data_dir)
    )


def dash_airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay and cancellations per airline."""
    columns = ["airline_iata", "flight_status", "arr_delay_minutes"]
    pair_counts_df = pairing.counted_pairs(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir), columns
    )
    return dashboards.airline_delays(pair_counts_df)


def dash_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather page's rows, sorted by date and weather severity descending."""
    return marts.weather_impact(
        _monitored_arrivals(spark, data_dir), _monitored_weather(spark, data_dir)
    )


def dash_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion page's hourly rows, latest and busiest first."""
    return dashboards.congestion(_congestion_mart(spark, data_dir))


def dash_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of airborne aircraft that may be holding, per airport and hour."""
    return dashboards.holding(_congestion_mart(spark, data_dir))


def chart_airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay and cancellation rate per monitored airport."""
    return charts.airport_summary(_delay_mart(spark, data_dir))


def chart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics: flight count, mean delay and cancellation rate."""
    return charts.totals(_delay_mart(spark, data_dir))


def chart_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by flight category at monitored airports."""
    return charts.delay_by_category(
        _counted_impact(spark, data_dir, "arr_delay_minutes")
    )


def chart_severity_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weather severity per monitored airport."""
    return charts.severity_by_airport(_counted_impact(spark, data_dir))


def chart_aircraft_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked, airborne and on-ground aircraft counts per airport."""
    return charts.aircraft_by_airport(_congestion_mart(spark, data_dir))


def chart_congestion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly aircraft counts, pivoted to one column per monitored airport."""
    return charts.congestion_series(_congestion_mart(spark, data_dir))


def _monitored_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.flights(spark, data_dir).filter(is_monitored("arr_iata"))


def _monitored_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.weather(spark, data_dir).filter(
        is_monitored(station_airport("icao_id"))
    )


def _delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    flights_df = inputs.flights(spark, data_dir)
    weather_df = inputs.weather(spark, data_dir)
    return marts.airport_delays_from_totals(
        marts.flight_totals(flights_df), marts.weather_totals(weather_df)
    )


def _counted_impact(
    spark: SparkSession, data_dir: str, *flight_columns: str
) -> DataFrame:
    flights_df = inputs.flights(spark, data_dir)
    weather_df = inputs.weather(spark, data_dir)
    return marts.counted_weather_impact(flights_df, weather_df, *flight_columns)


def _congestion_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.airport_congestion(inputs.positions(spark, data_dir))
