"""Staging models, marts, and the jobs that build, test and publish them."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import build, hourly, pages, publish, quarantine
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.plans import marts, pairing, quality, staging
from skyledger.queries import inputs
from skyledger.sources.feeds import FLIGHTS
from skyledger.sources.tables import TableReader
from skyledger.storage.folders import replace_folder


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each flight, cast to the staging schema."""
    return staging.flights(inputs.raw(spark, data_dir, FLIGHTS))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather observations with columns cast and renamed."""
    return inputs.weather(spark, data_dir)


def stg_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft positions with columns cast and renamed."""
    return inputs.positions(spark, data_dir)


def int_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to every weather observation at its arrival airport."""
    return pairing.flights_with_weather(
        stg_flights(spark, data_dir), inputs.weather(spark, data_dir)
    )


def mart_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of delays and cancellations by airport, date and weather category."""
    mart_df = marts.airport_delays(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )
    return _write_summary_mart(marts.AIRPORT_DELAYS, mart_df)


def mart_flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the row-level mart of flights with the weather at their arrival airport."""
    mart_df = marts.flight_details(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )
    return _write_detail_mart(marts.FLIGHT_DETAILS, mart_df)


def mart_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the row-level mart of delays with their weather severity rank."""
    mart_df = marts.weather_impact(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )
    return _write_detail_mart(marts.WEATHER_IMPACT, mart_df)


def mart_airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of aircraft counts and possible holding per monitored airport and hour."""
    return _write_summary_mart(
        marts.AIRPORT_CONGESTION,
        marts.airport_congestion(inputs.positions(spark, data_dir)),
    )


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models from the raw tables, write the four marts, and return each model's row count."""
    return build.build_models(
        TableReader(spark, data_dir), inputs.new_lakehouse(spark).mart_root
    )


def quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column-level data quality tests. `quality.Verdict.of` uses the results to decide whether to publish."""
    return quality.run_column_tests(inputs.load_models(spark, data_dir).for_testing())


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four mart directories into catalog tables and reconcile their row counts."""
    return publish.publish_and_report(_lakehouse_with_marts(spark, data_dir))


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh: ingest saved schedules, rebuild and test the marts, and publish if all tests pass."""
    reader = TableReader(spark, data_dir)
    return hourly.run_hourly_refresh(
        inputs.new_lakehouse(spark), reader.payloads(FLIGHTS), reader
    )


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and rebuild the seven dashboard datasets from the published tables."""
    lake = _lakehouse_with_marts(spark, data_dir)
    publish.publish_marts(lake)
    return pages.refresh_dashboards(lake)


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that would fail a quality test, and publish marts built from the valid rows."""
    return quarantine.quarantine_and_publish(
        inputs.new_lakehouse(spark), inputs.load_models(spark, data_dir)
    )


def _write_mart(mart_name: str, rows: DataFrame) -> DataFrame:
    return replace_folder(
        rows,
        build.mart_path(inputs.new_lakehouse(rows.sparkSession).mart_root, mart_name),
    )


def _write_summary_mart(mart_name: str, rows: DataFrame) -> DataFrame:
    """Write a small mart, read it back and re-sort it, since Spark does not guarantee read order."""
    return _write_mart(mart_name, rows).orderBy(*marts.sort_order(mart_name))


def _write_detail_mart(mart_name: str, rows: DataFrame) -> DataFrame:
    """Write a row-level mart and return `rows`. Re-joining sorted flights is far cheaper than sorting the output."""
    _write_mart(mart_name, rows)
    return rows


def _lakehouse_with_marts(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = inputs.new_lakehouse(spark)
    build.write_marts(inputs.load_models(spark, data_dir), lake.mart_root)
    return lake
