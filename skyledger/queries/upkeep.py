"""Incremental maintenance jobs that update stored tables without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.changes import build_version_history
from skyledger.jobs.backfill import CongestionByDate
from skyledger.jobs.incremental import IncrementalAirportDelays
from skyledger.jobs.merges import FlightTable, ObservationTable
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.queries import inputs
from skyledger.runtime.checkpoints import new_folder
from skyledger.sources.feeds import FLIGHTS, POSITIONS, WEATHER
from skyledger.storage.folders import replace_folder


def merge_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current flights, upsert the saved schedule payloads, and return each flight with its merge action."""
    table = FlightTable(spark, new_folder(spark, "flights"))
    table.merge(inputs.raw(spark, data_dir, FLIGHTS), "history")
    table.merge(inputs.read_payload_rows(spark, data_dir, FLIGHTS), "responses")
    columns = (
        "dep_iata",
        "arr_iata",
        "flight_status",
        "dep_delay_minutes",
        "arr_delay_minutes",
    )
    return table.outcome_of("responses").select(
        *FLIGHT_KEY, *columns, "flight_date", "fetched_at", "action"
    )


def merge_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw observations and saved weather payloads, deduplicating to one row per station report."""
    table = ObservationTable(spark, new_folder(spark, "observations"))
    table.merge(inputs.raw(spark, data_dir, WEATHER))
    table.merge(inputs.read_payload_rows(spark, data_dir, WEATHER))
    return table.read()


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flight's history of status and delay changes as a table."""
    return replace_folder(
        build_version_history(inputs.raw(spark, data_dir, FLIGHTS)),
        new_folder(spark, "flight-history"),
    )


def incremental_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport delay mart incrementally, one raw date partition at a time."""
    lake = inputs.lakehouse_with_history(spark, data_dir, FLIGHTS, WEATHER)
    mart = IncrementalAirportDelays(spark, lake.path("incremental_airport_delays"))
    mart.catch_up(lake.raw)
    return mart.read()


def backfill_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the congestion mart for all ingestion dates, then rebuild only the latest partition."""
    lake = inputs.lakehouse_with_history(spark, data_dir, POSITIONS)
    mart = CongestionByDate(spark, lake.path("congestion_by_date"))
    if partition_dates := lake.raw.table(POSITIONS).days():
        mart.backfill(lake.raw, partition_dates[0], partition_dates[-1])
        mart.backfill(lake.raw, partition_dates[-1], partition_dates[-1])
    return mart.read()
