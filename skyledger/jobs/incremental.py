"""Incrementally update the airport delay mart, one raw date partition at a time.

The job persists the latest record per flight, punctuality totals per departure date, and weather totals per raw date.
Each batch is merged into the affected departure date partitions, whose totals are then recomputed so that superseded
versions no longer count. The mart is built by joining the two small aggregate tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_columns
from skyledger.jobs.merges import flight_partition
from skyledger.plans import marts, staging
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from skyledger.sources.feeds import FLIGHTS, WEATHER
from skyledger.storage.dated import DatePartitionedTable
from skyledger.storage.folders import BlueGreenFolder
from skyledger.storage.partitioned import PARTITION_COLUMN, PartitionedTable
from skyledger.storage.raw_store import RawStore

_FEEDS = (FLIGHTS, WEATHER)

_FLIGHT_TOTALS_SCHEMA = """
    airport_iata string, flight_date date, total_flights bigint, cancelled_flights bigint, delayed_flights bigint,
    delay_sum bigint, delay_count bigint, max_delay_minutes int
"""
_WEATHER_TOTALS_SCHEMA = """
    airport_iata string, weather_category string, reports bigint, temp_sum double, temp_count bigint,
    wind_sum bigint, wind_count bigint
"""


class RunningFlightTotals:
    """Incrementally maintains `marts.flight_totals` over all raw rows processed so far."""

    def __init__(self, spark: SparkSession, root: str):
        self._flights = PartitionedTable(spark, f"{root}/flights")
        self._totals = PartitionedTable(spark, f"{root}/flight_totals")

    def absorb(self, raw_flights: DataFrame) -> None:
        """Merge a batch. Batches can arrive out of order or be replayed, with the same or additional rows."""
        updates_df = staging.flight_listings(raw_flights).withColumn(
            PARTITION_COLUMN, flight_partition()
        )
        partitions = self._flights.merge(updates_df, staging.newest_listings)
        current_df = staging.cast_flights(
            self._flights.read(updates_df.schema, partitions), PARTITION_COLUMN
        )
        self._totals.replace(
            marts.flight_totals(current_df, PARTITION_COLUMN), partitions
        )

    def read(self) -> DataFrame:
        by_date = self._totals.read(_FLIGHT_TOTALS_SCHEMA).groupBy(
            "airport_iata", "flight_date"
        )
        return by_date.agg(
            *sum_columns(*marts.FLIGHT_SUMS),
            F.max("max_delay_minutes").alias("max_delay_minutes"),
        )


class RunningWeatherTotals:
    """Incrementally maintains `marts.weather_totals` over all raw dates processed so far."""

    def __init__(self, spark: SparkSession, root: str):
        self._totals = DatePartitionedTable(spark, f"{root}/weather_totals", "date")

    def absorb(self, raw_weather: DataFrame, batch_date: date) -> None:
        """Aggregate one raw date's rows and overwrite that date's partition."""
        self._totals.overwrite(
            marts.weather_totals(staging.weather(raw_weather)).withColumn(
                "date", F.lit(batch_date)
            )
        )

    def read(self) -> DataFrame:
        by_category = self._totals.read(_WEATHER_TOTALS_SCHEMA).groupBy(
            "airport_iata", "weather_category"
        )
        return by_category.agg(*sum_columns(*marts.WEATHER_SUMS))


class IncrementalAirportDelays:
    """Maintains the mart and its state tables under one root. Steps are idempotent, so interrupted runs can resume."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._flights = RunningFlightTotals(spark, root)
        self._weather = RunningWeatherTotals(spark, root)
        self._done = Location(spark, f"{root}/done")
        self._mart = BlueGreenFolder(spark, f"{root}/mart")

    def done_dates(self) -> list[date]:
        """Return the processed raw dates in ascending order."""
        return [date.fromisoformat(name) for name in self._done.names()]

    def catch_up(
        self, store: RawStore, start: date = date.min, end: date = date.max
    ) -> list[date]:
        """Process and return the new or appended-to raw dates from `start` to `end` inclusive, oldest first.

        Each date's completion marker records its raw partition sizes, so a later append triggers reprocessing.
        """
        processed_dates = []
        for day in sorted(
            {
                day
                for feed in _FEEDS
                for day in store.table(feed).days()
                if start <= day <= end
            }
        ):
            marker = (
                self._done
                / day.isoformat()
                / "+".join(str(store.table(feed).size_bytes(day)) for feed in _FEEDS)
            )
            if not marker.exists():
                self._apply(store, day)
                marker.write_text("")
                processed_dates.append(day)
        return processed_dates

    def read(self) -> DataFrame:
        """Return the stored mart, or an empty DataFrame if no batch has been processed."""
        return self._mart.read(self._from_totals().schema)

    def _apply(self, store: RawStore, day: date) -> None:
        handlers = {
            FLIGHTS: self._flights.absorb,
            WEATHER: lambda df: self._weather.absorb(df, day),
        }
        side_by_side(
            self._spark, lambda feed: handlers[feed](store.read(feed, day, day)), _FEEDS
        )
        self._mart.replace(
            self._from_totals().orderBy(*marts.sort_order(marts.AIRPORT_DELAYS))
        )

    def _from_totals(self) -> DataFrame:
        return marts.airport_delays_from_totals(
            self._flights.read(), self._weather.read()
        )
