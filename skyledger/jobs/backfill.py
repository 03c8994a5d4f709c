"""The congestion mart, partitioned by ingestion date so that any date range can be backfilled independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import marts, staging
from skyledger.sources.feeds import POSITIONS
from skyledger.storage.dated import DatePartitionedTable
from skyledger.storage.raw_store import RawStore

_SCHEMA = """
    ingestion_date date, airport_iata string, airport_name string, hour_window timestamp_ntz, snapshot_date date,
    aircraft_count bigint, aircraft_on_ground bigint, aircraft_airborne bigint, possible_holding bigint,
    avg_airborne_altitude_ft double, avg_airborne_velocity_ms double
"""


class CongestionByDate:
    """Congestion mart partitioned by ingestion date. Late-arriving positions go to the date they were ingested."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(spark, path, "ingestion_date")

    def backfill(self, store: RawStore, start_date: date, end_date: date) -> None:
        """Overwrite only the partitions in the inclusive date range, reading just the matching raw partitions."""
        congestion_df = marts.congestion_by_ingestion_date(
            staging.positions(store.read(POSITIONS, start_date, end_date))
        )
        existing_days = [
            day for day in self._table.days() if start_date <= day <= end_date
        ]
        self._table.rewrite(congestion_df, existing_days)

    def read(self) -> DataFrame:
        return self._table.read(_SCHEMA)
