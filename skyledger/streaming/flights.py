"""Streaming jobs over raw flight schedule rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.aviation import is_cancelled
from skyledger.functions.casts import wall_clock
from skyledger.jobs.incremental import RunningFlightTotals
from skyledger.jobs.merges import flight_partition
from skyledger.plans import staging
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.frames import create_empty_df
from skyledger.sources.feeds import FLIGHTS
from skyledger.storage.dated import DatePartitionedTable
from skyledger.storage.folders import BlueGreenFolder
from skyledger.storage.partitioned import PARTITION_COLUMN, PartitionedTable
from skyledger.streaming.job import StreamingJob

SERIOUS_DELAY_MINUTES = 60

DEPARTURE_DAY = "departure_day"


class LatestFlights(StreamingJob):
    """Upsert the latest version of each flight by fetch time, regardless of the order in which rows arrive.

    The table retains the raw columns so that tie-breaking is the same within and across batches.
    """

    feeds = (FLIGHTS,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = PartitionedTable(spark, f"{self.root}/flights")

    def prepare(self, raw_flights: DataFrame) -> DataFrame:
        return staging.flight_listings(raw_flights)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            batch_df.withColumn(PARTITION_COLUMN, flight_partition()),
            staging.newest_listings,
        )

    def read(self) -> DataFrame:
        schema = self.prepare(create_empty_df(self.spark, FLIGHTS.raw_schema)).schema
        return staging.cast_flights(self._table.read(schema), "dep_time_utc")


class DelayBoard(StreamingJob):
    """Aggregate delays and cancellations per airport and day, counting only the latest version of each flight."""

    feeds = (FLIGHTS,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._totals = RunningFlightTotals(spark, self.root)
        self._board = BlueGreenFolder(spark, f"{self.root}/board")

    def prepare(self, raw_flights: DataFrame) -> DataFrame:
        return staging.flight_listings(raw_flights)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.absorb(batch_df)
        self._board.replace(self._from_totals())

    def read(self) -> DataFrame:
        return self._board.read(self._from_totals().schema)

    def _from_totals(self) -> DataFrame:
        return self._totals.read().select(
            "airport_iata",
            "flight_date",
            "total_flights",
            "cancelled_flights",
            "delayed_flights",
            F.try_divide("delay_sum", "delay_count").alias("avg_delay_minutes"),
            "max_delay_minutes",
        )


class DisruptionAlerts(StreamingJob):
    """Maintain an append-only alert log, deduplicated by flight and kind ('cancelled' or 'delayed')."""

    feeds = (FLIGHTS,)

    _KEY = (*FLIGHT_KEY, "kind")
    _SCHEMA = "flight_iata string, dep_time_utc string, kind string, arr_iata string, fetched_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, root: str, delay_minutes: int = SERIOUS_DELAY_MINUTES
    ):
        super().__init__(spark, root)
        self._delay_minutes = delay_minutes
        self._log = DatePartitionedTable(spark, f"{self.root}/alerts", DEPARTURE_DAY)

    def prepare(self, raw_flights: DataFrame) -> DataFrame:
        alert_kinds = F.array(
            F.when(is_cancelled(), "cancelled"),
            F.when(F.col("arr_delay_minutes") >= self._delay_minutes, "delayed"),
        )
        flights = staging.cast_flights(
            staging.flight_listings(raw_flights), "dep_time_utc"
        )
        candidate_alerts = flights.select(
            *FLIGHT_KEY, F.explode(alert_kinds).alias("kind"), "arr_iata", "fetched_at"
        )
        departure_day = F.coalesce(
            wall_clock("dep_time_utc").cast("date"), F.date_from_unix_date(F.lit(0))
        )
        return candidate_alerts.dropna(subset="kind").withColumn(
            DEPARTURE_DAY, departure_day
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = self._log.unseen(batch_df, self._KEY).groupBy(
            *self._KEY, DEPARTURE_DAY
        )
        alerts = grouped.agg(F.min(F.struct("fetched_at", "arr_iata")).alias("first"))
        self._log.append(
            self._log.gathered(alerts.select(*self._KEY, "first.*", DEPARTURE_DAY))
        )

    def read(self) -> DataFrame:
        return self._log.read(self._SCHEMA)
