"""Tables that upsert new data by rewriting only the affected date partitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.casts import wall_clock
from skyledger.operators.latest import greatest_per_key
from skyledger.plans import staging
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.frames import create_empty_df
from skyledger.sources.feeds import FLIGHTS
from skyledger.storage.partitioned import PARTITION_COLUMN, PartitionedTable

_UNDATED_PARTITIONS = 8

_OBSERVATION_COLUMNS = ("flight_category", "temp_c", "wind_speed_knots", "visibility")
_OBSERVATION_SCHEMA = """
    icao_id string, obs_timestamp timestamp_ntz, flight_category string, temp_c double, wind_speed_knots int,
    visibility string, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz
"""


def flight_partition() -> Column:
    """Return a flight's partition: its departure date, or a flight number hash bucket if the date can't be parsed.

    The value depends only on the flight key, so an update never moves a flight to another partition.
    """
    hash_bucket = F.format_string(
        "undated-%d", F.pmod(F.hash("flight_iata"), F.lit(_UNDATED_PARTITIONS))
    )
    return F.coalesce(
        wall_clock("dep_time_utc").cast("date").cast("string"), hash_bucket
    )


class FlightTable:
    """Stores one typed row per flight. A strictly later fetch replaces the whole row; rows are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path)

    def merge(self, raw_flights: DataFrame, merge_name: str) -> None:
        """Upsert the latest raw record per flight. Each row records the merge name and type of its last change."""
        self._table.merge(
            self._changes(raw_flights, merge_name), self._upsert, mark_stored="_stored"
        )

    def read(self) -> DataFrame:
        return self._table.read(
            self._changes(
                create_empty_df(self._table.spark, FLIGHTS.raw_schema), ""
            ).schema
        )

    def outcome_of(self, merge_name: str) -> DataFrame:
        """Return all flights with the `action` taken by the given merge: 'inserted', 'updated' or 'kept'."""
        action = F.when(F.col("changed_by") == merge_name, F.col("change")).otherwise(
            "kept"
        )
        return self.read().withColumn("action", action)

    @staticmethod
    def _changes(raw_flights: DataFrame, merge_name: str) -> DataFrame:
        metadata = {
            "changed_by": F.lit(merge_name),
            "change": F.lit("inserted"),
            PARTITION_COLUMN: flight_partition(),
        }
        return staging.current_flights(raw_flights).withColumns(metadata)

    @staticmethod
    def _upsert(df: DataFrame) -> DataFrame:
        """Keep the most recently fetched row per flight, preferring the stored row on ties."""
        key_exists = F.bool_or("_stored").over(Window.partitionBy(*FLIGHT_KEY))
        tagged_df = df.withColumn(
            "change",
            F.when(key_exists & ~F.col("_stored"), "updated").otherwise(
                F.col("change")
            ),
        )
        return greatest_per_key(tagged_df, FLIGHT_KEY, ["fetched_at", "_stored"]).drop(
            "_stored"
        )


class ObservationTable:
    """Stores one row per station and observation time, with the most recently fetched values.

    Merging is commutative and idempotent, so batches can arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path)

    def merge(self, raw_weather: DataFrame) -> None:
        """Upsert weather reports, dropping those with no station or observation time."""
        valid_df = staging.weather(raw_weather).dropna(subset="obs_timestamp")
        updates_df = valid_df.select(
            "icao_id",
            "obs_timestamp",
            *_OBSERVATION_COLUMNS,
            F.col("fetched_at").alias("first_fetched_at"),
            F.col("fetched_at").alias("last_fetched_at"),
            F.col("obs_timestamp").cast("date").cast("string").alias(PARTITION_COLUMN),
        )
        self._table.merge(updates_df, self._one_per_report)

    def read(self) -> DataFrame:
        return self._table.read(_OBSERVATION_SCHEMA)

    @staticmethod
    def _one_per_report(df: DataFrame) -> DataFrame:
        reports = df.groupBy("icao_id", "obs_timestamp", PARTITION_COLUMN).agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max(F.struct("last_fetched_at", *_OBSERVATION_COLUMNS)).alias("newest"),
        )
        return reports.select("*", "newest.*").select(*df.columns)
