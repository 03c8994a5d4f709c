"""Streaming jobs over raw aircraft positions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import is_true
from skyledger.functions.measures import sum_columns
from skyledger.functions.times import HOUR, period_number, periods_between, to_epoch
from skyledger.operators.latest import greatest_per_key
from skyledger.plans import congestion, staging
from skyledger.plans.congestion import AIRPORT_HOUR
from skyledger.runtime.checkpoints import materialize_with_stats
from skyledger.runtime.frames import create_empty_df
from skyledger.sources.feeds import POSITIONS
from skyledger.storage.partitioned import PARTITION_COLUMN, PartitionedTable
from skyledger.streaming.job import StreamingJob

VISIT_GAP_SECONDS = 600


def _hour_partition(timestamp_col: str) -> Column:
    """Return the partition key for a timestamp: hours since the Unix epoch."""
    return period_number(to_epoch(timestamp_col), HOUR).cast("string")


class AircraftState(StreamingJob):
    """Track the last known position of each aircraft. A stale position never overwrites a newer one.

    The 24-bit ICAO address space bounds the table's size. It has a single partition because each poll updates all
    moving aircraft and would rewrite every file anyway.
    """

    feeds = (POSITIONS,)

    _PLACE = ("latitude", "longitude", "baro_altitude", "on_ground")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._aircraft = PartitionedTable(spark, f"{self.root}/aircraft")

    def prepare(self, raw_positions: DataFrame) -> DataFrame:
        """Convert each position with a timestamp and coordinates to a single-report state row."""
        positions = staging.positions(raw_positions).dropna(
            subset=["position_timestamp", "latitude", "longitude"]
        )
        initial_state = {
            "first_seen": F.col("position_timestamp"),
            "reports": F.lit(1).cast("bigint"),
            PARTITION_COLUMN: F.lit("all"),
        }
        return positions.select(
            "icao24", "callsign", "position_timestamp", *self._PLACE, "fetched_at"
        ).withColumns(initial_state)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._aircraft.merge(
            self._per_aircraft(batch_df), self._per_aircraft, f"batch-{batch_id}"
        )

    def read(self) -> DataFrame:
        states = self.prepare(create_empty_df(self.spark, POSITIONS.raw_schema))
        return self._aircraft.read(states.drop(PARTITION_COLUMN, "fetched_at").schema)

    def _per_aircraft(self, states: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("position_timestamp", "fetched_at", *self._PLACE, "callsign")
        )
        return states.groupBy("icao24", PARTITION_COLUMN).agg(
            *[
                latest[name].alias(name)
                for name in (
                    "callsign",
                    "position_timestamp",
                    *self._PLACE,
                    "fetched_at",
                )
            ],
            F.min("first_seen").alias("first_seen"),
            *sum_columns("reports"),
        )


class HourlyCongestion(StreamingJob):
    """Compute exact traffic metrics per airport and hour from one state row per aircraft, airport and hour."""

    feeds = (POSITIONS,)

    _SCHEMA = """
        airport_iata string, hour_window timestamp_ntz, aircraft_count bigint, aircraft_on_ground bigint,
        aircraft_airborne bigint, possible_holding bigint, avg_airborne_altitude_ft double,
        avg_airborne_velocity_ms double
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._aircraft = PartitionedTable(spark, f"{self.root}/aircraft_hours")
        self._hours = PartitionedTable(spark, f"{self.root}/hours")

    def prepare(self, raw_positions: DataFrame) -> DataFrame:
        return congestion.position_metrics(
            congestion.timed_airport_positions(staging.positions(raw_positions)),
            AIRPORT_HOUR,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update aircraft state, partitioned by hour, and metrics, partitioned by day (24 rows per airport)."""
        updates = congestion.per_aircraft(batch_df).withColumn(
            PARTITION_COLUMN, _hour_partition("hour_window")
        )
        # The batch ID lets the table skip a replay, which would otherwise double-count the sums.
        changed_hours = self._aircraft.merge(
            updates, congestion.per_aircraft, f"batch-{batch_id}"
        )
        metrics = congestion.aggregate_traffic(
            self._aircraft.read(updates.schema, changed_hours), AIRPORT_HOUR
        )
        metadata_columns = {
            PARTITION_COLUMN: F.col("hour_window").cast("date").cast("string"),
            "batch": F.lit(batch_id).cast("bigint"),
        }
        self._hours.merge(
            metrics.withColumns(metadata_columns),
            lambda df: greatest_per_key(df, AIRPORT_HOUR, ["batch"]),
        )

    def read(self) -> DataFrame:
        return self._hours.read(self._SCHEMA)


class AirportVisits(StreamingJob):
    """Sessionize aircraft positions into airport visits. A late position can extend a visit or merge two.

    Visits are partitioned by end hour, and a batch rewrites only partitions with a visit that it could affect.
    Open visits are therefore in the latest partitions, and closed ones are rewritten only for late-arriving positions.
    """

    feeds = (POSITIONS,)

    _AIRCRAFT = ("airport_iata", "icao24")
    _SCHEMA = """
        airport_iata string, icao24 string, visit_start timestamp_ntz, visit_end timestamp_ntz, reports bigint,
        holding_reports bigint, touched_ground boolean
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = VISIT_GAP_SECONDS
    ):
        super().__init__(spark, root)
        if gap_seconds < 1:
            raise ValueError("the gap must be at least one second")
        self._gap_seconds = gap_seconds
        self._visits = PartitionedTable(spark, f"{self.root}/visits")

    def prepare(self, raw_positions: DataFrame) -> DataFrame:
        """Convert each position to a zero-duration visit."""
        return congestion.timed_airport_positions(
            staging.positions(raw_positions)
        ).select(
            *self._AIRCRAFT,
            F.col("position_timestamp").alias("visit_start"),
            F.col("position_timestamp").alias("visit_end"),
            F.lit(1).alias("reports"),
            F.col("possible_holding_pattern").cast("int").alias("holding_reports"),
            is_true("on_ground").alias("touched_ground"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Positions in the same gap-sized time bucket always share a visit. Pre-aggregating them leaves one row per
        # aircraft and bucket, however many positions it reported.
        time_bucket = period_number(to_epoch("visit_start"), self._gap_seconds)
        lower_bound = F.col("visit_start") - self._gap()
        upper_bound = F.col("visit_end") + self._gap()
        hour_ranges = F.collect_set(
            periods_between(to_epoch(lower_bound), to_epoch(upper_bound), HOUR)
        )
        incoming = materialize_with_stats(
            self._summed_by(batch_df, time_bucket),
            hours=F.array_distinct(F.flatten(hour_ranges)),
        )
        if not incoming.count:
            return
        partitions = self._parts_with_visits_in(set(incoming.metrics["hours"]))
        visits = self._united(
            self._visits.read(self._SCHEMA, partitions).unionByName(incoming.rows)
        )
        self._visits.replace(
            visits.withColumn(PARTITION_COLUMN, _hour_partition("visit_end")),
            partitions,
            f"batch-{batch_id}",
        )

    def read(self) -> DataFrame:
        return self._visits.read(self._SCHEMA)

    def _gap(self) -> timedelta:
        return timedelta(seconds=self._gap_seconds)

    def _parts_with_visits_in(self, hours: set[int]) -> list[str]:
        """Return the stored partitions for `hours`, plus later partitions with a visit overlapping any of them."""
        stored_hours = set(map(int, self._visits.parts()))
        later_partitions = [
            str(hour) for hour in stored_hours - hours if hour > min(hours)
        ]
        partitions = [str(hour) for hour in stored_hours & hours]
        if not later_partitions:
            return partitions
        start_hour = _hour_partition("visit_start").cast("bigint")
        end_hour = F.col(PARTITION_COLUMN).cast("bigint")
        overlaps_hours = F.exists(
            F.lit(sorted(hours)), lambda hour: hour.between(start_hour, end_hour)
        )
        overlapping_visits = self._visits.read(
            f"visit_start timestamp_ntz, {PARTITION_COLUMN} string", later_partitions
        ).filter(overlaps_hours)
        return partitions + [
            part
            for (part,) in overlapping_visits.select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def _united(self, visits: DataFrame) -> DataFrame:
        """Merge each aircraft's visits that overlap or are within the session gap of each other."""
        window = Window.partitionBy(*self._AIRCRAFT).orderBy("visit_start", "visit_end")
        previous_max_end = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_visits = visits.withColumn(
            "is_new", is_true(F.col("visit_start") > previous_max_end + self._gap())
        )
        return self._summed_by(flagged_visits, F.count_if("is_new").over(window))

    def _summed_by(self, visits: DataFrame, group_key: Column) -> DataFrame:
        grouped = visits.withColumn("group", group_key).groupBy(
            *self._AIRCRAFT, "group"
        )
        return grouped.agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *sum_columns("reports", "holding_reports"),
            F.bool_or("touched_ground").alias("touched_ground"),
        ).drop("group")
