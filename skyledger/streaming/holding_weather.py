"""Join the position and weather streams to find aircraft that may be holding at airports in instrument conditions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.aviation import (
    INSTRUMENT_CATEGORIES,
    is_monitored,
    station_airport,
)
from skyledger.functions.columns import alias_columns
from skyledger.functions.times import (
    HOUR,
    epoch_date,
    from_epoch,
    period_number,
    periods_between,
    to_epoch,
)
from skyledger.plans import congestion, staging
from skyledger.runtime.checkpoints import materialize, materialize_with_stats
from skyledger.sources.feeds import POSITIONS, WEATHER
from skyledger.storage.dated import DatePartitionedTable
from skyledger.streaming.job import StreamingJob

# Lookback window: a position matches weather observations from the preceding hour.
MATCH_WINDOW_SECONDS = HOUR

_EVENT_COLUMNS = ("airport_iata", "second", "icao24", "flight_category")
_MATCH_COLUMNS = (
    "airport_iata",
    "icao24",
    "position_timestamp",
    "obs_timestamp",
    "flight_category",
)
_MATCH_SCHEMA = """
    airport_iata string, icao24 string, position_timestamp timestamp_ntz, obs_timestamp timestamp_ntz,
    flight_category string
"""


class HoldingInWeather(StreamingJob):
    """Log each position-weather match once both sides have arrived, with no limit on lateness.

    Both streams share one event schema: flagged positions set `icao24` and observations set `flight_category`. Each
    batch's events are persisted first, then joined to the stored events from the same and adjacent days.
    """

    feeds = (POSITIONS, WEATHER)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._events = DatePartitionedTable(spark, f"{self.root}/events", "day")
        self._log = DatePartitionedTable(spark, f"{self.root}/matches", "day")

    def prepare(self, raw_positions: DataFrame, raw_weather: DataFrame) -> DataFrame:
        holding = congestion.timed_airport_positions(
            staging.positions(raw_positions)
        ).filter("possible_holding_pattern")
        positions = holding.select(
            "airport_iata", to_epoch("position_timestamp").alias("second"), "icao24"
        )
        report_columns = {
            "airport_iata": station_airport("icaoid"),
            "second": "obstime",
            "flight_category": "fltcat",
        }
        reports = (
            raw_weather.filter(
                F.col("fltcat").isin(*INSTRUMENT_CATEGORIES)
                & F.col("obstime").isNotNull()
            )
            .select(*alias_columns(report_columns))
            .filter(is_monitored("airport_iata"))
        )
        return positions.unionByName(reports, allowMissingColumns=True).withColumn(
            "day", epoch_date("second")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize_with_stats(
            batch_df.distinct(), days=F.collect_set("day")
        )
        incoming = materialized.rows
        _append_new(self._events, incoming, _EVENT_COLUMNS)
        stored = self._events.read(
            incoming.schema, _with_adjacent_days(materialized.metrics["days"])
        )
        matches = materialize(
            _join_positions_to_reports(incoming, stored)
            .union(_join_positions_to_reports(stored, incoming))
            .distinct()
        )
        _append_new(self._log, matches, _MATCH_COLUMNS)

    def read(self) -> DataFrame:
        return self._log.read(_MATCH_SCHEMA)


def _append_new(
    table: DatePartitionedTable, df: DataFrame, key_columns: tuple[str, ...]
) -> None:
    table.append(table.gathered(table.unseen(df, key_columns)))


def _with_adjacent_days(days: list[date]) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}


def _join_positions_to_reports(
    position_source: DataFrame, report_source: DataFrame
) -> DataFrame:
    """Range join on airport and hour bucket, so each position is compared with at most two hours of reports."""
    event_time = F.col("second")
    observed_at = F.col("observed")
    valid_until = observed_at + (MATCH_WINDOW_SECONDS - 1)
    positions = (
        position_source.dropna(subset="icao24")
        .drop("flight_category")
        .withColumn("hour", period_number(event_time, HOUR))
    )
    reports = (
        report_source.filter(F.col("flight_category").isNotNull())
        .select("airport_iata", event_time.alias("observed"), "flight_category")
        .withColumn("hour", F.explode(periods_between(observed_at, valid_until, HOUR)))
    )
    return (
        positions.join(
            materialize_with_stats(reports).join_side(), ["airport_iata", "hour"]
        )
        .filter(event_time.between(observed_at, valid_until))
        .withColumns(
            {
                "position_timestamp": from_epoch(event_time),
                "obs_timestamp": from_epoch(observed_at),
            }
        )
        .select(*_MATCH_COLUMNS, "day")
    )
