"""Analytics over each aircraft's time-ordered positions, built on `operators.sequences`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null, alias_columns
from skyledger.functions.geo import distance_km
from skyledger.functions.times import HOUR, MINUTE, floor_to, from_epoch, to_epoch
from skyledger.operators.boxes import join_boxes
from skyledger.operators.sequences import Sequences, Step, within
from skyledger.operators.slicing import TimeSlicing
from skyledger.plans.congestion import AIRPORT_HOUR, timed_airport_positions

# Upper bound on an airliner's ground speed.
MAX_KM_PER_SECOND = 0.4

# Maximum gaps between consecutive fixes in a track segment, a takeoff or landing, and a holding episode.
SEGMENT_GAP_SECONDS = 900
MOVEMENT_GAP_SECONDS = 300
HOLDING_GAP_SECONDS = 180

MIN_HOLDING_SECONDS = 240

_FIX = ("time_position", "latitude", "longitude")


def is_position_jump(km: Column, seconds: Column) -> Column:
    """Check whether the implied speed exceeds `MAX_KM_PER_SECOND`, clamping elapsed time to at least one second."""
    return km > MAX_KM_PER_SECOND * F.greatest(seconds, F.lit(1))


def build_hourly_slicing(positions: DataFrame) -> TimeSlicing:
    """Build hourly time slices for sequences of staged positions, with shorter slices for skewed ICAO addresses."""
    return TimeSlicing.fitted(positions, "icao24", to_epoch("position_timestamp"), HOUR)


def deduplicate_fixes(
    positions: DataFrame, aircraft_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Deduplicate positions to one row of `measures` per aircraft and epoch `second`.

    Keeps the earliest fetched record, because later fetches repeat a stale position with newer headings.
    """
    by_second = positions.groupBy(
        *aircraft_keys, to_epoch("position_timestamp").alias("second")
    )
    earliest_fixes = by_second.agg(
        F.min(F.struct("fetched_at", *measures)).alias("fix")
    )
    return earliest_fixes.select(*aircraft_keys, "second", "fix.*").drop("fetched_at")


def find_position_jumps(raw_positions: DataFrame) -> DataFrame:
    """Find ICAO addresses with impossible jumps between consecutive fixes, a sign of shared addresses or bad receivers."""

    def when_jump(value_fn: Step) -> Step:
        def step(before: Column, after: Column) -> Column:
            seconds = after["time_position"] - before["time_position"]
            return F.when(
                is_position_jump(distance_km(before, after), seconds),
                value_fn(before, after),
            )

        return step

    jump_stats = _build_tracks(raw_positions).runs(
        continues=lambda before, after: F.lit(True),
        over_steps={
            "jumps": (F.sum, when_jump(lambda before, after: F.lit(1))),
            "longest_jump_km": (F.max, when_jump(distance_km)),
            "first_jump": (
                F.min,
                when_jump(lambda before, after: after["time_position"]),
            ),
        },
    )
    return jump_stats.filter(F.col("jumps") > 0).select(
        "icao24",
        F.col("length").alias("fixes"),
        "jumps",
        "longest_jump_km",
        from_epoch("first_jump").alias("first_jump_at"),
    )


def track_segments(
    raw_positions: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS
) -> DataFrame:
    """Split each ICAO address's track into segments wherever the gap between fixes exceeds `gap_seconds`."""
    segments = _build_tracks(raw_positions).runs(
        within(gap_seconds, "time_position"),
        over_steps={"distance_km": (F.sum, distance_km)},
    )
    return segments.select(
        "icao24",
        from_epoch("first.time_position").alias("segment_start"),
        from_epoch("last.time_position").alias("segment_end"),
        F.col("length").alias("fixes"),
        "distance_km",
    )


def detect_airfield_movements(
    raw_positions: DataFrame, airfields: DataFrame
) -> DataFrame:
    """Return the on-ground fix of each takeoff and landing, with one row per airfield whose bounding box contains it."""

    def is_movement(before: Column, after: Column) -> Column:
        seconds = after["time_position"] - before["time_position"]
        return seconds.between(1, MOVEMENT_GAP_SECONDS) & (
            before["on_ground"] != after["on_ground"]
        )

    is_takeoff = F.col("previous.on_ground")
    ground_fix = F.when(is_takeoff, F.col("previous")).otherwise(F.col("current"))
    movements = (
        _build_tracks(
            raw_positions, ("time_position", "on_ground", "latitude", "longitude")
        )
        .pairs(is_movement)
        .select("icao24", is_takeoff.alias("is_takeoff"), ground_fix.alias("fix"))
        .select("icao24", "is_takeoff", "fix.*")
    )
    return join_boxes(movements, airfields.drop("airport_name"))


def runway_movements(raw_positions: DataFrame, airfields: DataFrame) -> DataFrame:
    """Count takeoffs and landings per airfield and hour."""
    movements = detect_airfield_movements(raw_positions, airfields)
    by_hour = movements.withColumn(
        "hour_window", from_epoch(floor_to("time_position", HOUR))
    ).groupBy(*AIRPORT_HOUR)
    return by_hour.agg(
        F.count_if("is_takeoff").alias("takeoffs"),
        F.count_if(~F.col("is_takeoff")).alias("landings"),
    )


def find_holding_episodes(positions: DataFrame) -> DataFrame:
    """Find episodes of at least four minutes in which an aircraft near a monitored airport stays flagged as holding."""
    aircraft_keys = ["airport_iata", "icao24"]
    holding_altitude = F.when(F.col("possible_holding_pattern"), F.col("baro_altitude"))
    by_second = timed_airport_positions(positions).groupBy(
        *aircraft_keys, to_epoch("position_timestamp").alias("second")
    )
    fixes = by_second.agg(
        F.bool_or("possible_holding_pattern").alias("flagged"),
        F.min(holding_altitude).alias("low"),
        F.max(holding_altitude).alias("high"),
    )

    def is_same_episode(before: Column, after: Column) -> Column:
        return (
            before["flagged"]
            & after["flagged"]
            & (after["second"] - before["second"] <= HOLDING_GAP_SECONDS)
        )

    altitude_aggs = {"min_altitude": (F.min, "low"), "max_altitude": (F.max, "high")}
    runs = Sequences(
        fixes, aircraft_keys, ["second"], build_hourly_slicing(positions)
    ).runs(is_same_episode, altitude_aggs)
    start = F.col("first.second")
    end = F.col("last.second")
    columns = {
        "episode_start": from_epoch(start),
        "episode_end": from_epoch(end),
        "moments": "length",
    }
    return runs.filter(end - start >= MIN_HOLDING_SECONDS).select(
        *aircraft_keys, *alias_columns(columns), *altitude_aggs
    )


def _build_tracks(
    raw_positions: DataFrame, order_by: tuple[str, ...] = _FIX
) -> Sequences:
    """Build an ordered sequence of fixes per ICAO address, dropping duplicates and fixes with null fields."""
    fixes = (
        raw_positions.filter(all_not_null("icao24", *order_by))
        .select("icao24", *order_by)
        .distinct()
    )
    return Sequences(
        fixes,
        ["icao24"],
        order_by,
        TimeSlicing.fitted(raw_positions, "icao24", "time_position", 15 * MINUTE),
    )
