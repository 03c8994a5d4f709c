"""Distinguish holding patterns from other low, level flight using track geometry.

The holding flag only indicates that an aircraft is low and level. A holding aircraft also flies repeated laps in one
direction, within a small area and at airliner speed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.airports import MONITORED_AIRPORTS
from skyledger.analytics.tracks import deduplicate_fixes, build_hourly_slicing
from skyledger.functions.aviation import HOLDING_CEILING_M, LEVEL_FLIGHT_RATE_MS
from skyledger.functions.columns import all_not_null, alias_columns, zero_if_null
from skyledger.functions.geo import distance_km, is_in_box, turn_degrees
from skyledger.functions.times import from_epoch
from skyledger.operators.sequences import Sequences, Step

# A level segment ends when the time gap or altitude change between fixes exceeds its limit. Short segments are dropped.
MAX_GAP_SECONDS = 300
MAX_ALTITUDE_STEP_M = 90
MIN_SECONDS = 180

# Over a longer step, a holding aircraft may turn more than 180 degrees, which would read as a turn the opposite way.
MAX_TURN_STEP_SECONDS = 130

# Circling requires roughly a full lap, mostly in one direction, within a bounding box with this maximum diagonal.
MIN_LAPS = 0.9
MIN_ONE_WAY_SHARE = 0.8
MAX_EXTENT_KM = 45

# An approach turns at most 180 degrees, from downwind to final. The threshold includes a margin for noise.
MAX_APPROACH_TURN_DEGREES = 195

# About 170 knots. Airliners hold faster than this, and light aircraft cruise slower.
MIN_HOLDING_SPEED_MS = 87

_AIRCRAFT = ("icao24", "callsign")
_MEASURES = ("latitude", "longitude", "baro_altitude", "true_track", "velocity")


def find_level_segments(positions: DataFrame) -> DataFrame:
    """Sessionize staged positions into level flight segments. The callsign disambiguates shared ICAO addresses."""
    is_level = ~F.col("on_ground") & (
        zero_if_null(F.abs("vertical_rate")) < LEVEL_FLIGHT_RATE_MS
    )
    level_positions = positions.filter(
        is_level & all_not_null("position_timestamp", *_MEASURES)
    ).fillna({"callsign": ""})
    fixes = deduplicate_fixes(level_positions, _AIRCRAFT, _MEASURES)

    def elapsed_seconds(previous: Column, current: Column) -> Column:
        return current["second"] - previous["second"]

    def turn_angle(previous: Column, current: Column) -> Column:
        return turn_degrees(previous["true_track"], current["true_track"])

    def limit_to_short_steps(step: Step) -> Step:
        return lambda previous, current: F.when(
            elapsed_seconds(previous, current) <= MAX_TURN_STEP_SECONDS,
            step(previous, current),
        )

    def is_same_segment(previous: Column, current: Column) -> Column:
        altitude_change = F.abs(current["baro_altitude"] - previous["baro_altitude"])
        return (elapsed_seconds(previous, current) <= MAX_GAP_SECONDS) & (
            altitude_change <= MAX_ALTITUDE_STEP_M
        )

    # Receivers report (0, 0) when no position is available.
    valid_fixes = fixes.filter((F.col("latitude") != 0) | (F.col("longitude") != 0))
    return Sequences(
        valid_fixes, _AIRCRAFT, ["second"], build_hourly_slicing(positions)
    ).runs(
        is_same_segment,
        over_rows={
            "south": (F.min, "latitude"),
            "north": (F.max, "latitude"),
            "west": (F.min, "longitude"),
            "east": (F.max, "longitude"),
            "altitude_sum": (F.sum, "baro_altitude"),
            "velocity_sum": (F.sum, "velocity"),
        },
        over_steps={
            "path_km": (F.sum, distance_km),
            "watched_seconds": (F.sum, limit_to_short_steps(elapsed_seconds)),
            "net_turn": (F.sum, limit_to_short_steps(turn_angle)),
            "all_turns": (
                F.sum,
                limit_to_short_steps(
                    lambda previous, current: F.abs(turn_angle(previous, current))
                ),
            ),
        },
    )


def detect_racetracks(positions: DataFrame) -> DataFrame:
    """Return one row per low-altitude or circling level segment, with its lap count and `pattern` classification.

    At airliner speed the pattern is 'holding' (circling), 'partial_lap' (turning more than an approach but not
    circling) or 'level_approach'. At lower speeds it is 'sightseeing' (circling or meandering) or 'transit'.
    `airports` lists the monitored airports whose bounding boxes contain the segment's centre.
    """

    def build_point(lat_col: str, lon_col: str) -> Column:
        return F.struct(*alias_columns({"latitude": lat_col, "longitude": lon_col}))

    duration_seconds = F.col("last.second") - F.col("first.second")
    # Extrapolate the turn rate observed over short steps to the whole segment, including gaps.
    laps = (
        zero_if_null(F.try_divide(F.abs("net_turn"), "watched_seconds"))
        * duration_seconds
        / 360
    )
    features = {
        "level_from": from_epoch("first.second"),
        "level_until": from_epoch("last.second"),
        "fixes": F.col("length"),
        "latitude": (F.col("south") + F.col("north")) / 2,
        "longitude": (F.col("west") + F.col("east")) / 2,
        "altitude_m": F.col("altitude_sum") / F.col("length"),
        "speed_ms": F.col("velocity_sum") / F.col("length"),
        "path_km": F.col("path_km"),
        "extent_km": distance_km(
            build_point("south", "west"), build_point("north", "east")
        ),
        "laps": laps,
    }
    is_unidirectional = F.abs("net_turn") >= MIN_ONE_WAY_SHARE * F.col("all_turns")
    is_circling = (
        (F.col("laps") >= MIN_LAPS)
        & (F.abs("net_turn") >= 180)
        & is_unidirectional
        & (F.col("extent_km") <= MAX_EXTENT_KM)
    )
    is_airliner_speed = F.col("speed_ms") >= MIN_HOLDING_SPEED_MS
    pattern = (
        F.when(is_airliner_speed & is_circling, "holding")
        .when(
            is_airliner_speed & (F.abs("net_turn") > MAX_APPROACH_TURN_DEGREES),
            "partial_lap",
        )
        .when(is_airliner_speed, "level_approach")
        .when(is_circling | (F.col("all_turns") >= 360), "sightseeing")
        .otherwise("transit")
    )
    matching_airports = F.array(
        *[
            F.when(is_in_box(airport.box), airport.iata)
            for airport in MONITORED_AIRPORTS
        ]
    )
    return (
        find_level_segments(positions)
        .filter(duration_seconds >= MIN_SECONDS)
        .withColumns(features)
        .filter(is_circling | (F.col("altitude_m") < HOLDING_CEILING_M))
        .select(
            *_AIRCRAFT,
            *features,
            F.when(
                is_circling, F.when(F.col("net_turn") > 0, "right").otherwise("left")
            ).alias("turn_direction"),
            pattern.alias("pattern"),
            F.array_compact(matching_airports).alias("airports"),
        )
    )
