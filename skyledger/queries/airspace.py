"""Analyses of aircraft positions."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import racetracks, sketches, tracks, traffic
from skyledger.functions.aviation import airport_name
from skyledger.operators.boxes import join_boxes
from skyledger.plans.congestion import airport_positions
from skyledger.queries import inputs
from skyledger.sources.feeds import POSITIONS


def point_in_box_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to every monitored airport whose bounding box contains it, and add the holding flag."""
    return airport_positions(inputs.positions(spark, data_dir)).select(
        "airport_iata",
        airport_name("airport_iata").alias("airport_name"),
        "icao24",
        "callsign",
        "position_timestamp",
        "latitude",
        "longitude",
        "possible_holding_pattern",
    )


def point_in_many_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to every airfield in the network whose bounding box contains it."""
    matched = join_boxes(
        inputs.positions(spark, data_dir),
        inputs.airfields(spark, data_dir).drop("airport_name"),
    )
    return matched.select(
        "airport_iata", "icao24", "position_timestamp", "latitude", "longitude"
    )


def airport_hour_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine arrival, weather and congestion metrics for each monitored airport and hour."""
    flights = inputs.flights(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return traffic.compute_hourly_airport_conditions(
        flights, weather, inputs.positions(spark, data_dir)
    )


def airfield_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly congestion for every airfield, including the peak aircraft count in a single snapshot."""
    return traffic.compute_airfield_congestion(
        inputs.positions(spark, data_dir), inputs.airfields(spark, data_dir)
    )


def holding_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of low-altitude level flight."""
    return traffic.find_holding_zones(inputs.raw(spark, data_dir, POSITIONS))


def position_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transponder addresses with physically impossible position jumps."""
    return tracks.find_position_jumps(inputs.raw(spark, data_dir, POSITIONS))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each aircraft's positions into continuous track segments and compute their lengths."""
    return tracks.track_segments(inputs.raw(spark, data_dir, POSITIONS))


def runway_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed takeoffs and landings per airfield and hour."""
    return tracks.runway_movements(
        inputs.raw(spark, data_dir, POSITIONS), inputs.airfields(spark, data_dir)
    )


def holding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods with the holding flag set, per aircraft and airport."""
    return tracks.find_holding_episodes(inputs.positions(spark, data_dir))


def racetrack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify level flight segments by shape and count the laps of actual holding patterns."""
    return racetracks.detect_racetracks(inputs.positions(spark, data_dir))


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts per airport by hour, by day and overall."""
    return sketches.estimate_aircraft_counts(inputs.positions(spark, data_dir))


def approx_altitude_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude percentiles of airborne traffic per airport and hour."""
    return sketches.estimate_altitude_percentiles(inputs.positions(spark, data_dir))


def approx_frequent_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter transponder addresses in the feed, such as shared default addresses."""
    return sketches.find_frequent_aircraft(inputs.positions(spark, data_dir))
