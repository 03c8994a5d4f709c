"""Analyses of flights, routes and the route network."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    changes,
    flights,
    matching,
    network,
    rotations,
    sketches,
    taxiing,
)
from skyledger.queries import inputs
from skyledger.sources.feeds import FLIGHTS, POSITIONS

JOURNEY_START = datetime(2024, 2, 27)


def operating_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate codeshare listings to one row per operating flight."""
    return flights.deduplicate_codeshares(inputs.flights(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per route and airline, with exact median and 90th-percentile delays."""
    return flights.route_performance(inputs.flights(spark, data_dir))


def delay_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of delay metrics with subtotals for every combination of airport, airline and date."""
    return flights.build_delay_cube(inputs.flights(spark, data_dir))


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival with its airport's delay metrics over the preceding three hours."""
    return flights.compute_rolling_airport_delay(inputs.flights(spark, data_dir))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of delay estimates against the final delay, by airline and lead time."""
    return changes.compute_estimate_accuracy(inputs.raw(spark, data_dir, FLIGHTS))


def gate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and timing of gate changes per airport."""
    return changes.count_gate_changes(inputs.raw(spark, data_dir, FLIGHTS))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay percentiles per airport and day."""
    return sketches.estimate_delay_percentiles(inputs.flights(spark, data_dir))


def flight_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scheduled flight to its aircraft and position fixes."""
    return matching.match_tracks(
        inputs.flights(spark, data_dir), inputs.positions(spark, data_dir)
    )


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each matched flight's delay to the originating flight in its aircraft's rotation."""
    return rotations.trace_delay_propagation(
        inputs.flights(spark, data_dir), inputs.positions(spark, data_dir)
    )


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aircraft turnaround times and the delay recovered on the ground at each airport."""
    return rotations.compute_turnaround_times(
        inputs.flights(spark, data_dir), inputs.positions(spark, data_dir)
    )


def taxi_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flight's gate-to-gate time into taxi-out, airborne and taxi-in time."""
    raw_dfs = [inputs.raw(spark, data_dir, feed) for feed in (FLIGHTS, POSITIONS)]
    return taxiing.compute_taxi_times(*raw_dfs, inputs.airfields(spark, data_dir))


def inbound_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne inbound flights per airport and minute."""
    return network.compute_inbound_load(inputs.flights(spark, data_dir))


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by centrality in the route network."""
    return network.compute_airport_centrality(inputs.flights(spark, data_dir))


def earliest_arrival(
    spark: SparkSession, data_dir: str, start: datetime = JOURNEY_START
) -> DataFrame:
    """Find the earliest arrival at every airport from each monitored airport, using flights that actually operated."""
    return network.find_earliest_arrivals(inputs.flights(spark, data_dir), start)
