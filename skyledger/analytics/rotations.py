"""Aircraft rotations: turnaround times and delay propagation between consecutive flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.matching import match_tracks
from skyledger.functions.columns import zero_if_null
from skyledger.functions.times import (
    HOUR,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_epoch,
    to_epoch_micros,
)
from skyledger.operators.sequences import Sequences
from skyledger.operators.slicing import TimeSlicing
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.checkpoints import materialize

# A delay propagates to the next flight only if the scheduled ground time is within this limit.
MAX_TURNAROUND_HOURS = 6


def trace_delay_propagation(flights: DataFrame, positions: DataFrame) -> DataFrame:
    """Trace each matched flight's delay back through its aircraft's rotation to the flight where it originated.

    A delay can only propagate from the immediately preceding flight, so a chain is a run of consecutive flights:
    the first is the root, and a flight's position in the run is its depth. Chains of any length need no iteration.
    """

    def is_delay_propagated(before: Column, after: Column) -> Column:
        return (
            _is_turnaround(before, after)
            & (before["arr_delay_minutes"] > 0)
            & (after["dep_delay_minutes"] > 0)
        )

    delay_chains = _build_rotations(flights, positions).label_runs(is_delay_propagated)
    return delay_chains.select(
        "flight.*",
        "icao24",
        "dep_delay_minutes",
        "arr_delay_minutes",
        F.col("run_start.flight.flight_iata").alias("root_flight_iata"),
        F.col("run_start.flight.dep_time_utc").alias("root_dep_time_utc"),
        F.col("run_position").cast("int").alias("depth"),
    )


def compute_turnaround_times(flights: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute average turnaround times and inbound delay recovery per airport.

    Null delays are treated as 0. `avg_recovered_minutes` only covers turnarounds with a late inbound flight, and is
    negative when their delay increases on average.
    """
    inbound = F.col("previous")
    outbound = F.col("current")
    inbound_delay = zero_if_null(inbound["arr_delay_minutes"]).cast("bigint")
    recovered_minutes = inbound_delay - zero_if_null(outbound["dep_delay_minutes"])
    scheduled_minutes = _ground_time_micros(inbound, outbound) / (
        MINUTE * MICROS_PER_SECOND
    )
    turnarounds = _build_rotations(flights, positions).pairs(_is_turnaround)
    return turnarounds.groupBy(outbound["dep_iata"].alias("airport_iata")).agg(
        F.count("*").alias("turnarounds"),
        F.avg(scheduled_minutes).alias("avg_scheduled_minutes"),
        F.avg(scheduled_minutes - recovered_minutes).alias("avg_actual_minutes"),
        F.count_if(inbound_delay > 0).alias("late_inbound"),
        F.avg(F.when(inbound_delay > 0, recovered_minutes)).alias(
            "avg_recovered_minutes"
        ),
    )


def _build_rotations(flights: DataFrame, positions: DataFrame) -> Sequences:
    """Order each aircraft's matched flights by scheduled departure. The `flight` struct holds the flight key."""
    leg_columns = (
        "dep_iata",
        "arr_iata",
        "dep_scheduled_utc",
        "arr_scheduled_utc",
        "dep_delay_minutes",
        "arr_delay_minutes",
    )
    flights = materialize(flights.select(*FLIGHT_KEY, "flight_icao", *leg_columns))
    join_key = F.struct(*FLIGHT_KEY).alias("flight")
    aircraft = (
        match_tracks(flights, positions)
        .dropna(subset="icao24")
        .select(join_key, "icao24")
    )
    departures = flights.select(
        join_key, to_epoch("dep_scheduled_utc").alias("second"), *leg_columns
    )
    legs = materialize(departures.join(aircraft, "flight"))
    slicing = TimeSlicing.fitted(legs, "icao24", "second", HOUR)
    return Sequences(
        legs, ["icao24"], ["second", "dep_scheduled_utc", "flight"], slicing
    )


def _ground_time_micros(before: Column, after: Column) -> Column:
    return to_epoch_micros(after["dep_scheduled_utc"]) - to_epoch_micros(
        before["arr_scheduled_utc"]
    )


def _is_turnaround(before: Column, after: Column) -> Column:
    """Check whether `after` is scheduled to depart within the turnaround limit from the airport where `before` arrives."""
    within_limit = _ground_time_micros(before, after).between(
        0, MAX_TURNAROUND_HOURS * MICROS_PER_HOUR
    )
    return (before["arr_iata"] == after["dep_iata"]) & within_limit
