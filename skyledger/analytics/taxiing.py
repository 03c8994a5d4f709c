"""Split each flight's gate-to-gate time into taxi-out, airborne and taxi-in phases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.matching import match_tracks
from skyledger.analytics.tracks import detect_airfield_movements
from skyledger.functions.casts import wall_clock
from skyledger.functions.columns import alias_columns
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch_micros,
    period_number,
    periods_between,
    to_epoch_micros,
)
from skyledger.plans import staging
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.checkpoints import materialize

MAX_TAXI_HOURS = 2


def compute_taxi_times(
    raw_flights: DataFrame, raw_positions: DataFrame, airfields: DataFrame
) -> DataFrame:
    """Return each flight's gate, takeoff and landing times, and the duration of each phase in seconds.

    Uses the first takeoff at the origin within two hours after gate-out, and the last landing at the destination
    within two hours before gate-in. Movements are bucketed by ICAO address, airfield and hour, so a flight joins to
    at most six buckets, regardless of how many movements its address has.
    """
    listings = staging.newest_listings(staging.flight_listings(raw_flights))
    gate_times = {
        "gate_out": wall_clock("dep_actual_utc"),
        "gate_in": wall_clock("arr_actual_utc"),
    }
    typed_flights = staging.cast_flights(
        listings.withColumns(gate_times), "dep_time_utc", *gate_times
    )
    schedule_columns = ("flight_icao", "dep_scheduled_utc", "arr_scheduled_utc")
    flights = materialize(
        typed_flights.select(
            *FLIGHT_KEY, "dep_iata", "arr_iata", *gate_times, *schedule_columns
        )
    )

    # A struct join key is null-safe, so flights with a null departure time still match.
    join_key = F.struct(*FLIGHT_KEY).alias("flight")
    aircraft = match_tracks(flights, staging.positions(raw_positions)).select(
        join_key, "icao24"
    )
    max_taxi = MAX_TAXI_HOURS * MICROS_PER_HOUR
    gate_out = to_epoch_micros("gate_out")
    gate_in = to_epoch_micros("gate_in")
    windows = F.array(
        _end(True, "dep_iata", gate_out, gate_out + max_taxi),
        _end(False, "arr_iata", gate_in - max_taxi, gate_in),
    )
    times_in_window = F.filter(
        "times", lambda time: time.between(F.col("opens"), F.col("closes"))
    )
    runway_times = (
        flights.select(join_key, F.inline(windows))
        .join(aircraft, "flight")
        .withColumn(
            "hour", F.explode(periods_between("opens", "closes", MICROS_PER_HOUR))
        )
        .join(
            _bucket_movement_times(raw_positions, airfields),
            ["icao24", "airport_iata", "is_takeoff", "hour"],
        )
        .groupBy("flight")
        .agg(
            from_epoch_micros(
                F.min(F.when(F.col("is_takeoff"), F.array_min(times_in_window)))
            ).alias("takeoff_at"),
            from_epoch_micros(
                F.max(F.when(~F.col("is_takeoff"), F.array_max(times_in_window)))
            ).alias("landing_at"),
        )
    )
    time_columns = ("gate_out", "takeoff_at", "landing_at", "gate_in")
    phases = zip(
        ("taxi_out_seconds", "airborne_seconds", "taxi_in_seconds"),
        time_columns,
        time_columns[1:],
    )
    durations = [
        (F.col(end) - F.col(start)).cast("bigint").alias(name)
        for name, start, end in phases
    ]
    flight_times = flights.select("*", join_key).join(runway_times, "flight", "left")
    return flight_times.select(
        *FLIGHT_KEY, "dep_iata", "arr_iata", *time_columns, *durations
    )


def _end(
    is_takeoff: bool, airport: str, window_start: Column, window_end: Column
) -> Column:
    fields = {
        "is_takeoff": F.lit(is_takeoff),
        "airport_iata": airport,
        "opens": window_start,
        "closes": window_end,
    }
    return F.struct(*alias_columns(fields))


def _bucket_movement_times(raw_positions: DataFrame, airfields: DataFrame) -> DataFrame:
    """Collect distinct `times`, in epoch microseconds, per ICAO address, airfield, movement type and hour."""
    time_micros = F.col("time_position") * MICROS_PER_SECOND
    hour = period_number(time_micros, MICROS_PER_HOUR).alias("hour")
    by_hour = detect_airfield_movements(raw_positions, airfields).groupBy(
        "icao24", "airport_iata", "is_takeoff", hour
    )
    return by_hour.agg(F.collect_set(time_micros).alias("times"))
