"""Traffic metrics for the monitored airports.

Distinct aircraft are counted in two stages: positions are aggregated to one row per group and aircraft, then those rows
are counted. Using several `count(distinct)` in one aggregation would instead duplicate every position once per count.
The first-stage partial aggregates are also mergeable, which lets a streaming job maintain exact counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.airports import MONITORED_AIRPORTS
from skyledger.functions.aviation import may_be_holding
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import sum_columns
from skyledger.functions.times import hour_start
from skyledger.operators.boxes import match_fixed_boxes

AIRPORT_HOUR = ("airport_iata", "hour_window")

_FLAGS = ("was_on_ground", "was_airborne", "was_holding")
_SUMS = ("altitude_sum", "altitude_count", "velocity_sum", "velocity_count")


def with_traffic_columns(positions: DataFrame) -> DataFrame:
    """Add `hour_window` and the `possible_holding_pattern` flag to staged positions."""
    return positions.withColumns(
        {
            "hour_window": hour_start("position_timestamp"),
            "possible_holding_pattern": may_be_holding(),
        }
    )


def airport_positions(positions: DataFrame) -> DataFrame:
    """Match each staged position to every monitored airport whose bounding box contains it. EWR and JFK overlap."""
    boxes = {airport.iata: airport.box for airport in MONITORED_AIRPORTS}
    return with_traffic_columns(match_fixed_boxes(positions, boxes, "airport_iata"))


def timed_airport_positions(positions: DataFrame) -> DataFrame:
    """Return the `airport_positions` rows with a non-null position timestamp."""
    return airport_positions(positions).filter(F.col("position_timestamp").isNotNull())


def position_metrics(matched_positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-position flags, sums and counts used to aggregate traffic metrics."""
    airborne = ~F.col("on_ground")
    altitude = F.when(airborne, F.col("baro_altitude"))
    velocity = F.when(airborne, F.col("velocity"))
    metrics = {
        "was_on_ground": "on_ground",
        "was_airborne": airborne,
        "was_holding": "possible_holding_pattern",
        "altitude_sum": altitude,
        "altitude_count": altitude.isNotNull().cast("bigint"),
        "velocity_sum": velocity,
        "velocity_count": velocity.isNotNull().cast("bigint"),
    }
    return matched_positions.select(*keys, "icao24", *alias_columns(metrics))


def per_aircraft(seen: DataFrame) -> DataFrame:
    """Merge `position_metrics` rows, or earlier results of this function, into one row per group and aircraft."""
    keys = [name for name in seen.columns if name not in (*_FLAGS, *_SUMS)]
    return seen.groupBy(*keys).agg(
        *[F.bool_or(flag).alias(flag) for flag in _FLAGS], *sum_columns(*_SUMS)
    )


def aggregate_traffic(aircraft_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `per_aircraft` rows into traffic metrics for each group.

    Counts are of distinct aircraft, while means are over individual positions. The mean altitude is in metres, as in
    the feed, even though the column name used by the dashboards ends in `_ft`.
    """
    return aircraft_metrics.groupBy(*keys).agg(
        F.count("*").alias("aircraft_count"),
        F.count_if("was_on_ground").alias("aircraft_on_ground"),
        F.count_if("was_airborne").alias("aircraft_airborne"),
        F.count_if("was_holding").alias("possible_holding"),
        F.round(F.try_divide(F.sum("altitude_sum"), F.sum("altitude_count")), 0).alias(
            "avg_airborne_altitude_ft"
        ),
        F.round(F.try_divide(F.sum("velocity_sum"), F.sum("velocity_count")), 1).alias(
            "avg_airborne_velocity_ms"
        ),
    )


def traffic_metrics(
    matched_positions: DataFrame, keys: Sequence[str] = AIRPORT_HOUR
) -> DataFrame:
    """Compute traffic metrics, grouped by `keys`, from positions already matched to airports."""
    return aggregate_traffic(
        per_aircraft(position_metrics(matched_positions, keys)), keys
    )
