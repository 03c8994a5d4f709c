"""Match scheduled flights to the aircraft that flew them, by callsign and time.

Position fixes are bucketed by callsign, ICAO address and hour (at most 3,600 per bucket), and flights are joined to
buckets on callsign and hour. A flight whose callsign is reused daily therefore only joins to that day's fixes.

A callsign shared by many flights and aircraft would still cause a many-to-many join explosion. For these hot keys,
fixes are pre-aggregated, each distinct match window is joined only to the candidates for its top address, and each
flight is then joined to the single result row for its window.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import may_be_holding
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.functions.measures import sum_columns
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch_micros,
    period_number,
    to_epoch,
    to_epoch_micros,
)
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.checkpoints import materialize, materialize_with_stats

# A flight's match window extends this far before its scheduled departure and after its scheduled arrival.
HOURS_BEFORE_DEPARTURE = 1
HOURS_AFTER_ARRIVAL = 6

# A callsign is treated as shared (a hot key) if more addresses than this use it in one hour. Does not affect results.
SHARED_CALLSIGN_THRESHOLD = 100

# Keys for an hourly slice of a match window and for the span of hours the full window overlaps. Schedules have minute
# granularity, so both have low cardinality per callsign regardless of the number of flights.
_WINDOW_SLICE_KEY = ["callsign", "hour", "opens", "closes"]
_SPAN_KEY = ["callsign", "first_hour", "last_hour"]


def match_tracks(
    flights: DataFrame,
    positions: DataFrame,
    hot_key_threshold: int = SHARED_CALLSIGN_THRESHOLD,
) -> DataFrame:
    """Summarize the fixes matching each flight's callsign and time window, and pick the address with the most fixes."""
    buckets = materialize_with_stats(
        _bucket_fix_times(positions),
        first=zero_if_null(F.min("hour")),
        last=zero_if_null(F.max("hour")),
    )
    windows = _windows(flights, buckets.metrics["first"], buckets.metrics["last"])
    address_counts = buckets.rows.groupBy("callsign", "hour").count()
    hot_keys = materialize_with_stats(
        address_counts.filter(F.col("count") > hot_key_threshold).select("callsign")
    )

    # An inner join lets Spark split skewed partitions on either side, so unmatched flights are preserved via a union.
    tallies = [flights.select(*FLIGHT_KEY)]
    if hot_keys.count:
        hot_key_windows = materialize(
            windows.join(hot_keys.join_side(), "callsign", "left_semi")
        )
        distinct_windows = materialize(hot_key_windows.drop(*FLIGHT_KEY).distinct())
        matches = materialize_with_stats(
            _with_leader(
                _count_shared_callsign_fixes(distinct_windows, buckets.rows), ["window"]
            )
        ).join_side()
        per_flight = (
            hot_key_windows.select(*FLIGHT_KEY, "window")
            .distinct()
            .join(matches, "window")
        )
        tallies.append(per_flight.withColumn("own_fixes", F.col("fixes")))
        windows = windows.join(hot_keys.join_side(), "callsign", "left_anti")
    tallies.append(
        _count_fixes_in_window(
            windows.join(buckets.rows, ["callsign", "hour"])
        ).withColumn("own_fixes", F.col("fixes"))
    )
    return _with_leader(tallies, FLIGHT_KEY)


def _with_leader(tallies: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge the partial aggregates in `tallies` by key and select the address with the most `own_fixes`."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tallies)
    per_address = unioned.groupBy(*keys, "icao24").agg(
        *_totals(), *sum_columns("own_fixes")
    )
    top_address = F.min(F.when(F.col("own_fixes") > 0, _address_sort_key("own_fixes")))
    return per_address.groupBy(*keys).agg(
        top_address["icao24"].alias("icao24"), *_totals()
    )


def _bucket_fix_times(positions: DataFrame) -> DataFrame:
    """Collect distinct `times` and `holding_times` per callsign, hour and address, in epoch microseconds."""
    time = F.col("time")
    return (
        positions.filter(
            (F.col("callsign") != "") & F.col("position_timestamp").isNotNull()
        )
        .withColumn("time", to_epoch("position_timestamp") * MICROS_PER_SECOND)
        .groupBy(
            "callsign", period_number(time, MICROS_PER_HOUR).alias("hour"), "icao24"
        )
        .agg(
            F.collect_set(time).alias("times"),
            F.collect_set(F.when(may_be_holding(), time)).alias("holding_times"),
        )
    )


def _windows(flights: DataFrame, earliest_hour: int, latest_hour: int) -> DataFrame:
    """Explode each flight's match window into one row per `hour`, with `opens` and `closes` clamped to that hour.

    Hours are limited to the range covered by the position data so that a mistyped year cannot blow up the row count.
    """
    window_start = F.col("opens")
    window_end = F.col("closes")
    window_cols = {
        "callsign": "flight_icao",
        "opens": to_epoch_micros("dep_scheduled_utc")
        - HOURS_BEFORE_DEPARTURE * MICROS_PER_HOUR,
        "closes": to_epoch_micros("arr_scheduled_utc")
        + HOURS_AFTER_ARRIVAL * MICROS_PER_HOUR,
    }
    span_cols = {
        "first_hour": period_number(window_start, MICROS_PER_HOUR),
        "last_hour": period_number(window_end, MICROS_PER_HOUR),
    }
    min_hour = F.greatest("first_hour", F.lit(earliest_hour))
    max_hour = F.least("last_hour", F.lit(latest_hour))
    hour_start = F.col("hour") * MICROS_PER_HOUR
    return (
        flights.select(*FLIGHT_KEY, *alias_columns(window_cols))
        .withColumns({**span_cols, "window": F.struct(*window_cols)})
        .withColumn(
            "hour",
            F.explode(
                F.when(
                    (window_start <= window_end) & (min_hour <= max_hour),
                    F.sequence(min_hour, max_hour),
                )
            ),
        )
        .withColumns(
            {
                "opens": F.greatest(window_start, hour_start),
                "closes": F.least(window_end, hour_start + (MICROS_PER_HOUR - 1)),
            }
        )
    )


def _count_fixes_in_window(slices_with_buckets: DataFrame) -> DataFrame:
    """Replace each bucket's timestamp arrays with statistics for the fixes between `opens` and `closes`."""
    window_start = F.col("opens")
    window_end = F.col("closes")
    times_in_window = {
        name: F.filter(name, lambda time: time.between(window_start, window_end))
        for name in ("times", "holding_times")
    }
    metrics = {
        "fixes": F.array_size("times"),
        "holding_fixes": F.array_size("holding_times"),
        "first_seen": from_epoch_micros(F.array_min("times")),
        "last_seen": from_epoch_micros(F.array_max("times")),
    }
    return (
        slices_with_buckets.withColumns(times_in_window)
        .withColumns(metrics)
        .drop(*times_in_window)
    )


def _count_shared_callsign_fixes(
    windows: DataFrame, buckets: DataFrame
) -> list[DataFrame]:
    """Return partial aggregates for shared-callsign windows: overall totals and `own_fixes` per candidate address."""

    def count_fixes_per_slice(df: DataFrame, *extra_keys: str) -> DataFrame:
        return _count_fixes_in_window(
            df.select(*_WINDOW_SLICE_KEY, *extra_keys)
            .distinct()
            .join(buckets, ["callsign", "hour", *extra_keys])
        )

    totals = count_fixes_per_slice(windows).groupBy(*_WINDOW_SLICE_KEY).agg(*_totals())
    candidates = windows.join(_find_candidate_addresses(windows, buckets), _SPAN_KEY)
    candidate_counts = count_fixes_per_slice(candidates, "icao24").select(
        *_WINDOW_SLICE_KEY, "icao24", F.col("fixes").alias("own_fixes")
    )
    return [
        windows.join(materialize_with_stats(totals).join_side(), _WINDOW_SLICE_KEY),
        candidates.join(
            materialize_with_stats(candidate_counts).join_side(),
            [*_WINDOW_SLICE_KEY, "icao24"],
        ),
    ]


def _find_candidate_addresses(windows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the addresses that could rank first in a window of each span, materialized for joining.

    An address's fix count is bounded below by its count in the span's interior hours and above by its count in the
    full span. An address is pruned if its upper bound ranks behind another address's lower bound.
    """
    is_interior_hour = (F.col("hour") > F.col("first_hour")) & (
        F.col("hour") < F.col("last_hour")
    )
    bucket_sizes = buckets.select(
        "callsign", "hour", "icao24", F.array_size("times").alias("size")
    )
    bounds = materialize(
        windows.select(*_SPAN_KEY, "hour")
        .distinct()
        .join(bucket_sizes, ["callsign", "hour"])
        .groupBy(*_SPAN_KEY, "icao24")
        .agg(
            F.sum(F.when(is_interior_hour, F.col("size")).otherwise(0)).alias(
                "at_least"
            ),
            F.sum("size").alias("at_most"),
        )
    )
    thresholds = materialize_with_stats(
        bounds.groupBy(*_SPAN_KEY).agg(
            F.min(_address_sort_key("at_least")).alias("to_beat")
        )
    )
    candidates = bounds.join(thresholds.join_side(), _SPAN_KEY).filter(
        _address_sort_key("at_most") <= F.col("to_beat")
    )
    return materialize_with_stats(candidates.select(*_SPAN_KEY, "icao24")).join_side()


def _totals() -> list[Column]:
    """Return the aggregate expressions that merge partial fix statistics."""
    return [
        zero_if_null(F.sum("fixes")).alias("fixes"),
        zero_if_null(F.sum("holding_fixes")).alias("holding_fixes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _address_sort_key(fixes: str) -> Column:
    """Build a sort key that ranks a flight's addresses by fix count descending, then by address ascending."""
    return F.struct((-F.col(fixes)).alias("shortfall"), "icao24")
