"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group and task instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.plans.congestion import AIRPORT_HOUR, timed_airport_positions

FREQUENT_SHARE = 0.01

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_BUCKET_BITS = 14
# The rank error of an approximate quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# Table-wide sketches are merged in two stages so that no single task receives every partition's sketch.
_MERGE_BUCKETS = 512


def estimate_aircraft_counts(positions: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per monitored airport by hour, by day and overall, by rolling up hourly sketches."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), _HLL_BUCKET_BITS).alias("sketch")
    hourly = (
        timed_airport_positions(positions)
        .groupBy(*AIRPORT_HOUR)
        .agg(F.count("*").alias("reports"), sketch)
    )
    hour = F.col("hour_window")
    period_starts = {"hour": hour, "day": hour.cast("date"), "all": F.lit(None)}
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.cast("timestamp_ntz").alias("period_start"),
        )
        for grain, start in period_starts.items()
    ]
    by_period = hourly.select("*", F.inline(F.array(*periods))).groupBy(
        "airport_iata", "grain", "period_start"
    )
    return by_period.agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_aircraft"),
    )


def estimate_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of arrival delay per airport and day."""
    by_day = flights.dropna(subset="arr_delay_minutes").groupBy(
        F.col("arr_iata").alias("airport_iata"), "flight_date"
    )
    return by_day.agg(
        F.count("*").alias("flights"),
        *_percentiles("arr_delay_minutes", (50, 90, 99), "delay_minutes"),
    )


def estimate_altitude_percentiles(positions: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of airborne altitude, in metres, per monitored airport and hour."""
    airborne = timed_airport_positions(positions).filter(
        ~F.col("on_ground") & F.col("baro_altitude").isNotNull()
    )
    by_hour = airborne.groupBy(*AIRPORT_HOUR)
    return by_hour.agg(
        F.count("*").alias("reports"),
        *_percentiles("baro_altitude", (10, 50, 90), "altitude"),
    )


def find_frequent_aircraft(
    positions: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return every ICAO address with at least `min_share` of all positions, and none with less than half that share.

    A frequent-items sketch tracking m addresses has an error of at most 3.5/m of the row count, regardless of row
    order. The sketch is sized for an error below 10% of `min_share`, and results are filtered at 75% of `min_share`.
    """
    max_items_tracked = F.lit(int(40 / min_share))
    top_k = F.lit(int(2 / min_share))
    by_bucket = positions.groupBy(
        (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    )
    partial_sketches = by_bucket.agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("icao24"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("reports"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Spark fails when combining zero sketches. Group by a constant key so that empty input produces no groups.
    estimates = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("leaders"),
        F.sum("reports").alias("total_reports"),
    )
    top_aircraft = estimates.select(
        F.inline("leaders").alias("icao24", "approx_reports"), "total_reports"
    )
    return top_aircraft.filter(
        F.col("approx_reports") >= 0.75 * min_share * F.col("total_reports")
    )


def _percentiles(column: str, percents: Sequence[int], suffix: str) -> list[Column]:
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return alias_columns(
        {
            f"p{percent}_{suffix}": estimates[index]
            for index, percent in enumerate(percents)
        }
    )
