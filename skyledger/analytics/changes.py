"""Track changes to flights across successive fetches of the schedule feed.

Rows are deduplicated before the shuffle, so each flight's window partition has at most one row per polling run.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.casts import parse_fetch_time, nearest_int, null_if_placeholder
from skyledger.functions.columns import alias_columns
from skyledger.functions.measures import sum_columns
from skyledger.functions.times import MICROS_PER_HOUR, period_number, to_epoch_micros
from skyledger.plans import staging
from skyledger.plans.staging import FLIGHT_KEY

# A gate change is late if first seen this close to the scheduled time, or after it: passengers are at the old gate.
LATE_NOTICE_THRESHOLD = timedelta(hours=1)


def build_version_history(raw_flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's status and delays, with validity intervals and 1-based versions."""
    tracked_cols = ("flight_status", "dep_delay_minutes", "arr_delay_minutes")
    fetches = staging.flight_fetches(raw_flights).select(
        *FLIGHT_KEY, *tracked_cols, "fetched_at"
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("fetched_at")
    unbounded_window = flight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = fetches.withColumns(
        {
            "fetch": F.row_number().over(flight_window),
            "all_fetches": F.count("*").over(unbounded_window),
            "changed": ~F.struct(*tracked_cols).eqNullSafe(
                F.lag(F.struct(*tracked_cols)).over(flight_window)
            ),
        }
    ).filter("changed")
    return changes.select(
        *FLIGHT_KEY,
        F.row_number().over(flight_window).alias("version"),
        *tracked_cols,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(flight_window).alias("valid_to"),
        (
            F.coalesce(F.lead("fetch").over(flight_window), F.col("all_fetches") + 1)
            - F.col("fetch")
        ).alias("fetches"),
    )


def compute_estimate_accuracy(raw_flights: DataFrame) -> DataFrame:
    """Compute the error between estimated and final delays of landed flights, by airline and lead time in hours."""
    # Wrap the join key in a struct so that null departure times still match.
    join_key = F.struct(*FLIGHT_KEY).alias("flight")
    landed = (
        staging.current_flights(raw_flights)
        .filter(F.col("flight_status") == "landed")
        .dropna(subset=["arr_delay_minutes", "arr_scheduled_utc"])
        .select(join_key, "airline_iata", "arr_delay_minutes", "arr_scheduled_utc")
    )
    estimates = (
        staging.flight_listings(raw_flights)
        .filter(
            F.col("status").isin("scheduled", "active")
            & F.col("arr_delayed").isNotNull()
        )
        .select(join_key, "_fetched_at", nearest_int("arr_delayed").alias("estimate"))
        .dropna(subset="estimate")
        .distinct()
    )
    lead_time_micros = to_epoch_micros("arr_scheduled_utc") - to_epoch_micros(
        parse_fetch_time("_fetched_at")
    )
    error = F.col("estimate").cast("bigint") - F.col("arr_delay_minutes")
    return (
        estimates.join(landed, "flight")
        .groupBy(
            "airline_iata",
            period_number(lead_time_micros, MICROS_PER_HOUR).alias("lead_hours"),
        )
        .agg(
            F.count("*").alias("estimates"),
            F.avg(error).alias("mean_error_minutes"),
            F.avg(F.abs(error)).alias("mean_abs_error_minutes"),
        )
    )


def count_gate_changes(raw_flights: DataFrame) -> DataFrame:
    """Count flights with an assigned gate and their gate changes, per airport, direction and flight date.

    Fetches with no gate are ignored, so a temporarily missing gate does not count as a change.
    """

    def build_gate_assignment(direction: str) -> Column:
        fields = {
            "airport_iata": f"{direction}_iata",
            "direction": F.lit(direction),
            "gate": null_if_placeholder(f"{direction}_gate"),
            "due": f"{direction}_scheduled_utc",
        }
        return F.struct(*alias_columns(fields))

    group_keys = ("airport_iata", "direction", "flight_date")
    flight_window = Window.partitionBy(*FLIGHT_KEY, *group_keys).orderBy("fetched_at")
    per_flight = (
        staging.flight_fetches(raw_flights)
        .select(
            *FLIGHT_KEY,
            "flight_date",
            "fetched_at",
            F.inline(
                F.array(build_gate_assignment("dep"), build_gate_assignment("arr"))
            ),
        )
        .dropna(subset=["airport_iata", "gate"])
        .withColumn("changed", F.col("gate") != F.lag("gate").over(flight_window))
        .groupBy(*FLIGHT_KEY, *group_keys)
        .agg(
            F.count_if("changed").alias("gate_changes"),
            F.count_if(
                F.col("changed")
                & (F.col("fetched_at") >= F.col("due") - LATE_NOTICE_THRESHOLD)
            ).alias("late_changes"),
        )
    )
    return per_flight.groupBy(*group_keys).agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("gate_changes") > 0).alias("changed_flights"),
        *sum_columns("gate_changes", "late_changes"),
    )
