"""On-time performance analytics based only on the schedule feed. `flights` is always `staging.current_flights`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.casts import null_if_placeholder
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.functions.measures import delay_measures, sum_columns, weighted_mean
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    period_number,
    periods_between,
    to_epoch_micros,
)
from skyledger.operators.quantiles import quantile, with_positions
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.checkpoints import materialize

_COUNTS = ("total_flights", "cancelled_flights", "delayed_flights")


def deduplicate_codeshares(flights: DataFrame) -> DataFrame:
    """Return one row per operating flight, with its marketing flight numbers and the values of its latest listing."""
    operating_flight = F.coalesce(null_if_placeholder("cs_flight_iata"), "flight_iata")
    value_cols = ("dep_iata", "arr_iata", "flight_status", "arr_delay_minutes")
    sort_keys = {
        "age": -to_epoch_micros("fetched_at"),
        "resold": F.col("flight_iata") != operating_flight,
    }
    by_operating_flight = flights.select(
        operating_flight.alias("operating_flight_iata"),
        "dep_time_utc",
        F.struct(*alias_columns(sort_keys), "flight_iata", *value_cols).alias(
            "listing"
        ),
    ).groupBy("operating_flight_iata", "dep_time_utc")
    return by_operating_flight.agg(
        F.count("*").alias("listings"),
        F.sort_array(F.collect_list("listing.flight_iata")).alias("sold_as"),
        *[F.min("listing")[name].alias(name) for name in value_cols],
    )


def route_performance(flights: DataFrame) -> DataFrame:
    """Compute flight counts and the mean, exact median and exact p90 arrival delay per route and airline."""
    route_keys = ("dep_iata", "arr_iata", "airline_iata")
    delay_col = "arr_delay_minutes"
    histogram = flights.groupBy(*route_keys, delay_col).agg(*delay_measures(*_COUNTS))
    by_route = with_positions(
        histogram, route_keys, delay_col, "total_flights"
    ).groupBy(*route_keys)
    return by_route.agg(
        *sum_columns(*_COUNTS),
        weighted_mean(delay_col, "total_flights").alias("avg_delay_minutes"),
        quantile(delay_col, 0.5).alias("median_delay_minutes"),
        quantile(delay_col, 0.9).alias("p90_delay_minutes"),
    )


def build_delay_cube(flights: DataFrame) -> DataFrame:
    """Aggregate delay metrics over all grouping sets of airport, airline and date.

    `level` is a bitmask of rolled-up dimensions (airport=4, airline=2, date=1) that distinguishes subtotals from real
    nulls. Pre-aggregating to the finest grain means the cube's 8x row expansion applies to groups instead of flights.
    """
    finest_grain = flights.groupBy(
        F.col("arr_iata").alias("airport_iata"), "airline_iata", "flight_date"
    )
    totals = finest_grain.agg(*delay_measures(*_COUNTS, "delay_sum", "delay_count"))
    dimensions = ("airport_iata", "airline_iata", "flight_date")
    cube = totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        *sum_columns(*_COUNTS),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias(
            "avg_delay_minutes"
        ),
    )
    return cube.select("level", *dimensions, *_COUNTS, "avg_delay_minutes")


def compute_rolling_airport_delay(flights: DataFrame, hours: int = 3) -> DataFrame:
    """For each arrival, compute metrics over flights scheduled to arrive at its airport in the preceding `hours`.

    The arrival's own timestamp is excluded. Flights are pre-aggregated by airport and timestamp before windowing.
    The window is partitioned into time buckets, each padded with the rows from its lookback period.
    """
    arrival_keys = ("arr_iata", "arr_scheduled_utc")
    lookback_micros = hours * MICROS_PER_HOUR
    bucket_micros = 8 * lookback_micros
    arrival_micros = F.col("micros")
    arrivals = flights.dropna(subset=arrival_keys).select(
        *FLIGHT_KEY, *arrival_keys, "arr_delay_minutes", "flight_status"
    )
    arrivals = materialize(arrivals)
    bucket_window = Window.partitionBy("arr_iata", "span").orderBy(arrival_micros)

    def rolling_sum(name: str) -> Column:
        # Subtracting running sums takes one pass; a sliding frame would be re-aggregated for every row.
        running_sums = [
            F.sum(name).over(bucket_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (-1, -lookback_micros - 1)
        ]
        return zero_if_null(running_sums[0]) - zero_if_null(running_sums[1])

    metrics = {
        "earlier_flights": rolling_sum("total_flights"),
        "earlier_cancelled": rolling_sum("cancelled_flights"),
        "earlier_avg_delay": F.try_divide(
            rolling_sum("delay_sum"), rolling_sum("delay_count")
        ),
    }
    rolling_stats = (
        arrivals.groupBy(*arrival_keys)
        .agg(
            *delay_measures(
                "total_flights", "cancelled_flights", "delay_sum", "delay_count"
            )
        )
        .withColumn("micros", to_epoch_micros("arr_scheduled_utc"))
        .withColumn(
            "span",
            F.explode(
                periods_between(
                    arrival_micros, arrival_micros + lookback_micros, bucket_micros
                )
            ),
        )
        .withColumns(metrics)
        .filter(F.col("span") == period_number(arrival_micros, bucket_micros))
    )
    return arrivals.join(rolling_stats, list(arrival_keys)).select(
        *FLIGHT_KEY, *arrival_keys, "arr_delay_minutes", *metrics
    )
