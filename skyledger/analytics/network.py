"""Graph analytics on the route network. `flights` is `staging.current_flights`."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.airports import MONITORED_CODES
from skyledger.functions.casts import null_if_placeholder
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.functions.measures import sum_columns
from skyledger.functions.times import DAY, MINUTE, floor_to, from_epoch, to_epoch
from skyledger.operators.pagerank import pagerank
from skyledger.runtime.checkpoints import materialize, materialize_with_stats

MIN_CONNECTION = timedelta(minutes=45)


def compute_airport_centrality(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank, with routes weighted by flight count."""
    inter_airport_flights = flights.filter(F.col("dep_iata") != F.col("arr_iata"))
    by_route = inter_airport_flights.groupBy(
        *alias_columns({"source": "dep_iata", "target": "arr_iata"})
    )
    routes = materialize(by_route.agg(F.count("*").alias("weight")))
    endpoints = routes.select("source", "weight", F.lit(0)).union(
        routes.select("target", F.lit(0), "weight")
    )
    traffic = (
        endpoints.toDF("node", "departures", "arrivals")
        .groupBy("node")
        .agg(*sum_columns("departures", "arrivals"))
    )
    return traffic.join(pagerank(routes, damping), "node").withColumnRenamed(
        "node", "airport_iata"
    )


def get_flown_legs(flights: DataFrame) -> DataFrame:
    """Return the airports and delay-adjusted `leaves` and `arrives` times of non-cancelled flights."""

    def delay_adjusted_time(direction: str) -> Column:
        return F.timestamp_add(
            "MINUTE",
            zero_if_null(f"{direction}_delay_minutes"),
            f"{direction}_scheduled_utc",
        )

    return (
        flights.filter(~F.col("flight_status").eqNullSafe("cancelled"))
        .dropna(subset=["dep_iata", "arr_iata"])
        .select(
            "dep_iata",
            "arr_iata",
            delay_adjusted_time("dep").alias("leaves"),
            delay_adjusted_time("arr").alias("arrives"),
        )
        .filter(F.col("arrives") > F.col("leaves"))
    )


def compute_inbound_load(flights: DataFrame) -> DataFrame:
    """Count airborne flights inbound to each airport, with one row per interval in which the count is constant.

    Times are truncated to the minute and codeshare listings are excluded. Takeoffs and landings are netted per minute.
    The running sum is partitioned by day and offset by prior days' totals, so no partition holds a hub's full history.
    """
    legs = get_flown_legs(
        flights.filter(null_if_placeholder("cs_flight_iata").isNull())
    )

    def build_event(time_col: str, delta: int) -> Column:
        return F.struct(
            floor_to(to_epoch(time_col), MINUTE).alias("minute"),
            F.lit(delta).alias("change"),
        )

    events = legs.select(
        "arr_iata",
        F.inline(F.array(build_event("leaves", 1), build_event("arrives", -1))),
    )
    deltas = (
        events.groupBy("arr_iata", "minute")
        .agg(*sum_columns("change"))
        .filter(F.col("change") != 0)
    )
    deltas = materialize(deltas.withColumn("day", floor_to("minute", DAY)))
    airport_window = Window.partitionBy("arr_iata").orderBy("day")
    daily_offsets = deltas.groupBy("arr_iata", "day").agg(
        (F.sum(F.sum("change")).over(airport_window) - F.sum("change")).alias(
            "carried"
        ),
        F.lead(F.min("minute")).over(airport_window).alias("next_days_first"),
    )
    intraday_window = Window.partitionBy("arr_iata", "day").orderBy("minute")
    return (
        deltas.join(daily_offsets, ["arr_iata", "day"])
        .select(
            F.col("arr_iata").alias("airport_iata"),
            from_epoch("minute").alias("valid_from"),
            from_epoch(
                F.coalesce(F.lead("minute").over(intraday_window), "next_days_first")
            ).alias("valid_to"),
            (F.col("carried") + F.sum("change").over(intraday_window)).alias(
                "inbound_flights"
            ),
        )
        .filter(F.col("inbound_flights") > 0)
    )


def find_earliest_arrivals(
    flights: DataFrame,
    start: datetime,
    origins: Sequence[str] = MONITORED_CODES,
    min_connection: timedelta = MIN_CONNECTION,
) -> DataFrame:
    """Find the earliest arrival at each airport from each origin, departing at or after `start` (naive UTC).

    Each iteration extends the frontier (airports whose arrival time just improved) by one flight, until convergence.
    The state between iterations is one row per origin and airport; full paths are never stored.
    """

    def timestamp_literal(value: datetime) -> Column:
        return F.lit(value.isoformat()).cast("timestamp_ntz")

    # For flights with the same route and departure time, only the earliest arrival matters.
    by_departure = (
        get_flown_legs(flights)
        .filter(F.col("leaves") >= timestamp_literal(start))
        .groupBy("dep_iata", "arr_iata", "leaves")
    )
    legs = materialize(by_departure.agg(F.min("arrives").alias("arrives")))
    group_keys = ("origin_iata", "airport_iata")
    arrival = F.col("earliest_arrival")
    # Seed each origin with an arrival at `start - min_connection` so the first leg needs no special case.
    initial_state = {
        "airport_iata": "origin_iata",
        "earliest_arrival": timestamp_literal(start - min_connection),
        "improved": F.lit(True),
    }
    best_arrivals = (
        flights.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(origins))).alias("origin_iata"))
        .select("origin_iata", *alias_columns(initial_state))
    )
    while (
        state := materialize_with_stats(best_arrivals, improved=F.count_if("improved"))
    ).metrics["improved"]:
        is_valid_connection = (F.col("dep_iata") == F.col("airport_iata")) & (
            F.col("leaves") >= arrival + min_connection
        )
        next_legs = legs.join(state.join_side().filter("improved"), is_valid_connection)
        candidates = state.rows.select(
            *group_keys, arrival, arrival.alias("before")
        ).union(next_legs.select("origin_iata", "arr_iata", "arrives", F.lit(None)))
        best_arrivals = candidates.groupBy(*group_keys).agg(
            F.min(arrival).alias("earliest_arrival"),
            (~F.min(arrival).eqNullSafe(F.min("before"))).alias("improved"),
        )
    return state.rows.filter(F.col("origin_iata") != F.col("airport_iata")).drop(
        "improved"
    )
