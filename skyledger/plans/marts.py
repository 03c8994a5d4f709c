"""The four marts, built from staged flights, weather and positions. Each is returned in its storage sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import airport_name, severity_rank, station_airport
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.functions.measures import delay_measures, percent
from skyledger.operators.fanout import fan_out_join
from skyledger.plans import congestion, pairing
from skyledger.runtime.checkpoints import materialize, materialize_with_stats
from skyledger.runtime.sizing import broadcast_if_small

AIRPORT_DELAYS = "mart_airport_delays"
FLIGHT_DETAILS = "mart_flight_details"
WEATHER_IMPACT = "mart_weather_impact"
AIRPORT_CONGESTION = "mart_airport_congestion"
MARTS = (AIRPORT_DELAYS, FLIGHT_DETAILS, WEATHER_IMPACT, AIRPORT_CONGESTION)

FLIGHT_SUMS = (
    "total_flights",
    "cancelled_flights",
    "delayed_flights",
    "delay_sum",
    "delay_count",
)
WEATHER_SUMS = ("reports", "temp_sum", "temp_count", "wind_sum", "wind_count")

# Flight-observation columns included in the flight detail mart.
_DETAIL_COLUMNS = """
    flight_date flight_status flight_iata flight_number
    dep_iata dep_scheduled dep_actual dep_delay_minutes
    arr_iata arr_scheduled arr_actual arr_delay_minutes
    total_delay_minutes duration_minutes airline_iata airline_icao aircraft_icao
    arr_flight_category arr_temp_c arr_wind_speed_knots arr_wind_gust_knots
    arr_visibility arr_weather_phenomena arr_sky_cover fetched_at
""".split()

# Flight-observation columns renamed in the weather impact mart.
_IMPACT_NAMES = {
    "arr_iata": "airport_iata",
    "arr_flight_category": "flight_category",
    "arr_delay_minutes": "delay_minutes",
}


def sort_order(mart: str) -> list[Column]:
    """Return the mart's sort keys: newest first, nulls last."""
    return {
        AIRPORT_DELAYS: [F.desc("flight_date"), F.desc("total_flights")],
        FLIGHT_DETAILS: [F.desc("flight_date"), F.asc_nulls_last("arr_scheduled")],
        WEATHER_IMPACT: [F.desc("flight_date"), F.desc("weather_severity_rank")],
        AIRPORT_CONGESTION: [F.desc("hour_window"), F.desc("aircraft_count")],
    }[mart]


def flight_totals(flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute mergeable punctuality totals by arrival airport, flight date and any extra keys."""
    grouped = flights.groupBy(
        F.col("arr_iata").alias("airport_iata"), "flight_date", *extra_keys
    )
    return grouped.agg(*delay_measures(*FLIGHT_SUMS, "max_delay_minutes"))


def weather_totals(weather: DataFrame) -> DataFrame:
    """Compute mergeable weather totals by airport and flight category."""
    keys = alias_columns(
        {
            "airport_iata": station_airport("icao_id"),
            "weather_category": "flight_category",
        }
    )
    return weather.groupBy(*keys).agg(
        F.count("*").alias("reports"),
        F.sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_count"),
        F.sum("wind_speed_knots").alias("wind_sum"),
        F.count("wind_speed_knots").alias("wind_count"),
    )


def airport_delays_from_totals(
    flights_by_date: DataFrame, weather_by_category: DataFrame
) -> DataFrame:
    """Build the unsorted airport delay mart from `flight_totals` and `weather_totals`.

    A group's pairs are the Cartesian product of its flights and observations. Pair counts are therefore products, and
    a mean over pairs equals the mean over the join side that the value comes from.
    """
    pairs_per_flight = F.coalesce("reports", F.lit(1))

    def rounded_mean(prefix: str, scale: int) -> Column:
        return F.round(F.try_divide(f"{prefix}_sum", f"{prefix}_count"), scale)

    metrics = {
        **{
            name: F.col(name) * pairs_per_flight
            for name in ("total_flights", "cancelled_flights", "delayed_flights")
        },
        "avg_delay_minutes": rounded_mean("delay", 2),
        "max_delay_minutes": "max_delay_minutes",
        "cancellation_rate_pct": F.round(
            percent("cancelled_flights", "total_flights"), 2
        ),
        "delay_rate_pct": F.round(percent("delayed_flights", "total_flights"), 2),
        "avg_temp_c": rounded_mean("temp", 1),
        "avg_wind_speed_knots": rounded_mean("wind", 1),
    }
    joined = flights_by_date.join(weather_by_category, "airport_iata", "left")
    return joined.select(
        "airport_iata", "flight_date", "weather_category", *alias_columns(metrics)
    )


def airport_delays(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate delays and cancellations over flight-observation pairs by arrival airport, date and weather category."""
    delays = airport_delays_from_totals(flight_totals(flights), weather_totals(weather))
    return delays.orderBy(*sort_order(AIRPORT_DELAYS))


def flight_details(
    flights: DataFrame,
    weather: DataFrame,
    order: Sequence[Column] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return one row per flight-observation pair. `order` overrides the sort order and may only use flight columns."""
    order = sort_order(FLIGHT_DETAILS) if order is None else order
    pairs = pairing.flights_with_weather(
        flights, weather, _DETAIL_COLUMNS, order, stored
    )
    return pairs.withColumnRenamed("arr_flight_category", "weather_category")


def weather_impact(
    flights: DataFrame, weather: DataFrame, stored: bool = False
) -> DataFrame:
    """Return each flight-observation pair that has a flight category, with its severity rank and group size."""
    group_keys = ["airport_iata", "flight_category"]
    weather_cols = [
        "flight_category",
        "visibility",
        "wind_speed_knots",
        "temp_c",
        "sky_cover",
    ]
    rank_col = "weather_severity_rank"
    flights = flights.select(
        "flight_iata", "flight_date", "arr_iata", "arr_delay_minutes", "flight_status"
    )
    flights = flights if stored else materialize(flights)
    counts = counted_weather_impact(flights, weather).withColumnRenamed(
        pairing.ROW_COUNT_COLUMN, "flights_in_category"
    )
    groups = materialize_with_stats(counts.withColumn(rank_col, zero_if_null(rank_col)))
    observations = weather.select(
        station_airport("icao_id").alias("airport_iata"), *weather_cols
    )
    reports = observations.join(groups.join_side(), group_keys)
    # The mart is sorted by severity. Joining each flight to its airport's severity ranks (0 for null) gives the flights
    # the full sort key, so they can be sorted before the fan-out join.
    ranks = broadcast_if_small(
        groups.rows.select("airport_iata", rank_col).distinct(), groups.size_bytes
    )
    flights_by_rank = flights.withColumnsRenamed(_IMPACT_NAMES).join(
        ranks, "airport_iata"
    )
    pairs = fan_out_join(
        flights_by_rank,
        reports,
        ["airport_iata", rank_col],
        order=sort_order(WEATHER_IMPACT),
    )
    return pairs.withColumn(rank_col, F.nullif(rank_col, F.lit(0))).select(
        "airport_iata",
        "flight_date",
        *weather_cols,
        "delay_minutes",
        "flight_status",
        "flights_in_category",
        rank_col,
    )


def counted_weather_impact(
    flights: DataFrame, weather: DataFrame, *flight_columns: str
) -> DataFrame:
    """Return the weather impact mart pre-aggregated by airport, category, severity and the given flight columns."""
    pair_counts = pairing.counted_pairs(
        flights, weather, flight_columns
    ).withColumnsRenamed(_IMPACT_NAMES)
    categorized = pair_counts.filter(F.col("flight_category").isNotNull())
    return categorized.withColumn(
        "weather_severity_rank", severity_rank("flight_category")
    )


def congestion_by_ingestion_date(positions: DataFrame) -> DataFrame:
    """Return the congestion mart's rows with their ingestion date. No row spans multiple ingestion dates."""
    matched = congestion.airport_positions(positions).withColumn(
        "snapshot_date", F.col("fetched_at").cast("date")
    )
    metrics = congestion.traffic_metrics(
        matched, ["ingestion_date", "airport_iata", "hour_window", "snapshot_date"]
    )
    date_col, airport_col, *other_cols = metrics.columns
    return metrics.select(
        date_col,
        airport_col,
        airport_name(airport_col).alias("airport_name"),
        *other_cols,
    )


def airport_congestion(positions: DataFrame) -> DataFrame:
    """Aggregate traffic by monitored airport and hour. An hour fetched or ingested on two dates has a row for each."""
    return (
        congestion_by_ingestion_date(positions)
        .drop("ingestion_date")
        .orderBy(*sort_order(AIRPORT_CONGESTION))
    )
