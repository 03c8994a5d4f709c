"""Joins between flights and the weather observations at their arrival airport.

The join has no time condition: a flight matches every stored observation for its airport, so downstream marts count
flight-observation pairs, not flights. For one report per flight, see `analytics.weather`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import station_airport
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.operators.fanout import fan_out_join
from skyledger.runtime.checkpoints import materialize

# Maps each arrival weather alias to its staged weather column.
_ARRIVAL_WEATHER = {
    "arr_weather_obs_time": "obs_timestamp",
    "arr_temp_c": "temp_c",
    "arr_dewpoint_c": "dewpoint_c",
    "arr_wind_dir": "wind_dir",
    "arr_wind_speed_knots": "wind_speed_knots",
    "arr_wind_gust_knots": "wind_gust_knots",
    "arr_visibility": "visibility",
    "arr_weather_phenomena": "weather_phenomena",
    "arr_sky_cover": "sky_cover",
    "arr_flight_category": "flight_category",
}

# The columns of a flight-observation pair.
PAIR_COLUMNS = """
    flight_date flight_status flight_iata flight_number
    dep_iata dep_terminal dep_scheduled dep_actual dep_delay_minutes
    arr_iata arr_terminal arr_scheduled arr_actual arr_delay_minutes
    total_delay_minutes duration_minutes airline_iata airline_icao aircraft_icao
    arr_weather_obs_time arr_temp_c arr_dewpoint_c arr_wind_dir arr_wind_speed_knots arr_wind_gust_knots
    arr_visibility arr_weather_phenomena arr_sky_cover arr_flight_category
    fetched_at source
""".split()

# In a pre-aggregated dataset, this column holds the number of identical rows that each row represents.
ROW_COUNT_COLUMN = "copies"


def arrival_weather(weather: DataFrame) -> DataFrame:
    """Alias staged observations as arrival weather, with the station's airport as the `arr_iata` join key."""
    return weather.select(
        station_airport("icao_id").alias("arr_iata"), *alias_columns(_ARRIVAL_WEATHER)
    )


def flights_with_weather(
    flights: DataFrame,
    weather: DataFrame,
    columns: Sequence[str] = PAIR_COLUMNS,
    order: Sequence[Column] = (),
    stored: bool = False,
) -> DataFrame:
    """Left join each flight to every observation at its arrival airport. Unmatched flights get null weather.

    `order` may only use flight columns. Flights are read more than once, so they are materialized unless `stored`
    indicates that they already are.
    """

    def prune_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *[name for name in df.columns if name in ("arr_iata", *columns)]
        )

    arrivals = prune_columns(flights) if stored else materialize(prune_columns(flights))
    return fan_out_join(
        arrivals, prune_columns(arrival_weather(weather)), ["arr_iata"], "left", order
    ).select(*columns)


def counted_pairs(
    flights: DataFrame, weather: DataFrame, flight_columns: Sequence[str]
) -> DataFrame:
    """Count flight-observation pairs by `arr_iata`, `arr_flight_category` and the given flight columns.

    Both sides are aggregated before the join and their counts multiplied, which avoids building the individual pairs.
    """
    flight_counts = flights.groupBy("arr_iata", *flight_columns).agg(
        F.count("*").alias("_flights")
    )
    by_category = arrival_weather(weather).groupBy("arr_iata", "arr_flight_category")
    report_counts = by_category.agg(F.count("*").alias("_reports"))
    return flight_counts.join(report_counts, "arr_iata", "left").select(
        "arr_iata",
        *flight_columns,
        "arr_flight_category",
        (F.col("_flights") * F.coalesce("_reports", F.lit(1))).alias(ROW_COUNT_COLUMN),
    )


def copies(df: DataFrame) -> Column:
    """Return the row weight: the `copies` column for a pre-aggregated dataset, otherwise 1."""
    return (
        F.col(ROW_COUNT_COLUMN)
        if ROW_COUNT_COLUMN in df.columns
        else F.lit(1).cast("bigint")
    )


def count_where(df: DataFrame, condition: Column) -> Column:
    """Return an aggregate that counts the rows matching `condition`, weighted by `copies` if `df` is pre-aggregated."""
    return zero_if_null(F.sum(F.when(condition, copies(df))))
