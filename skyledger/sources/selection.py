"""Filter feeds to the monitored airports, stations and area. All three filters are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.airports import CONTINENTAL_US, MONITORED_STATIONS, BoundingBox
from skyledger.functions.aviation import is_monitored
from skyledger.functions.geo import is_in_box


def filter_monitored_flights(raw_flights_df: DataFrame) -> DataFrame:
    """Return each row once per monitored arrival or departure airport, adding `airport_iata` and `direction`."""
    arrival = F.struct(
        F.col("arr_iata").alias("airport_iata"), F.lit("arr").alias("direction")
    )
    departure = F.struct(
        F.col("dep_iata").alias("airport_iata"), F.lit("dep").alias("direction")
    )
    return (
        raw_flights_df.filter(is_monitored("arr_iata") | is_monitored("dep_iata"))
        .select(F.inline(F.array(arrival, departure)), "*")
        .filter(is_monitored("airport_iata"))
    )


def filter_monitored_stations(raw_weather_df: DataFrame) -> DataFrame:
    """Return the weather reports from stations at monitored airports."""
    return raw_weather_df.filter(F.col("icaoid").isin(*MONITORED_STATIONS))


def filter_positions_in_area(
    raw_positions_df: DataFrame, area: BoundingBox = CONTINENTAL_US
) -> DataFrame:
    """Return the positions within the bounding box, bounds inclusive."""
    return raw_positions_df.filter(is_in_box(area))
