"""Staging models: raw rows with standardized column names and types. Only flights are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import (
    decimal_number,
    parse_fetch_time,
    nearest_int,
    wall_clock,
)
from skyledger.functions.columns import built_once, alias_columns
from skyledger.functions.times import epoch_date, from_epoch
from skyledger.operators.latest import greatest_per_key
from skyledger.sources.feeds import FLIGHTS, VOLATILE_FLIGHT_FIELDS

# A flight's natural key is its number plus the unparsed scheduled departure string, which may be null.
FLIGHT_KEY = ("flight_iata", "dep_time_utc")

# Deduplication order: keep the latest fetch, breaking ties by the greatest row in column order.
_VERSION_ORDER = ("_fetched_at", *FLIGHTS.record.names, "_source")


def flight_listings(raw_flights: DataFrame) -> DataFrame:
    """Return raw rows with a non-null `flight_iata`, dropping the source label and volatile fields.

    These columns come last in the tie-break order, so dropping them can't change any other column of the deduplicated
    row. The volatile fields are also by far the widest.
    """
    return raw_flights.filter(F.col("flight_iata").isNotNull()).drop(
        *VOLATILE_FLIGHT_FIELDS, "_source", "date"
    )


def newest_listings(listings: DataFrame, per: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Keep the latest raw row per flight. Deduplicating subsets and then their union gives the same result."""
    return greatest_per_key(
        listings, per, [name for name in _VERSION_ORDER if name in listings.columns]
    )


def cast_flights(listings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rename and cast raw flight rows to the staging schema, appending `passthrough_columns` unchanged."""
    return listings.select(*_flight_columns(), *passthrough_columns)


def flight_fetches(raw_flights: DataFrame) -> DataFrame:
    """Return flight snapshots: one typed row per flight and fetch, with the full flight key."""
    listings = newest_listings(
        flight_listings(raw_flights), per=(*FLIGHT_KEY, "_fetched_at")
    )
    return cast_flights(listings, "dep_time_utc")


def current_flights(raw_flights: DataFrame) -> DataFrame:
    """Return the `flights` rows with the full flight key and without `source`, as a lightweight input for analyses."""
    return cast_flights(newest_listings(flight_listings(raw_flights)), "dep_time_utc")


def flights(raw_flights: DataFrame) -> DataFrame:
    """Return the latest version of each flight, with typed times and delays."""
    latest = newest_listings(raw_flights.filter(F.col("flight_iata").isNotNull()))
    return cast_flights(latest, "_source").withColumnRenamed("_source", "source")


def weather(raw_weather: DataFrame) -> DataFrame:
    """Stage observations with a non-null station ID. A report fetched by several runs appears once per run."""
    return raw_weather.filter(F.col("icaoid").isNotNull()).select(*_weather_columns())


def positions(raw_positions: DataFrame) -> DataFrame:
    """Stage position reports with a non-null transponder address, in the feed's units: metres and metres per second."""
    return raw_positions.filter(F.col("icao24").isNotNull()).select(
        *_position_columns()
    )


@built_once
def _flight_columns() -> list[Column]:
    return alias_columns(
        {
            "flight_iata": "flight_iata",
            "flight_icao": "flight_icao",
            "flight_number": "flight_number",
            "airline_iata": "airline_iata",
            "airline_icao": "airline_icao",
            "dep_iata": "dep_iata",
            "dep_icao": "dep_icao",
            "dep_terminal": "dep_terminal",
            "dep_gate": "dep_gate",
            "dep_scheduled": wall_clock("dep_time"),
            "dep_scheduled_utc": wall_clock("dep_time_utc"),
            "dep_estimated": wall_clock("dep_estimated"),
            "dep_actual": wall_clock("dep_actual"),
            "dep_delay_minutes": nearest_int("dep_delayed"),
            "arr_iata": "arr_iata",
            "arr_icao": "arr_icao",
            "arr_terminal": "arr_terminal",
            "arr_gate": "arr_gate",
            "arr_baggage": "arr_baggage",
            "arr_scheduled": wall_clock("arr_time"),
            "arr_scheduled_utc": wall_clock("arr_time_utc"),
            "arr_estimated": wall_clock("arr_estimated"),
            "arr_actual": wall_clock("arr_actual"),
            "arr_delay_minutes": nearest_int("arr_delayed"),
            "flight_status": "status",
            "duration_minutes": nearest_int("duration"),
            "total_delay_minutes": nearest_int(decimal_number("delayed")),
            "cs_airline_iata": "cs_airline_iata",
            "cs_flight_iata": "cs_flight_iata",
            "aircraft_icao": "aircraft_icao",
            "flight_date": epoch_date("dep_time_ts"),
            "fetched_at": parse_fetch_time("_fetched_at"),
        }
    )


@built_once
def _weather_columns() -> list[Column]:
    return alias_columns(
        {
            "icao_id": "icaoid",
            "obs_timestamp": from_epoch("obstime"),
            "report_time": wall_clock("reporttime"),
            "temp_c": "temp",
            "dewpoint_c": "dewp",
            "wind_dir": "wdir",
            "wind_speed_knots": nearest_int("wspd"),
            # The raw schema has no gust column. `analytics.reports` parses gusts from the METAR text.
            "wind_gust_knots": F.lit(None).cast("int"),
            "visibility": "visib",
            "weather_phenomena": "wxstring",
            "sky_cover": "cover",
            "cloud_layers": "clouds",
            "flight_category": "fltcat",
            "altimeter_hpa": "altim",
            "sea_level_pressure_hpa": "slp",
            "latitude": "lat",
            "longitude": "lon",
            "station_name": "name",
            "raw_observation": "rawob",
            "fetched_at": parse_fetch_time("_fetched_at"),
            "source": "_source",
        }
    )


@built_once
def _position_columns() -> list[Column]:
    return alias_columns(
        {
            "icao24": "icao24",
            "callsign": F.trim("callsign"),
            "origin_country": "origin_country",
            "position_timestamp": from_epoch("time_position"),
            "last_contact_timestamp": from_epoch("last_contact"),
            "longitude": "longitude",
            "latitude": "latitude",
            "baro_altitude": "baro_altitude",
            "on_ground": "on_ground",
            "velocity": "velocity",
            "true_track": "true_track",
            "vertical_rate": "vertical_rate",
            "geo_altitude": "geo_altitude",
            "squawk": "squawk",
            "spi": "spi",
            "position_source": "position_source",
            "fetched_at": parse_fetch_time("_fetched_at"),
            "source": "_source",
            "ingestion_date": "date",
        }
    )
