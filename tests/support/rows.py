"""Builders for synthetic raw rows with sensible defaults, so tests only specify the fields they care about."""

import json
import os
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.plans import staging
from skyledger.runtime.frames import create_summary_df as from_tuples
from skyledger.sources.feeds import FLIGHTS, POSITIONS, WEATHER, Feed

NOON = datetime(2024, 2, 28, 12)
DAY = NOON.date()

# One point inside the ATL area, and one where the EWR and JFK areas overlap.
ATL_COORDINATES = {"latitude": 33.64, "longitude": -84.43}
EWR_JFK_OVERLAP_COORDINATES = {"latitude": 40.7, "longitude": -73.9}


def time_from_noon(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the datetime at the given offset from NOON."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def epoch(minutes: float = 0, seconds: float = 0) -> int:
    return int(time_from_noon(minutes, seconds).replace(tzinfo=UTC).timestamp())


def format_time(minutes: float = 0) -> str:
    return f"{time_from_noon(minutes):%Y-%m-%d %H:%M}"


def run(minutes: float = 0) -> str:
    return time_from_noon(minutes).replace(tzinfo=UTC).isoformat()


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_flight(
    number: str | None = "X1",
    departure_offset: float = 0,
    takes: float = 120,
    fetched: float = 0,
    **overrides,
) -> dict:
    """Build a raw ORD to ATL flight record lasting `takes` minutes. Other times are minutes from noon."""
    return {
        "flight_iata": number,
        "airline_iata": "X",
        "dep_iata": "ORD",
        "arr_iata": "ATL",
        "dep_time": format_time(departure_offset - 360),
        "dep_time_utc": format_time(departure_offset),
        "dep_time_ts": epoch(departure_offset),
        "arr_time": format_time(departure_offset + takes - 300),
        "arr_time_utc": format_time(departure_offset + takes),
        "status": "landed",
        **_ingestion_metadata(FLIGHTS, fetched),
        **overrides,
    }


def make_weather_report(
    station: str | None = "KATL",
    observed: float = 0,
    fetched: float | None = None,
    **overrides,
) -> dict:
    """Build a raw weather report with VFR conditions. Times are minutes from noon."""
    defaults = {
        "icaoid": station,
        "obstime": epoch(observed),
        "fltcat": "VFR",
        "temp": 10.0,
        "wspd": 5.0,
    }
    return {
        **defaults,
        **_ingestion_metadata(WEATHER, observed if fetched is None else fetched),
        **overrides,
    }


def make_position(
    icao_address: str | None = "abc123",
    second: int = 0,
    fetched: float | None = None,
    **overrides,
) -> dict:
    """Build a raw position record for an aircraft cruising over ATL, `second` seconds from noon."""
    return {
        "icao24": icao_address,
        "time_position": epoch(seconds=second),
        **ATL_COORDINATES,
        "on_ground": False,
        "baro_altitude": 9000.0,
        "velocity": 200.0,
        "vertical_rate": 0.0,
        "true_track": 90.0,
        **_ingestion_metadata(POSITIONS, second / 60 if fetched is None else fetched),
        **overrides,
    }


def make_payload(
    payload_id: int, body: object, fetched: float = 0, status: int | None = 200
) -> dict:
    """Build a saved API response record. The body is serialized as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "fetched_at": run(fetched),
        "http_status": status,
        "body": body_text,
    }


def make_response(feed: Feed, rows: Iterable[dict]) -> object:
    """Build a response body in the feed's API format from the given raw rows."""
    field_names = feed.record.names
    if feed.positional:
        records = [[row.get(name) for name in field_names] for row in rows]
    else:
        records = [
            {feed.json_name(name): row[name] for name in field_names if name in row}
            for row in rows
        ]
    return {feed.list_key: records} if feed.list_key else records


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return from_tuples(spark, schema, rows)


def raw(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, feed.raw_schema, rows)


def staged_flights(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return staging.current_flights(raw(spark, FLIGHTS, rows))


def staged_weather(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return staging.weather(raw(spark, WEATHER, rows))


def staged_positions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return staging.positions(raw(spark, POSITIONS, rows))


def write_parquet_file(
    directory: Path,
    schema: StructType,
    rows: Iterable[dict],
    written: float | None = None,
) -> None:
    """Write a new Parquet file to the directory, optionally setting its mtime to `written` minutes from noon."""
    directory.mkdir(parents=True, exist_ok=True)
    file_path = directory / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), file_path)
    if written is not None:
        os.utime(file_path, (epoch(written), epoch(written)))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _ingestion_metadata(feed: Feed, fetched: float) -> dict:
    return {
        "_fetched_at": run(fetched),
        "_source": feed.source,
        "date": time_from_noon(fetched).date(),
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
