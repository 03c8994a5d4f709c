"""Response formats and raw table schemas for the three polled feeds."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A saved HTTP response. Status and body are null after a timeout.
PAYLOAD_SCHEMA = _build_schema(
    payload_id=LongType(),
    fetched_at=StringType(),
    http_status=IntegerType(),
    body=StringType(),
)

# An airfield's bounding box, in degrees.
AIRFIELD_SCHEMA = _build_schema(
    airport_iata=StringType(),
    airport_name=StringType(),
    lat_min=DoubleType(),
    lat_max=DoubleType(),
    lon_min=DoubleType(),
    lon_max=DoubleType(),
)

# Added to every record at ingestion: the run's start time, the source label and the partition date.
_INGESTION_METADATA_SCHEMA = _build_schema(
    _fetched_at=StringType(), _source=StringType(), date=DateType()
)

# Flight schedule fields. Times are local unless suffixed `_utc`, and `_ts` fields are epoch seconds.
_FLIGHT_RECORD_SCHEMA = _build_schema(
    airline_iata=StringType(),
    airline_icao=StringType(),
    flight_iata=StringType(),
    flight_icao=StringType(),
    flight_number=StringType(),
    dep_iata=StringType(),
    dep_icao=StringType(),
    dep_terminal=StringType(),
    dep_gate=StringType(),
    dep_time=StringType(),
    dep_time_utc=StringType(),
    dep_estimated=StringType(),
    dep_actual=StringType(),
    dep_actual_utc=StringType(),
    arr_iata=StringType(),
    arr_icao=StringType(),
    arr_terminal=StringType(),
    arr_gate=StringType(),
    arr_baggage=StringType(),
    arr_time=StringType(),
    arr_time_utc=StringType(),
    arr_estimated=StringType(),
    arr_actual=StringType(),
    arr_actual_utc=StringType(),
    cs_airline_iata=StringType(),
    cs_flight_iata=StringType(),
    status=StringType(),
    duration=DoubleType(),
    delayed=StringType(),
    dep_delayed=DoubleType(),
    arr_delayed=DoubleType(),
    aircraft_icao=StringType(),
    arr_time_ts=LongType(),
    dep_time_ts=LongType(),
    live=StringType(),
    aircraft=StringType(),
)

# Schedule fields whose structure varies between records, so they are always stored as strings.
VOLATILE_FLIGHT_FIELDS = ("live", "aircraft")

# Weather report fields, with lowercased names.
_WEATHER_RECORD_SCHEMA = _build_schema(
    icaoid=StringType(),
    obstime=LongType(),
    reporttime=StringType(),
    temp=DoubleType(),
    dewp=DoubleType(),
    wdir=StringType(),
    wspd=DoubleType(),
    visib=StringType(),
    wxstring=StringType(),
    cover=StringType(),
    clouds=ArrayType(_build_schema(cover=StringType(), base=LongType())),
    fltcat=StringType(),
    altim=DoubleType(),
    slp=DoubleType(),
    lat=DoubleType(),
    lon=DoubleType(),
    name=StringType(),
    rawob=StringType(),
)

# Aircraft state vector fields, in the order the feed sends them.
_POSITION_RECORD_SCHEMA = _build_schema(
    icao24=StringType(),
    callsign=StringType(),
    origin_country=StringType(),
    time_position=LongType(),
    last_contact=LongType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    baro_altitude=DoubleType(),
    on_ground=BooleanType(),
    velocity=DoubleType(),
    true_track=DoubleType(),
    vertical_rate=DoubleType(),
    sensors=ArrayType(LongType()),
    geo_altitude=DoubleType(),
    squawk=StringType(),
    spi=BooleanType(),
    position_source=IntegerType(),
)


@dataclass(frozen=True)
class Feed:
    """Configuration for a polled feed.

    `list_key` is the response key that holds the records; if unset, the response is a top-level array.
    A response containing `error_key` counts as failed, regardless of its value. Records are objects, or arrays of
    values in column order if `positional`. `json_names` lists the JSON field names that differ in case from their
    column names. With `verbatim_numbers`, numbers in string columns keep their original formatting.
    """

    name: str
    source: str
    raw_table: str
    payload_table: str
    poll_seconds: int
    record: StructType = field(compare=False, repr=False)
    list_key: str | None = None
    error_key: str | None = None
    positional: bool = False
    json_names: tuple[str, ...] = ()
    verbatim_numbers: bool = False

    @property
    def raw_schema(self) -> StructType:
        return StructType(self.record.fields + _INGESTION_METADATA_SCHEMA.fields)

    def json_name(self, column: str) -> str:
        return next(
            (name for name in self.json_names if name.lower() == column), column
        )


FLIGHTS = Feed(
    name="flights",
    source="airlabs",
    raw_table="raw_flights",
    payload_table="schedule_payloads",
    poll_seconds=3600,
    record=_FLIGHT_RECORD_SCHEMA,
    list_key="response",
    error_key="error",
    verbatim_numbers=True,
)

WEATHER = Feed(
    name="weather",
    source="noaa_metar",
    raw_table="raw_weather",
    payload_table="metar_payloads",
    poll_seconds=1800,
    record=_WEATHER_RECORD_SCHEMA,
    json_names=("icaoId", "obsTime", "reportTime", "wxString", "fltCat", "rawOb"),
    verbatim_numbers=True,
)

POSITIONS = Feed(
    name="positions",
    source="opensky",
    raw_table="raw_positions",
    payload_table="state_payloads",
    poll_seconds=60,
    record=_POSITION_RECORD_SCHEMA,
    list_key="states",
    positional=True,
)

FEEDS = (FLIGHTS, WEATHER, POSITIONS)
