"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the malformed responses and unparseable values. Low cardinality produces many ties,
timestamps fall on business rule thresholds, and a single hot key accounts for a third of each feed.
"""

from pathlib import Path
from random import Random

from skyledger.sources.feeds import (
    AIRFIELD_SCHEMA,
    FEEDS,
    FLIGHTS,
    PAYLOAD_SCHEMA,
    POSITIONS,
    WEATHER,
    Feed,
)
from tests.support.rows import (
    format_time,
    day,
    epoch,
    make_flight,
    make_payload,
    make_position,
    make_weather_report,
    make_response,
    write_parquet_file,
)

_AIRPORTS = [
    "ATL",
    "ATL",
    "ATL",
    "ORD",
    "EWR",
    "JFK",
    "XAA",
    "XBB",
    "atl",
    " ATL",
    "",
    "None",
]
_TIMES = [
    "TBD",
    "2024-02-30 25:61",
    "",
    "None",
    "2024-02-28",
    " 2024-02-28T13:00:30.5Z ",
    "2024-03-10 02:30",
]
_DELAYS = [-7.0, 0.0, 0.5, 1.5, 12.5, 15.0, 59.5, 60.0, 240.0, 3e9]
_COORDINATES = [
    (33.64, -84.43),
    (33.65, -84.44),
    (33.76, -84.3),
    (33.4, -84.8),
    (40.7, -73.9),
    (41.0, -74.1),
    (0.0, 0.0),
]
_AIRFIELDS = [
    ("ATL", "Atlanta", 33.4, 34.1, -84.8, -84.2),
    ("XAA", "Wide Field", 30.0, 45.0, -90.0, -70.0),
    ("XBB", "Point Field", 0.0, 0.0, 0.0, 0.0),
    ("XCC", "Date Line Field", 51.0, 52.0, 179.0, 180.0),
]
_EXTREMES = {
    "double": [1e30, -1e30, 2**31 - 1, -(2**31), 1e-300, -0.0],
    "long": [0, 4_102_444_800],
    "string": [
        "9999-12-31 23:59:59.999999",
        "0001-01-01",
        "1582-10-10 12:00",
        "../a=b/%2F*",
        "𝔘\0",
        "9" * 5_000,
    ],
}
_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "{}",
    "[]",
    '{"response": [{"flight_iata": "X',
    "[1, null]",
]


def write_awkward_tables(folder: Path, seed: int = 1) -> None:
    random = Random(seed)
    _write_tables(
        folder, {feed: generate_raw_rows(feed, random) for feed in FEEDS}, random
    )


def write_extreme_tables(folder: Path) -> None:
    """Write edge-case tables with about 1/12 of the double, long and string values replaced by extreme values."""
    random = Random(2)

    def inject_extremes(feed: Feed, row: dict) -> dict:
        fields = [
            field
            for field in feed.record
            if field.dataType.typeName() in _EXTREMES and random.random() < 1 / 12
        ]
        return row | {
            field.name: random.choice(_EXTREMES[field.dataType.typeName()])
            for field in fields
        }

    rows_by_feed = {
        feed: [inject_extremes(feed, row) for row in generate_raw_rows(feed, random)]
        for feed in FEEDS
    }
    _write_tables(folder, rows_by_feed, random)


def write_empty_tables(folder: Path) -> None:
    _write_tables(folder, {feed: [] for feed in FEEDS}, Random(0))


def generate_raw_rows(feed: Feed, random: Random, count: int = 900) -> list[dict]:
    """Generate raw feed rows with occasional nulls in every field and about 10% of rows duplicated."""
    make_row = {
        FLIGHTS: _random_flight,
        WEATHER: _random_weather_report,
        POSITIONS: _random_position,
    }[feed]
    rows = []
    for _ in range(count // 6 if feed is WEATHER else count):
        row = make_row(random) | {
            name: None for name in feed.record.names if random.random() < 0.04
        }
        if random.random() < 0.1:
            row["date"] = day(3)
        rows += [row] * random.choice([1] * 9 + [2])
    random.shuffle(rows)
    return rows


def _random_flight(random: Random) -> dict:
    flight_number = 1 if random.random() < 1 / 3 else random.randrange(2, 20)
    departure_minute = random.choice([0, 0, 45, 120, 180, 300, 480, 715, 2160, 2300])
    flight = make_flight(
        f"X{flight_number}",
        departure_minute,
        takes=random.choice([-30, 0, 60, 75, 120, 120]),
        fetched=departure_minute + random.choice([-120, -60, 0.005, 60, 780]),
        flight_icao=random.choice([f"XQN{flight_number % 5}"] * 8 + ["", "None"]),
        airline_iata=random.choice(["X", "Y", "é"]),
        dep_iata=random.choice(_AIRPORTS),
        arr_iata=random.choice(_AIRPORTS),
        dep_gate=random.choice(["A1", "A2", "None"]),
        arr_gate=random.choice(["B1", "B2", ""]),
        cs_flight_iata=random.choice([None, None, None, "X1", "X99", "nan", ""]),
        status=random.choice(
            ["landed", "landed", "active", "scheduled", "cancelled", "Cancelled"]
        ),
        dep_delayed=random.choice(_DELAYS),
        arr_delayed=random.choice(_DELAYS),
        delayed=random.choice(["12", "12.0", "12.5", "n/a", "None", "99999999999"]),
        arr_actual=random.choice([format_time(departure_minute + 130), *_TIMES]),
    )
    fields_to_corrupt = [
        name
        for name in ("dep_time_utc", "arr_time_utc", "arr_time")
        if random.random() < 0.08
    ]
    return flight | {name: random.choice(_TIMES) for name in fields_to_corrupt}


def _random_weather_report(random: Random) -> dict:
    observation_minute = random.choice([0, 0, 660, 2160]) + 60 * random.randrange(-1, 6)
    latitude, longitude = random.choice([*_COORDINATES, (51.4, -179.9)])
    layer = {
        "cover": random.choice(["FEW", "BKN", "OVC", None]),
        "base": random.choice([400, 500, 3000, None]),
    }
    return make_weather_report(
        random.choice(
            ["KATL", "KATL", "KATL", "PATL", "KEWR", "KXAA", "katl", "K", ""]
        ),
        observation_minute,
        fetched=observation_minute + random.choice([0, 30, 900]),
        fltcat=random.choice(
            ["VFR", "MVFR", "IFR", "IFR", "LIFR", "LIFR", "vfr", "UNK", ""]
        ),
        reporttime=random.choice([format_time(observation_minute), *_TIMES]),
        temp=random.choice([-3.0, 0.0, 21.0]),
        wspd=random.choice([0.0, 6.5, 7.5, 20.0, 4e9]),
        wdir=random.choice(["90", "210", "270", "VRB", "None"]),
        visib=random.choice(["0.25", "1", "3", "5", "10+", "1/2", ""]),
        clouds=random.choice([[], [layer], [{"cover": "OVX", "base": 900}, layer]]),
        rawob=random.choice(
            [
                "KATL 281153Z 27015G28KT 10SM",
                "KATL VRB03KT RMK 27015G40KT",
                "RMK",
                "None",
                "",
            ]
        ),
        lat=latitude,
        lon=longitude,
    )


def _random_position(random: Random) -> dict:
    start = random.choice([0, 0, 3000, 42_900, 129_600])
    second = start + 60 * random.randrange(25) + random.choice([0, 0, 0, 1])
    latitude, longitude = random.choice([_COORDINATES[0]] * 6 + _COORDINATES)
    position = make_position(
        (
            "000001"
            if random.random() < 1 / 3
            else random.choice(["abc123", "ABC123", "def456", "a00000", ""])
        ),
        second,
        fetched=second // 60 + random.choice([1, 1, 2, 800]),
        callsign=random.choice(
            ["XQN1    ", "XQN1", "XQN2  ", "XQN3", "XQN4\t", "xqn1", "    "]
        ),
        latitude=latitude,
        longitude=longitude,
        on_ground=random.random() < 0.1,
        baro_altitude=random.choice([600.0, 600.0, 1500.0, 2999.0] * 3 + [3000.0]),
        vertical_rate=random.choice([0.0] * 12 + [1.9, 2.0, -2.0, -6.0]),
        velocity=random.choice([0.0, 80.0, 130.0]),
    )
    return position | (
        {"time_position": epoch(-20_000)} if random.random() < 0.01 else {}
    )


def _random_payloads(feed: Feed, random: Random) -> list[dict]:
    valid = [make_response(feed, generate_raw_rows(feed, random, 24)) for _ in range(8)]
    bodies = [
        *valid,
        valid[0],
        {"error": {"code": "limit"}, "response": [{"flight_iata": "X7"}]},
        *_MALFORMED_BODIES,
    ]
    responses = [(body, 200) for body in bodies] + [(valid[1], 503), (None, None)]
    return [
        make_payload(
            payload_id, body, fetched=random.choice([0.005, 60, 1500]), status=status
        )
        for payload_id, (body, status) in enumerate(responses)
    ]


def _write_tables(
    folder: Path, rows_by_feed: dict[Feed, list[dict]], random: Random
) -> None:
    for feed, rows in rows_by_feed.items():
        write_parquet_file(folder / f"{feed.raw_table}.parquet", feed.raw_schema, rows)
        write_parquet_file(
            folder / f"{feed.payload_table}.parquet",
            PAYLOAD_SCHEMA,
            _random_payloads(feed, random) if rows else [],
        )
    write_parquet_file(
        folder / "raw_flights_early.parquet",
        FLIGHTS.raw_schema[2:],
        rows_by_feed[FLIGHTS][:50],
    )
    airfields = [dict(zip(AIRFIELD_SCHEMA.names, airfield)) for airfield in _AIRFIELDS]
    write_parquet_file(
        folder / "airfield_boxes.parquet",
        AIRFIELD_SCHEMA,
        airfields if rows_by_feed[POSITIONS] else [],
    )
