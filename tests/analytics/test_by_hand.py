"""Test analytics against hand-calculated results, covering the boundary cases of each rule."""

import math

import pytest

from skyledger.analytics import audits, changes, flights, network, stations
from skyledger.analytics.taxiing import compute_taxi_times
from skyledger.analytics.winds import compute_approach_winds
from skyledger.sources.feeds import (
    AIRFIELD_SCHEMA,
    FLIGHTS,
    PAYLOAD_SCHEMA,
    POSITIONS,
    WEATHER,
)
from tests.support.rows import (
    DAY,
    time_from_noon,
    format_time,
    day,
    make_flight,
    make_df,
    make_payload,
    make_position,
    raw,
    make_weather_report,
    run,
    staged_flights,
    staged_positions,
    staged_weather,
    table,
    values,
)

KM_PER_DEGREE = 6371 * math.pi / 180


def test_feed_latency(spark):
    reports = [
        make_weather_report(observed=-minutes, fetched=0) for minutes in (1, 2, 4)
    ] + [make_weather_report(obstime=None, date=day(1))]
    positions = [
        make_position(second=30, fetched=0),
        make_position(second=0, fetched=720),
    ]
    assert values(
        audits.compute_feed_latency(
            raw(spark, WEATHER, reports), raw(spark, POSITIONS, positions)
        )
    ) == [
        ("positions", DAY, 1, 0, 0, -30, -30, -30),
        ("positions", day(1), 1, 0, 0, 43_200, 43_200, 43_200),
        ("weather", DAY, 4, 1, 1, 120, pytest.approx(120 + 0.98 * 120), 240),
    ]


def test_column_fill_rates(spark):
    covers_by_date = {
        DAY: ["OVC", "FEW", "None", "none"],
        day(2): ["OVC", "", "nan", None],
    }
    reports = [
        make_weather_report(cover=cover, date=date)
        for date, covers in covers_by_date.items()
        for cover in covers
    ]
    rates = audits.compute_column_fill_rates(
        {WEATHER: raw(spark, WEATHER, reports)}
    ).filter("column_name = 'cover'")
    assert values(rates) == [
        ("weather", DAY, "cover", 3, 4, 75, None),
        ("weather", day(2), "cover", 1, 4, 25, -50),
    ]


def test_feed_gaps(spark):
    positions = [
        make_position(None, fetched=seconds / 60)
        for seconds in (0, 0, 90, 180.000001, 330.000001, 172_800)
    ]
    assert values(audits.feed_gaps({POSITIONS: raw(spark, POSITIONS, positions)})) == [
        (
            "positions",
            time_from_noon(seconds=90),
            time_from_noon(seconds=180.000001),
            1,
        ),
        (
            "positions",
            time_from_noon(seconds=180.000001),
            time_from_noon(seconds=330.000001),
            2,
        ),
        (
            "positions",
            time_from_noon(seconds=330.000001),
            time_from_noon(seconds=172_800),
            2873,
        ),
    ]


def test_mixed_type_fields(spark):
    first = [{"a": 1, "b": "12", "c": "x", "live": "x"}, {}]
    second = [{"a": None, "b": 12.5, "B": [1], "d": None}]
    responses = [(first, 200), (second, 200), (first, 500)]
    payloads = [
        make_payload(i, {"response": records}, status=status)
        for i, (records, status) in enumerate(responses)
    ]
    assert values(
        audits.audit_field_types(make_df(spark, PAYLOAD_SCHEMA, payloads))
    ) == [
        (run(), "B", 0, 0, 0, 1, 2, True),
        (run(), "a", 0, 1, 0, 0, 2, False),
        (run(), "b", 1, 1, 0, 0, 1, True),
        (run(), "c", 1, 0, 0, 0, 2, True),
        (run(), "d", 0, 0, 0, 0, 3, False),
        (run(), "live", 1, 0, 0, 0, 2, True),
    ]


def test_version_history(spark):
    states = [
        (0, "scheduled", None),
        (60, "scheduled", None),
        (120, "active", 4.0),
        (120, "active", 12.5),
    ]
    states += [(180, "active", 11.5), (240, "scheduled", None)]
    listings = [
        make_flight(fetched=minute, status=status, arr_delayed=delay, dep_time_utc=None)
        for minute, status, delay in states
    ]
    assert values(changes.build_version_history(raw(spark, FLIGHTS, listings * 2))) == [
        (
            "X1",
            None,
            1,
            "scheduled",
            None,
            None,
            time_from_noon(0),
            time_from_noon(120),
            2,
        ),
        (
            "X1",
            None,
            2,
            "active",
            None,
            12,
            time_from_noon(120),
            time_from_noon(240),
            2,
        ),
        ("X1", None, 3, "scheduled", None, None, time_from_noon(240), None, 1),
    ]


def test_estimate_accuracy(spark):
    estimates = [(0, 0.0), (1, 30.0), (60, 6.0), (60, 6.5), (120, None), (121, 13.0)]
    listings = [
        make_flight(fetched=minute, status="active", arr_delayed=delay)
        for minute, delay in estimates
    ]
    listings += [
        make_flight(fetched=200, arr_delayed=10.0),
        make_flight("never landed", status="active", arr_delayed=5.0),
    ]
    actual = values(changes.compute_estimate_accuracy(raw(spark, FLIGHTS, listings)))
    assert actual == [("X", -1, 1, 3, 3), ("X", 1, 2, 8, 12), ("X", 2, 1, -10, 10)]


def test_gate_changes(spark):
    gates = {-240: "A1", -180: "None", -120: "A1", -61: "A2", -60: "A1"}
    listings = [
        make_flight(fetched=minute, dep_gate=gate) for minute, gate in gates.items()
    ]
    listings += [make_flight("X2", dep_gate="A1", arr_gate="B1"), make_flight("X3")]
    actual = values(changes.count_gate_changes(raw(spark, FLIGHTS, listings)))
    assert actual == [("ATL", "arr", DAY, 1, 0, 0, 0), ("ORD", "dep", DAY, 2, 1, 2, 1)]


def test_deduplicates_codeshares(spark):
    listings = [
        make_flight("X1", cs_flight_iata="nan", arr_delayed=1.0),
        make_flight("A9", cs_flight_iata="X1", arr_delayed=2.0),
        make_flight("a1", cs_flight_iata="A9", fetched=60),
        make_flight("Z1", cs_flight_iata="A9", arr_delayed=3.0),
    ]
    actual = flights.deduplicate_codeshares(staged_flights(spark, listings))
    assert values(
        actual, "operating_flight_iata", "listings", "sold_as", "arr_delay_minutes"
    ) == [
        ("A9", 2, ["Z1", "a1"], None),
        ("X1", 2, ["A9", "X1"], 1),
    ]


def test_rolling_airport_delay(spark):
    listings = [
        make_flight("A", 0, arr_delayed=10.0),
        make_flight("B", 0, status="cancelled"),
        make_flight("C", 180, arr_delayed=-5.0),
        make_flight("D", 181),
        make_flight("E", 90, arr_iata="atl", arr_delayed=99.0),
        make_flight("F", 90, arr_time_utc="TBD"),
    ]
    actual = flights.compute_rolling_airport_delay(staged_flights(spark, listings))
    assert values(
        actual,
        "flight_iata",
        "earlier_flights",
        "earlier_cancelled",
        "earlier_avg_delay",
    ) == [
        ("A", 0, 0, None),
        ("B", 0, 0, None),
        ("C", 2, 1, 10),
        ("D", 1, 0, -5),
        ("E", 0, 0, None),
    ]


def test_inbound_load_carries_forward_across_unchanged_days(spark):
    listings = [
        make_flight("long", 0, takes=3000),
        make_flight("first", 660, takes=50, arr_delayed=10.0),
        make_flight("relay", 720, takes=30),
        make_flight("resold", 660, cs_flight_iata="first"),
        make_flight("off", 660, status="cancelled"),
    ]
    assert values(network.compute_inbound_load(staged_flights(spark, listings))) == [
        ("ATL", time_from_noon(0), time_from_noon(660), 1),
        ("ATL", time_from_noon(660), time_from_noon(750), 2),
        ("ATL", time_from_noon(750), time_from_noon(3000), 1),
    ]


def test_earliest_arrivals(spark):
    def make_leg(route: str, departure_minute: int, **overrides) -> dict:
        return make_flight(
            route,
            departure_minute,
            takes=60,
            dep_iata=route[0],
            arr_iata=route[1],
            **overrides,
        )

    listings = [
        *[
            make_leg("AB", -1),
            make_leg("AB", -5, dep_delayed=5.0, arr_delayed=5.0),
            make_leg("AC", 0, status="cancelled"),
        ],
        *[make_leg("BC", 104), make_leg("BC", 105, status=None)],
        *[
            make_leg("CA", 300),
            make_leg("CD", 300, arr_delayed=-60.0),
            make_leg("CE", 210),
        ],
    ]
    actual = network.find_earliest_arrivals(
        staged_flights(spark, listings), time_from_noon(0), ["A"]
    )
    assert values(actual) == [
        ("A", "B", time_from_noon(60)),
        ("A", "C", time_from_noon(165)),
        ("A", "E", time_from_noon(270)),
    ]


@pytest.fixture
def changing_weather(spark):
    categories = {0: "IFR", 60: "UNK", 120: "LIFR", 241: "IFR", 270: "IFR", 300: "IFR"}
    reports = [
        make_weather_report(observed=minute, fltcat=category)
        for minute, category in categories.items()
    ]
    return staged_weather(
        spark, [*reports, make_weather_report(observed=270, fetched=400, fltcat="VFR")]
    )


def test_low_visibility_episodes(spark, changing_weather):
    arrivals = zip(
        "ABCD",
        [-1, 0, 120, 121],
        [99.0, 10.0, None, 99.0],
        ["landed", "landed", "cancelled", "landed"],
    )
    listings = [
        make_flight(name, minute, takes=0, arr_delayed=delay, status=status)
        for name, minute, delay, status in arrivals
    ]
    assert values(
        stations.low_visibility_episodes(
            staged_flights(spark, listings), changing_weather
        )
    ) == [
        ("KATL", time_from_noon(0), time_from_noon(120), 2, 1, 2, 1, 10),
        ("KATL", time_from_noon(241), time_from_noon(241), 1, 0, 0, 0, None),
        ("KATL", time_from_noon(300), time_from_noon(300), 1, 0, 0, 0, None),
    ]


def test_category_transitions(changing_weather):
    assert values(stations.count_category_transitions(changing_weather)) == [
        ("KATL", "IFR", "LIFR", 1, 0.5),
        ("KATL", "IFR", "VFR", 1, 0.5),
        ("KATL", "VFR", "IFR", 1, 1.0),
    ]


def test_nearest_stations(spark):
    bounding_boxes = [
        ("TIE", "", -1.0, 1.0, -1.0, 1.0),
        ("DATE", "", 0.0, 0.0, 179.5, 179.5),
        ("FAR", "", 0.0, 0.0, 50.0, 50.0),
    ]
    longitudes = {
        "WEST": -1.0,
        "EAST": 1.0,
        "EDGE": 1.348,
        "BEYOND": 51.35,
        "ACROSS": -179.5,
        "MOVED": 0.0,
    }
    reports = [
        make_weather_report(name, lat=0.0, lon=longitude)
        for name, longitude in longitudes.items()
    ]
    weather = staged_weather(
        spark, [*reports, make_weather_report("MOVED", fetched=30, lat=40.0, lon=0.0)]
    )
    assert values(
        stations.find_nearest_stations(
            table(spark, AIRFIELD_SCHEMA.toDDL(), bounding_boxes), weather
        )
    ) == [
        ("DATE", "ACROSS", pytest.approx(KM_PER_DEGREE), 1),
        ("FAR", None, None, 0),
        ("TIE", "EAST", pytest.approx(KM_PER_DEGREE), 3),
    ]


def test_approach_winds(spark):
    def make_approach(second: int, track: float, altitude: float = 999.0) -> dict:
        return make_position(
            second=second, true_track=track, baro_altitude=altitude, vertical_rate=-2.0
        )

    positions = [
        make_approach(0, 90.0),
        make_approach(1, 210.0),
        make_approach(2, 270.0),
        make_approach(3, 90.0, altitude=1000.0),
    ]
    positions += [
        make_approach(7200, 0.0),
        make_approach(7201, 0.0),
        make_approach(-1, 0.0),
    ]
    reports = [
        make_weather_report(wdir="90", wspd=20.0),
        make_weather_report(observed=-30, wdir="VRB"),
    ]
    assert values(
        compute_approach_winds(
            staged_positions(spark, positions), staged_weather(spark, reports)
        )
    ) == [
        ("ATL", time_from_noon(-60), 1, 0, None, None, 0),
        (
            "ATL",
            time_from_noon(0),
            3,
            3,
            pytest.approx((20 - 10 - 20) / 3),
            pytest.approx(10 * 3**0.5),
            1,
        ),
        ("ATL", time_from_noon(120), 2, 1, pytest.approx(0, abs=1e-9), 20, 0),
    ]


def test_taxi_times(spark):
    def make_movement(minute: int, longitude: float, is_takeoff: bool) -> list[dict]:
        common_fields = {"callsign": "XQN1", "latitude": 0.0, "longitude": longitude}
        airborne_position = make_position(
            second=60 * minute + (10 if is_takeoff else -10), **common_fields
        )
        return [
            make_position(second=60 * minute, on_ground=True, **common_fields),
            airborne_position,
        ]

    takeoffs = [make_movement(minute, 0.0, True) for minute in (-10, 0, 20)]
    landings = [
        make_movement(*minute_and_longitude, False)
        for minute_and_longitude in [(100, 9.0), (110, 9.0), (120, 5.0), (231, 9.0)]
    ]
    positions = [position for pair in takeoffs + landings for position in pair]
    listings = [
        make_flight(
            "X1",
            flight_icao="XQN1",
            dep_actual_utc=format_time(0),
            arr_actual_utc=format_time(230),
        ),
        make_flight(
            "X2",
            flight_icao="XQN1",
            dep_actual_utc=format_time(-131),
            arr_actual_utc="TBD",
        ),
    ]
    bounding_boxes = table(
        spark,
        AIRFIELD_SCHEMA.toDDL(),
        [("ORD", "", 0.0, 1.0, 0.0, 1.0), ("ATL", "", 0.0, 1.0, 8.0, 9.0)],
    )
    assert values(
        compute_taxi_times(
            raw(spark, FLIGHTS, listings),
            raw(spark, POSITIONS, positions * 2),
            bounding_boxes,
        )
    ) == [
        (
            "X1",
            format_time(0),
            "ORD",
            "ATL",
            time_from_noon(0),
            time_from_noon(0),
            time_from_noon(110),
            time_from_noon(230),
            0,
            6600,
            7200,
        ),
        (
            "X2",
            format_time(0),
            "ORD",
            "ATL",
            time_from_noon(-131),
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ]
