import pytest

from skyledger.analytics.racetracks import detect_racetracks
from tests.support.flying import Leg, simulate_flight
from tests.support.rows import staged_positions


def make_holding_pattern(laps: int, turn_rate: float) -> list[Leg]:
    return [Leg(1), Leg(2, turn_rate)] * 2 * laps


def test_classifies_level_flight_by_track_shape(spark):
    gap_track = simulate_flight(
        "gap", make_holding_pattern(4, 90), altitude=2000, speed=110
    )
    rows = [
        *simulate_flight("right", make_holding_pattern(3, 90), altitude=2000, speed=110)
        * 2,
        *simulate_flight(
            "000001",
            make_holding_pattern(2, -90),
            altitude=4000,
            speed=120,
            callsign="left",
        ),
        *simulate_flight(
            "000001", [Leg(12)], altitude=900, speed=50, callsign="transit"
        ),
        *gap_track[:10],
        *gap_track[13:],
        *simulate_flight(
            "approach", [Leg(4), Leg(2, 45), Leg(3)], altitude=1200, speed=110
        ),
        *simulate_flight(
            "cleared early", [Leg(1), Leg(3, 90)], altitude=2000, speed=110
        ),
        *simulate_flight("tour", [Leg(20, 40)], altitude=600, speed=45),
        *simulate_flight("cruise", [Leg(20)], altitude=10_000, speed=240),
        *simulate_flight(
            "descent", [Leg(8, 90, vertical_rate=-5)], altitude=2900, speed=110
        ),
    ]
    actual = {
        row.callsign or row.icao24: row
        for row in detect_racetracks(staged_positions(spark, rows)).collect()
    }
    assert {name: row.pattern for name, row in actual.items()} == {
        "right": "holding",
        "left": "holding",
        "gap": "holding",
        "approach": "level_approach",
        "cleared early": "partial_lap",
        "tour": "sightseeing",
        "transit": "transit",
    }
    assert [actual[name].laps for name in ("left", "right", "gap")] == pytest.approx(
        [2, 3, 4], abs=0.1
    )
    assert [actual[name].turn_direction for name in ("left", "right", "approach")] == [
        "left",
        "right",
        None,
    ]
    assert (actual["right"].fixes, actual["right"].airports) == (18, ["ATL"])
