"""Simulate flight tracks leg by leg, with one position report per minute."""

import math
from typing import NamedTuple

from tests.support.rows import make_position

_METRES_PER_DEGREE = 111_195


class Leg(NamedTuple):
    minutes: int
    degrees_per_minute: float = 0.0
    vertical_rate: float = 0.0


def simulate_flight(
    icao24: str,
    legs: list[Leg],
    altitude: float,
    speed: float,
    start=(33.64, -84.75),
    heading=90.0,
    **overrides,
):
    """Return raw position rows for a flight, near ATL by default. `on_ground` is true at or below zero altitude."""
    (latitude, longitude), rows = start, []
    for leg in (leg for leg in legs for _ in range(leg.minutes)):
        course = math.radians(heading + leg.degrees_per_minute / 2)
        latitude += 60 * speed * math.cos(course) / _METRES_PER_DEGREE
        longitude += (
            60
            * speed
            * math.sin(course)
            / _METRES_PER_DEGREE
            / math.cos(math.radians(latitude))
        )
        heading = (heading + leg.degrees_per_minute) % 360
        altitude += 60 * leg.vertical_rate
        state = {
            "latitude": latitude,
            "longitude": longitude,
            "baro_altitude": altitude,
            "on_ground": altitude <= 0,
        }
        motion = {
            "velocity": speed,
            "true_track": heading,
            "vertical_rate": leg.vertical_rate,
        }
        rows.append(
            make_position(
                icao24, 3_000 + 60 * len(rows), **state, **motion, **overrides
            )
        )
    return rows
