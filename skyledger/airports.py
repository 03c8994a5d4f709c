"""Monitored airports and the bounding boxes used to count their traffic."""

from typing import NamedTuple


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


class Airport(NamedTuple):
    """An airport's IATA code, full name, and the bounding box used to attribute traffic to it."""

    iata: str
    name: str
    box: BoundingBox


# The seven monitored airports and their bounding boxes.
MONITORED_AIRPORTS = (
    Airport(
        "EWR", "Newark Liberty International", BoundingBox(40.3, 41.2, -74.6, -73.7)
    ),
    Airport(
        "ORD", "Chicago O'Hare International", BoundingBox(41.6, 42.3, -88.2, -87.5)
    ),
    Airport(
        "SFO", "San Francisco International", BoundingBox(37.3, 37.9, -122.6, -122.0)
    ),
    Airport(
        "JFK", "John F Kennedy International", BoundingBox(40.4, 41.0, -74.1, -73.6)
    ),
    Airport(
        "LAX", "Los Angeles International", BoundingBox(33.6, 34.3, -118.7, -118.1)
    ),
    Airport("ATL", "Hartsfield-Jackson Atlanta", BoundingBox(33.4, 34.1, -84.8, -84.2)),
    Airport(
        "DFW", "Dallas Fort Worth International", BoundingBox(32.6, 33.3, -97.4, -96.8)
    ),
)

MONITORED_CODES = tuple(airport.iata for airport in MONITORED_AIRPORTS)

# In the contiguous United States, a weather station ID is the airport code prefixed with "K".
MONITORED_STATIONS = tuple(f"K{code}" for code in MONITORED_CODES)

# Bounding box used to poll aircraft positions.
CONTINENTAL_US = BoundingBox(25.0, 50.0, -125.0, -65.0)
