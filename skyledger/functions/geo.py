"""Geospatial expressions for distances, heading changes and bounding box checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.airports import BoundingBox

EARTH_RADIUS_KM = 6371.0


def is_in_box(bbox: BoundingBox) -> Column:
    """Check whether a row's `latitude` and `longitude` are within the bounding box, inclusive."""
    return F.col("latitude").between(bbox.lat_min, bbox.lat_max) & F.col(
        "longitude"
    ).between(bbox.lon_min, bbox.lon_max)


def distance_km(start: Column, end: Column) -> Column:
    """Compute the haversine (great-circle) distance between two structs with `latitude` and `longitude` fields."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # Floating-point error can push the haversine just outside [0, 1]; abs() guards against that and preserves nulls.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def turn_degrees(heading_before: Column, heading_after: Column) -> Column:
    """Compute the shortest signed angle between two headings: positive for right turns, negative for left."""
    return F.pmod(heading_after - heading_before + 180, F.lit(360)) - 180
