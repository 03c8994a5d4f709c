"""Time-series and spatial analytics for weather stations. `weather` is `staging.weather`."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.aviation import (
    FLIGHT_CATEGORIES,
    INSTRUMENT_CATEGORIES,
    REPORT_VALID_SECONDS,
    station_airport,
)
from skyledger.functions.columns import all_not_null, alias_columns, zero_if_null
from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.functions.measures import delay_measures
from skyledger.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch,
    period_number,
    periods_between,
    to_epoch,
    to_epoch_micros,
)
from skyledger.operators.boxes import join_boxes
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.sequences import Sequences, within
from skyledger.operators.slicing import TimeSlicing

# Stations beyond this distance are not representative of an airfield's weather.
MAX_STATION_DISTANCE_KM = 150.0


def find_instrument_episodes(weather: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive IFR or LIFR reports, with `start` and `end` in epoch seconds."""

    def is_instrument(report: Column) -> Column:
        return report["flight_category"].isin(*INSTRUMENT_CATEGORIES)

    def is_same_episode(before: Column, after: Column) -> Column:
        return (
            is_instrument(before)
            & is_instrument(after)
            & (after["second"] - before["second"] <= REPORT_VALID_SECONDS)
        )

    is_lifr = (F.col("flight_category") == "LIFR").cast("int")
    runs = _build_report_sequences(weather).runs(
        is_same_episode, over_rows={"lifr_reports": (F.sum, is_lifr)}
    )
    columns = {"start": "first.second", "end": "last.second", "reports": "length"}
    return runs.filter(is_instrument(F.col("first"))).select(
        "icao_id", *alias_columns(columns), "lifr_reports"
    )


def low_visibility_episodes(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarize scheduled arrivals at the station's airport during each episode from `find_instrument_episodes`.

    Flights are pre-aggregated by timestamp and joined on airport and hour, so no episode scans all of an airport's flights.
    """
    episodes = find_instrument_episodes(weather)
    episode_hours = episodes.withColumn(
        "hour", F.explode(periods_between("start", "end", HOUR))
    )
    scheduled_arrival = F.col("due")
    arrival_totals = flights.groupBy(
        "arr_iata", to_epoch_micros("arr_scheduled_utc").alias("due")
    ).agg(
        *delay_measures(
            "total_flights", "cancelled_flights", "delay_sum", "delay_count"
        )
    )
    join_conditions = [
        station_airport("icao_id") == F.col("arr_iata"),
        F.col("hour") == period_number(scheduled_arrival, MICROS_PER_HOUR),
        scheduled_arrival.between(
            F.col("start") * MICROS_PER_SECOND, F.col("end") * MICROS_PER_SECOND
        ),
    ]
    measures = {
        "arrivals": zero_if_null(F.sum("total_flights")),
        "cancelled_flights": zero_if_null(F.sum("cancelled_flights")),
        "avg_delay_minutes": F.try_divide(F.sum("delay_sum"), F.sum("delay_count")),
    }
    time_columns = alias_columns(
        {"episode_start": from_epoch("start"), "episode_end": from_epoch("end")}
    )
    by_episode = episode_hours.join(arrival_totals, join_conditions, "left").groupBy(
        *episodes.columns
    )
    return by_episode.agg(*alias_columns(measures)).select(
        "icao_id", *time_columns, "reports", "lifr_reports", *measures
    )


def count_category_transitions(weather: DataFrame) -> DataFrame:
    """Count flight category transitions between each station's consecutive reports.

    `probability` is the fraction of the station's transitions from that category; for example, IFR to IFR shows
    how likely poor weather is to persist. Pairs of reports more than two hours apart are excluded.
    """
    report_pairs = _build_report_sequences(weather).pairs(
        within(REPORT_VALID_SECONDS, "second")
    )
    categories = alias_columns(
        {
            "from_category": "previous.flight_category",
            "to_category": "current.flight_category",
        }
    )
    transition_counts = report_pairs.groupBy("icao_id", *categories).agg(
        F.count("*").alias("transitions")
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("icao_id", "from_category")
    )
    return transition_counts.withColumn(
        "probability", F.col("transitions") / outgoing_total
    )


def find_nearest_stations(
    airfields: DataFrame, weather: DataFrame, radius_km: float = MAX_STATION_DISTANCE_KM
) -> DataFrame:
    """Find the station nearest to the centre of each airfield's bounding box, or null if none is within `radius_km`.

    Most airfields have no station with a matching code, so the nearest one serves as a proxy. Each station uses its
    last reported location and is joined only to airfields within the search radius.
    """
    coordinates = ("latitude", "longitude")
    station_locations = weather.filter(all_not_null(*coordinates)).select(
        "icao_id", "fetched_at", *coordinates
    )
    stations = greatest_per_key(
        station_locations, ["icao_id"], ["fetched_at", *coordinates]
    )
    centre_columns = {
        "latitude": (F.col("lat_min") + F.col("lat_max")) / 2,
        "longitude": (F.col("lon_min") + F.col("lon_max")) / 2,
    }
    centres = airfields.select(
        "airport_iata", F.struct(*alias_columns(centre_columns)).alias("centre")
    )
    nearest = (
        join_boxes(
            stations, centres.withColumns(_bounding_box(F.col("centre"), radius_km))
        )
        .withColumn("distance_km", distance_km(F.col("centre"), F.struct(*coordinates)))
        .filter(F.col("distance_km") <= radius_km)
        .groupBy("airport_iata")
        .agg(
            F.min(F.struct("distance_km", "icao_id")).alias("station"),
            F.count("*").alias("stations_in_reach"),
        )
    )
    return airfields.join(nearest, "airport_iata", "left").select(
        "airport_iata",
        "station.icao_id",
        "station.distance_km",
        zero_if_null("stations_in_reach").alias("stations_in_reach"),
    )


def _build_report_sequences(weather: DataFrame) -> Sequences:
    """Order each station's reports by epoch `second`, keeping the latest fetch and dropping unknown categories."""
    epoch_second = to_epoch("obs_timestamp")
    observations = weather.dropna(subset="obs_timestamp").select(
        "icao_id", epoch_second.alias("second"), "fetched_at", "flight_category"
    )
    reports = greatest_per_key(
        observations, ["icao_id", "second"], ["fetched_at", "flight_category"]
    ).drop("fetched_at")
    valid_reports = reports.filter(F.col("flight_category").isin(*FLIGHT_CATEGORIES))
    return Sequences(valid_reports, ["icao_id"], ["second"], TimeSlicing(DAY))


def _bounding_box(centre: Column, radius_km: float) -> dict[str, Column]:
    """Return a circle's bounding box, spanning all longitudes if it contains a pole or crosses the antimeridian."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(
        F.asin(math.sin(angular_radius) / F.cos(F.radians(centre["latitude"])))
    )
    wraps_around = (F.abs(centre["latitude"]) + lat_delta >= 90) | (
        F.abs(centre["longitude"]) + lon_delta > 180
    )
    return {
        "lat_min": centre["latitude"] - lat_delta,
        "lat_max": centre["latitude"] + lat_delta,
        "lon_min": F.when(wraps_around, -180.0).otherwise(
            centre["longitude"] - lon_delta
        ),
        "lon_max": F.when(wraps_around, 180.0).otherwise(
            centre["longitude"] + lon_delta
        ),
    }
