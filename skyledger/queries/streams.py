"""Streaming queries. Each replays its full input through a streaming job and returns the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.staging import FLIGHT_KEY
from skyledger.queries import inputs
from skyledger.runtime.checkpoints import new_folder
from skyledger.sources.feeds import POSITIONS, WEATHER, Feed
from skyledger.sources.tables import TableReader
from skyledger.streaming.flights import DelayBoard, DisruptionAlerts, LatestFlights
from skyledger.streaming.holding_weather import HoldingInWeather
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.landing import StreamingIngestion
from skyledger.streaming.positions import AircraftState, AirportVisits, HourlyCongestion
from skyledger.streaming.volume import FeedVolume


def stream_positions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream state vector payloads into an empty store and return the raw positions."""
    return _run_stream_ingest(spark, data_dir, POSITIONS)


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather payloads into an empty store and return the raw observations."""
    return _run_stream_ingest(spark, data_dir, WEATHER)


def stream_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each flight."""
    columns = (
        "airline_iata",
        "dep_iata",
        "arr_iata",
        "flight_status",
        "dep_delay_minutes",
        "arr_delay_minutes",
    )
    return _run_stream_job(spark, data_dir, LatestFlights).select(
        *FLIGHT_KEY, *columns, "flight_date", "fetched_at"
    )


def stream_delay_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations per airport and day."""
    return _run_stream_job(spark, data_dir, DelayBoard)


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per flight and disruption type: reported as cancelled, or as an hour late."""
    return _run_stream_job(spark, data_dir, DisruptionAlerts)


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic metrics per monitored airport and hour."""
    return _run_stream_job(spark, data_dir, HourlyCongestion)


def stream_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each aircraft."""
    return _run_stream_job(spark, data_dir, AircraftState)


def stream_airport_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize aircraft positions into visits to each monitored airport's area."""
    return _run_stream_job(spark, data_dir, AirportVisits)


def stream_holding_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join positions flagged as holding to reports of instrument conditions from the preceding hour."""
    return _run_stream_job(spark, data_dir, HoldingInWeather)


def stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's total, geolocated and stale positions per ten-minute window."""
    return _run_stream_job(spark, data_dir, FeedVolume)


def _run_stream_job(
    spark: SparkSession, data_dir: str, job: type[StreamingJob]
) -> DataFrame:
    streams = map(TableReader(spark, data_dir).raw_stream, job.feeds)
    return job(spark, new_folder(spark, "stream")).drain(*streams).read()


def _run_stream_ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = inputs.new_lakehouse(spark)
    ingestion = StreamingIngestion(
        lake.raw, feed, lake.path(f"streams/land_{feed.name}")
    )
    return ingestion.drain(TableReader(spark, data_dir).payload_stream(feed)).read()
