"""Ingestion, filtering and audit queries for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import audits
from skyledger.jobs import landing
from skyledger.queries import inputs
from skyledger.sources import selection
from skyledger.sources.drift import read_with_schema_drift
from skyledger.sources.feeds import FEEDS, FLIGHTS, POSITIONS, WEATHER, Feed
from skyledger.sources.tables import TableReader


def ingest_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved schedule payloads into an empty store and return the raw flight rows."""
    return _land_in_empty_store(spark, data_dir, FLIGHTS)


def ingest_metar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved weather payloads into an empty store and return the raw observations."""
    return _land_in_empty_store(spark, data_dir, WEATHER)


def ingest_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved state vector payloads into an empty store and return the raw positions."""
    return _land_in_empty_store(spark, data_dir, POSITIONS)


def land_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds on top of their history and return the store's inventory by feed and date."""
    store = inputs.lakehouse_with_history(spark, data_dir, *FEEDS).raw
    landing.land_feeds(
        store, {feed: inputs.payloads(spark, data_dir, feed) for feed in FEEDS}
    )
    return landing.build_inventory(store)


def select_monitored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw arrivals and departures at monitored airports. A flight between two of them appears twice."""
    monitored_df = selection.filter_monitored_flights(
        inputs.raw(spark, data_dir, FLIGHTS)
    )
    flight_columns = (
        "flight_iata",
        "dep_time_utc",
        "dep_iata",
        "arr_iata",
        "status",
        "_fetched_at",
    )
    return monitored_df.select("airport_iata", "direction", *flight_columns)


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw weather reports from the stations at monitored airports."""
    return selection.filter_monitored_stations(inputs.raw(spark, data_dir, WEATHER))


def conus_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw positions to the continental United States."""
    return selection.filter_positions_in_area(inputs.raw(spark, data_dir, POSITIONS))


def drift_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw flight files across the current and legacy schemas."""
    reader = TableReader(spark, data_dir)
    return read_with_schema_drift(
        spark, [reader.path(FLIGHTS.raw_table), reader.path("raw_flights_early")]
    )


def mixed_type_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's JSON types per schedule run, and whether it must be stored as a string."""
    return audits.audit_field_types(inputs.payloads(spark, data_dir, FLIGHTS))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty and failed payloads per feed and day, and write the failed ones to quarantine."""
    payloads = {feed: inputs.payloads(spark, data_dir, feed) for feed in FEEDS}
    return landing.audit_payloads(
        payloads, f"{inputs.new_lakehouse(spark).quarantine_root}/payloads"
    )


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that staging casts would lose or round, per column."""
    return audits.audit_staging_casts(
        inputs.raw(spark, data_dir, FLIGHTS), inputs.raw(spark, data_dir, WEATHER)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each feed."""
    return audits.feed_gaps({feed: inputs.raw(spark, data_dir, feed) for feed in FEEDS})


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency from event time to fetch time for weather reports and positions."""
    return audits.compute_feed_latency(
        inputs.raw(spark, data_dir, WEATHER), inputs.raw(spark, data_dir, POSITIONS)
    )


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's daily fill rate, to detect when a feed stops sending a field."""
    return audits.compute_column_fill_rates(
        {feed: inputs.raw(spark, data_dir, feed) for feed in FEEDS}
    )


def _land_in_empty_store(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    store = inputs.new_lakehouse(spark).raw
    landing.land(store, feed, inputs.payloads(spark, data_dir, feed))
    return store.read(feed)
