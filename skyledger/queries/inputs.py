"""Input loaders and lakehouse setup shared by the queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.lakehouse import Lakehouse
from skyledger.plans import staging
from skyledger.plans.models import Models
from skyledger.runtime.checkpoints import new_folder
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from skyledger.runtime.sizing import repartition_for_parallelism
from skyledger.sources import payloads as responses
from skyledger.sources.feeds import FEEDS, FLIGHTS, POSITIONS, WEATHER, Feed
from skyledger.sources.tables import TableReader


def raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's raw rows from its flat table, or from the raw store if `data_dir` is a lakehouse."""
    reader = TableReader(spark, data_dir)
    store = Lakehouse(spark, str(data_dir)).raw
    is_lakehouse = (
        not reader.has(feed.raw_table) and Location(spark, store.root).exists()
    )
    return (store if is_lakehouse else reader).read(feed)


def payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return TableReader(spark, data_dir).payloads(feed)


def read_payload_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Parse the feed's saved payloads into raw rows."""
    return responses.explode_records(
        responses.parse(
            repartition_for_parallelism(payloads(spark, data_dir, feed)), feed
        ),
        feed,
    )


def airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).airfields()


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.current_flights(raw(spark, data_dir, FLIGHTS))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.weather(raw(spark, data_dir, WEATHER))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.positions(raw(spark, data_dir, POSITIONS))


def load_models(spark: SparkSession, data_dir: str) -> Models:
    return Models.from_raw(*(raw(spark, data_dir, feed) for feed in FEEDS))


def new_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse with a unique database name, so queries never overwrite existing tables."""
    return Lakehouse(
        spark, new_folder(spark, "lakehouse"), f"skyledger_{uuid.uuid4().hex[:12]}"
    )


def lakehouse_with_history(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> Lakehouse:
    """Create a lakehouse and import the given feeds' tables into its raw store."""
    lake = new_lakehouse(spark)
    side_by_side(
        spark,
        lambda feed: lake.raw.import_rows(feed, raw(spark, data_dir, feed)),
        feeds,
    )
    return lake
