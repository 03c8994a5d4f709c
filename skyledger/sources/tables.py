"""Read flat input tables stored at `<directory>/<name>.parquet`, each a Parquet file or a directory of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.runtime.files import Location
from skyledger.sources.drift import conform_to_schema, read_with_schema_drift
from skyledger.sources.feeds import AIRFIELD_SCHEMA, PAYLOAD_SCHEMA, Feed
from skyledger.sources.streams import FileStream


class TableReader:
    """Reads input tables with their declared schemas, regardless of the underlying file schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def read(self, feed: Feed) -> DataFrame:
        """Read the feed's raw table."""
        return self._read(feed.raw_table, feed.raw_schema)

    def payloads(self, feed: Feed) -> DataFrame:
        """Read the feed's saved HTTP responses."""
        return self._read(feed.payload_table, PAYLOAD_SCHEMA)

    def airfields(self) -> DataFrame:
        """Read the bounding box of each airfield in the route network."""
        return self._read("airfield_boxes", AIRFIELD_SCHEMA)

    def raw_stream(self, feed: Feed) -> FileStream:
        return FileStream(self.spark, self._existing(feed.raw_table), feed.raw_schema)

    def payload_stream(self, feed: Feed) -> FileStream:
        return FileStream(
            self.spark, self._existing(feed.payload_table), PAYLOAD_SCHEMA
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self._existing(name)
        return conform_to_schema(
            read_with_schema_drift(self.spark, [path], path, schema), schema
        )

    def _existing(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(self.path(name))
        return self.path(name)
