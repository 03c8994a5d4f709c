"""The raw layer: `<root>/<feed>/date=YYYY-MM-DD/*.parquet`, on any file system that Spark supports."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.casts import fetch_date
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from skyledger.sources.drift import conform_to_schema, read_schema_groups
from skyledger.sources.feeds import Feed
from skyledger.sources.layouts import SchemaGroup, get_persisted_schema_groups
from skyledger.storage.dated import DatePartitionedTable

# Ingested rows carry their source payload's ID, so the data itself tracks which payloads have been ingested.
PAYLOAD_ID = "_payload_id"


class RawStore:
    """Append-only storage for the raw rows of all feeds. Compaction rewrites files but never changes rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, feed: Feed) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.root}/{feed.name}", "date")

    def read(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read the feed from `first` to `last` inclusive, conforming all files to its current schema.

        A partition's schemas are cached under `_layouts` on first read, so only changed partitions are inspected again.
        """
        table = self.table(feed)

        def get_schema_groups(day: date) -> list[SchemaGroup]:
            cache_location = Location(self.spark, f"{table.path}/_layouts/{day}")
            return get_persisted_schema_groups(
                Location(self.spark, table.day_path(day)), cache_location
            )

        def read_partitions() -> DataFrame:
            groups_by_day = side_by_side(
                self.spark,
                get_schema_groups,
                [day for day in table.days() if first <= day <= last],
            )
            return read_schema_groups(
                self.spark,
                chain.from_iterable(groups_by_day.values()),
                table.path,
                feed.raw_schema,
            )

        return conform_to_schema(
            table.between_changes(read_partitions), feed.raw_schema
        )

    def import_rows(self, feed: Feed, df: DataFrame) -> None:
        """Bootstrap the feed from historical raw rows. The import is idempotent.

        Rows are partitioned by `date`, falling back to the fetch date when it is null.
        """
        table = self.table(feed)
        if table.has_applied("import"):
            return
        if table.days():
            raise FileExistsError(f"{table.path} already holds rows")
        with table.rewriting([], df.schema, "import") as staged:
            staged.append(
                df.withColumn("date", F.coalesce("date", fetch_date("_fetched_at")))
            )
