"""Monitor the volume and data quality of the position feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.casts import parse_fetch_time
from skyledger.functions.columns import all_not_null, is_true
from skyledger.functions.measures import sum_columns
from skyledger.functions.times import MINUTE, epoch_date, floor_to, from_epoch, to_epoch
from skyledger.sources.feeds import POSITIONS
from skyledger.storage.partitioned import PARTITION_COLUMN, PartitionedTable
from skyledger.streaming.job import StreamingJob

WINDOW_SECONDS = 10 * MINUTE


class FeedVolume(StreamingJob):
    """Count rows per ten-minute fetch window: total, with coordinates and a timestamp, and older than a poll interval.

    A drop in volume reveals receiver outages long before a whole run goes missing. Each batch's counts are added to
    the stored totals exactly once, so late-arriving rows are always counted.
    """

    feeds = (POSITIONS,)

    _COUNTS = ("reports", "located_reports", "stale_reports")
    _SCHEMA = "window_start timestamp_ntz, reports bigint, located_reports bigint, stale_reports bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._windows = PartitionedTable(spark, f"{self.root}/windows")

    def prepare(self, raw_positions: DataFrame) -> DataFrame:
        fetch_epoch = to_epoch(parse_fetch_time("_fetched_at"))
        is_stale = is_true(
            fetch_epoch - F.col("time_position") > POSITIONS.poll_seconds
        )
        conditions = (
            F.lit(True),
            all_not_null("time_position", "latitude", "longitude"),
            is_stale,
        )
        return raw_positions.select(
            epoch_date(fetch_epoch).cast("string").alias(PARTITION_COLUMN),
            from_epoch(floor_to(fetch_epoch, WINDOW_SECONDS)).alias("window_start"),
            *[
                condition.cast("bigint").alias(name)
                for name, condition in zip(self._COUNTS, conditions)
            ],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy(PARTITION_COLUMN, "window_start").agg(
                *sum_columns(*self._COUNTS)
            )

        self._windows.merge(batch_df, sum_counts, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self._windows.read(self._SCHEMA)
