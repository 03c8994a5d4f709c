"""Compact the small files produced by frequent polling into a few large files per date partition."""

from contextlib import AbstractContextManager, nullcontext
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from skyledger.runtime.frames import create_summary_df
from skyledger.sources.drift import read_schema_groups
from skyledger.sources.feeds import POSITIONS, Feed
from skyledger.sources.layouts import find_layouts
from skyledger.storage.dated import DatePartitionedTable
from skyledger.storage.folders import RowCountMismatchError
from skyledger.storage.raw_store import RawStore

TARGET_FILE_BYTES = 128 * 2**20

# Maximum number of date partitions rewritten per batch. This limits the storage used by the staged copy.
_DAYS_PER_BATCH = 31


class DayFileStats(NamedTuple):
    files: int
    size_bytes: int


def get_file_stats_by_day(
    table: DatePartitionedTable, days: list[date]
) -> dict[date, DayFileStats]:
    """Return the data file count and total size of each date partition, using only the file listing."""
    if not days:
        return {}
    files_df = (
        table.spark.read.format("binaryFile")
        .option("basePath", table.path)
        .load(list(map(table.day_path, days)))
    )
    stats_df = files_df.groupBy(F.col(table.day_column).cast("date")).agg(
        F.count("*"), F.sum("length")
    )
    return {
        day: DayFileStats(file_count, size_bytes)
        for day, file_count, size_bytes in stats_df.collect()
    }


def compact(
    store: RawStore,
    feed: Feed,
    target_bytes: int = TARGET_FILE_BYTES,
    start_date: date = date.min,
    end_date: date = date.max,
    exchange_guard: AbstractContextManager = nullcontext(),
) -> DataFrame:
    """Compact partitions in the inclusive date range that fit in fewer files, and return file counts before and after.

    No shuffle is performed and all columns are preserved, including undeclared ones. New files are swapped in only
    after they have been read back to validate row counts, and while `exchange_guard` is held. Files ingested during
    compaction are left untouched.
    """
    table = store.table(feed)
    table.recover()
    days = [day for day in table.days() if start_date <= day <= end_date]
    stats_before = get_file_stats_by_day(table, days)
    target_file_counts = {
        day: -(-stats.size_bytes // target_bytes)
        for day, stats in sorted(stats_before.items())
    }
    for batch in batched(
        [
            day
            for day, count in target_file_counts.items()
            if count < stats_before[day].files
        ],
        _DAYS_PER_BATCH,
    ):
        _rewrite_partitions(
            table, feed, {day: target_file_counts[day] for day in batch}, exchange_guard
        )
    summary_rows = [
        (day, stats_before[day].files, stats.files)
        for day, stats in sorted(get_file_stats_by_day(table, days).items())
    ]
    return create_summary_df(
        table.spark,
        f"{table.day_column} date, files_before bigint, files_after bigint",
        summary_rows,
    )


def compact_positions(
    store: RawStore, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the position feed and return row, aircraft, run and file counts per date."""
    file_counts_df = compact(store, POSITIONS, target_bytes)
    positions_by_date = store.read(POSITIONS).groupBy("date")
    daily_stats_df = positions_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct("_fetched_at").alias("runs"),
    )
    return daily_stats_df.join(file_counts_df, "date")


def _rewrite_partitions(
    table: DatePartitionedTable,
    feed: Feed,
    target_file_counts: dict[date, int],
    exchange_guard: AbstractContextManager,
) -> None:
    spark = table.spark
    file_names = {
        day: Location(spark, table.day_path(day)).data_names()
        for day in target_file_counts
    }
    with table.exchanging(file_names, exchange_guard) as staging_table:

        def compact_partition(day: date) -> None:
            schema_groups = find_layouts(
                spark, [f"{table.day_path(day)}/{name}" for name in file_names[day]]
            )
            source_df = read_schema_groups(
                spark, schema_groups, table.path, feed.raw_schema
            )
            staging_table.overwrite(source_df.coalesce(target_file_counts[day]))
            expected_count = source_df.count()
            actual_count = staging_table.read(source_df.schema, [day]).count()
            if actual_count != expected_count:
                raise RowCountMismatchError(
                    f"compacting {table.day_path(day)} gave {actual_count} rows instead of {expected_count}"
                )

        # Submit one job per date, because Spark runs a union of single-partition DataFrames as one task.
        side_by_side(spark, compact_partition, target_file_counts)
