"""Run ingestion, compaction and mart builds concurrently against one store."""

import threading
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs import build, compaction, landing
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.plans.marts import AIRPORT_CONGESTION
from skyledger.runtime.concurrency import side_by_side
from skyledger.sources.feeds import FEEDS, POSITIONS, Feed


def run_concurrently(
    lake: Lakehouse,
    batches: Mapping[Feed, Iterable[DataFrame]],
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest each feed's payload batches, compact positions and build the marts concurrently, then rebuild the marts.

    Ingestion is never blocked. Compaction only delays its file swap while a build is reading the files. A failed flow
    doesn't stop the other flows or the final build; its error is raised at the end, and a rerun completes the work.
    Returns the row count of each feed and mart per date.
    """
    file_swap_lock = threading.Lock()

    def ingest_feed(feed: Feed) -> None:
        for batch_df in batches[feed]:
            landing.land(lake.raw, feed, batch_df)

    def compact_positions() -> None:
        compaction.compact(
            lake.raw, POSITIONS, target_bytes, exchange_guard=file_swap_lock
        )

    def build_marts() -> None:
        with file_swap_lock:
            build.write_marts(build.stage(lake.raw), lake.mart_root)

    for feed in FEEDS:
        lake.raw.table(feed).recover()
    try:
        ingestion_flows = [partial(ingest_feed, feed) for feed in batches]
        side_by_side(
            lake.spark,
            lambda flow: flow(),
            [*ingestion_flows, compact_positions, build_marts],
        )
    finally:
        lake.raw.table(POSITIONS).recover()
        build_marts()
    return count_rows_per_date(lake)


def split_into_batches(payloads_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a payload backlog into batches by ID hash, so each batch is visible as soon as it is ingested."""
    return [
        payloads_df.filter(F.pmod(F.hash("payload_id"), F.lit(num_batches)) == index)
        for index in range(num_batches)
    ]


def count_rows_per_date(lake: Lakehouse) -> DataFrame:
    """Return the `row_count` of each raw feed and materialized mart by `date`."""
    datasets = {feed.name: (lake.raw.read(feed), "date") for feed in FEEDS}
    for mart, df in build.read_marts(lake.spark, lake.mart_root).items():
        datasets[mart] = df, (
            "snapshot_date" if mart == AIRPORT_CONGESTION else "flight_date"
        )
    # Add the dataset name after aggregating to avoid a string grouping key on every row of the large marts.
    count_dfs = [
        df.groupBy(date_column).count().select(F.lit(name), "*")
        for name, (df, date_column) in datasets.items()
    ]
    return reduce(DataFrame.union, count_dfs).toDF("dataset", "date", "row_count")
