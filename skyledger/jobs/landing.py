"""Ingest saved API responses into the raw store with exactly-once semantics.

Each row carries its payload ID, and all rows of a payload are written to the same file. Writes are therefore atomic
per payload, even if a run is interrupted, and a retry only needs to skip the IDs already in the store.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.casts import fetch_date, parse_fetch_time
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.functions.measures import sum_columns
from skyledger.operators.latest import top_per_key
from skyledger.runtime.checkpoints import materialize, materialize_with_stats
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.sizing import repartition_for_parallelism
from skyledger.sources import payloads as responses
from skyledger.sources.feeds import FEEDS, Feed
from skyledger.storage.folders import replace_folder
from skyledger.storage.raw_store import PAYLOAD_ID, RawStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landed:
    """Ingestion metrics for the payloads that were not already in the store."""

    payloads: int
    unusable: int
    rows: int

    def __add__(self, other: "Landed") -> "Landed":
        return Landed(
            self.payloads + other.payloads,
            self.unusable + other.unusable,
            self.rows + other.rows,
        )


def _landing_counts() -> list[Column]:
    """Return the aggregate expressions that compute the `Landed` metrics from parsed payloads."""
    failures = F.count_if(F.col("outcome").isin(*responses.FAILED_OUTCOMES))
    return alias_columns(
        {
            "payloads": F.count("*"),
            "unusable": failures,
            "rows": zero_if_null(F.sum(F.array_size("records"))),
        }
    )


def land(store: RawStore, feed: Feed, payloads: DataFrame) -> Landed:
    """Append records from payloads not yet in the store. No file is written if there are no records."""
    table = store.table(feed)
    deduped_df = _deduplicate_payloads(payloads).withColumn(
        "date", fetch_date("fetched_at")
    )
    new_df = table.unseen(
        deduped_df.withColumnRenamed("payload_id", PAYLOAD_ID), [PAYLOAD_ID]
    )
    observation = Observation()
    parsed_df = responses.parse(new_df, feed).observe(observation, *_landing_counts())
    table.append(responses.explode_records(parsed_df, feed, PAYLOAD_ID))
    metrics = Landed(**observation.get)
    level = logging.WARNING if metrics.unusable or not metrics.rows else logging.INFO
    log.log(level, "%s: %s", feed.name, metrics)
    return metrics


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Keep the earliest fetch per payload ID. Duplicates are rare, so only their bodies are shuffled for ranking."""
    duplicate_ids = (
        payloads.groupBy("payload_id")
        .count()
        .filter(F.col("count") > 1)
        .select("payload_id")
    )
    if duplicate_ids.isEmpty():
        return repartition_for_parallelism(payloads)
    duplicate_ids = materialize_with_stats(duplicate_ids).join_side()
    duplicates_df = payloads.join(duplicate_ids, "payload_id", "semi")
    sort_order = [
        F.asc_nulls_last(name) for name in ("fetched_at", "http_status", "body")
    ]
    earliest_df = top_per_key(
        duplicates_df, ["payload_id"], sort_order, 1, "_delivery"
    ).drop("_delivery")
    return (
        repartition_for_parallelism(payloads)
        .join(duplicate_ids, "payload_id", "anti")
        .unionByName(earliest_df)
    )


def land_feeds(
    store: RawStore, payloads: Mapping[Feed, DataFrame]
) -> dict[Feed, Landed]:
    """Ingest the given feeds concurrently. If one fails, its error is raised after the others finish."""
    return side_by_side(
        store.spark, lambda feed: land(store, feed, payloads[feed]), payloads
    )


def build_inventory(store: RawStore, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Summarize the store by feed and date: total rows, rows from payloads, run count and latest fetch time."""
    schema = f"_fetched_at string, {PAYLOAD_ID} bigint, date date"
    metadata_dfs = [
        store.table(feed).read(schema).withColumn("feed", F.lit(feed.name))
        for feed in feeds
    ]
    runs = (
        reduce(DataFrame.union, metadata_dfs)
        .groupBy("feed", "date", "_fetched_at")
        .agg(F.count("*").alias("row_count"), F.count(PAYLOAD_ID).alias("added_rows"))
    )
    return runs.groupBy("feed", "date").agg(
        *sum_columns("row_count", "added_rows"),
        F.count("*").alias("runs"),
        F.max(parse_fetch_time("_fetched_at")).alias("last_fetched_at"),
    )


def audit_payloads(
    payloads: Mapping[Feed, DataFrame], quarantine_path: str
) -> DataFrame:
    """Count responses and records by feed, day and outcome, and write the failed responses to `quarantine_path`."""
    is_failed = F.col("outcome").isin(*responses.FAILED_OUTCOMES)

    def classify_payloads(feed: Feed) -> DataFrame:
        return responses.parse(
            repartition_for_parallelism(payloads[feed]), feed
        ).select(
            F.lit(feed.name).alias("feed"),
            "outcome",
            "payload_id",
            "fetched_at",
            "http_status",
            F.when(is_failed, F.col("body")).alias("body"),
            zero_if_null(F.array_size("records")).alias("records"),
        )

    outcomes = materialize(reduce(DataFrame.union, map(classify_payloads, payloads)))
    replace_folder(
        outcomes.filter(is_failed).drop("records").hint("rebalance"), quarantine_path
    )
    by_outcome = outcomes.groupBy(
        "feed", fetch_date("fetched_at").alias("fetch_date"), "outcome"
    )
    return by_outcome.agg(
        F.count("*").alias("payloads"), F.sum("records").alias("records")
    )
