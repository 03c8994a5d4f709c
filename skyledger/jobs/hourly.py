"""Hourly pipeline: ingest raw data, then build, test and publish the marts."""

import logging

from pyspark.sql import DataFrame

from skyledger.jobs import build
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.jobs.landing import land
from skyledger.jobs.publish import publish_marts
from skyledger.plans.quality import Verdict, run_column_tests
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.frames import create_summary_df
from skyledger.sources.feeds import FLIGHTS
from skyledger.storage.folders import replace_folder

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    mart string, mart_rows bigint, failed_tests bigint, failed_tests_total bigint, published boolean,
    published_rows bigint
"""


def run_hourly_refresh(
    lake: Lakehouse, schedule_payloads: DataFrame, *archives: build.RawSource
) -> DataFrame:
    """Ingest new schedules, rebuild the marts, and publish them only if the output passes all data quality tests.

    `archives` are additional raw sources, read in place. A failed test does not raise: the run logs it, saves all
    results to `lake.test_results`, and leaves the published tables unchanged. An exception in any stage aborts the
    run; rerun the job to complete it.
    """
    land(lake.raw, FLIGHTS, schedule_payloads)
    models = build.stage(lake.raw, *archives)
    mart_dfs = build.write_marts(models, lake.mart_root)
    verdict = Verdict.of(
        replace_folder(
            run_column_tests({**models.staged(), **mart_dfs}), lake.test_results
        )
    )
    published_counts = {}
    if verdict.passed:
        published_counts = {
            mart: counts.table_rows for mart, counts in publish_marts(lake).items()
        }
    else:
        log.warning("not publishing: %s", verdict.describe())
    summary_rows = [
        (
            mart,
            row_count,
            verdict.failures_of(mart),
            len(verdict.failures),
            verdict.passed,
            published_counts.get(mart),
        )
        for mart, row_count in side_by_side(
            lake.spark, lambda mart: mart_dfs[mart].count(), mart_dfs
        ).items()
    ]
    return create_summary_df(lake.spark, _REPORT_SCHEMA, summary_rows)
