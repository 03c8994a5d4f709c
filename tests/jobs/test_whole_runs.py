"""End-to-end tests that run multi-model jobs on edge-case tables and compare them with each model's reference SQL."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.jobs import build, pages, publish
from skyledger.plans.marts import FLIGHT_DETAILS, WEATHER_IMPACT
from skyledger.queries import sql, warehouse
from skyledger.runtime.sizing import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    ROWS_PER_TASK_SETTING,
)
from skyledger.sources.tables import TableReader
from skyledger.storage.folders import BlueGreenFolder
from tests.support.awkward import write_awkward_tables
from tests.support.compare import assert_same_rows, query_reference_sql, run_sql


@pytest.fixture
def awkward(tmp_path) -> str:
    write_awkward_tables(tmp_path / "tables", seed=11)
    return str(tmp_path / "tables")


def test_pages_and_charts_are_built_from_published_tables_only(spark, lake, awkward):
    build.write_marts(build.stage(TableReader(spark, awkward)), lake.mart_root)
    publish.publish_marts(lake)
    datasets = pages.PAGE_DATASETS + pages.CHART_DATASETS
    pages.refresh_dashboards(lake, datasets)
    for dataset in datasets:
        actual = spark.read.parquet(f"{lake.dashboard_root}/{dataset.name}")
        assert_same_rows(actual, run_sql(sql.statement(dataset.name), awkward))


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, -1])
def test_row_level_marts_are_globally_sorted_across_files(
    spark, lake, awkward, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure(ROWS_PER_TASK_SETTING, 1_000)
    build.write_marts(build.stage(TableReader(spark, awkward)), lake.mart_root)
    secondary_sort_keys = {
        FLIGHT_DETAILS: ("arr_scheduled", "ascending"),
        WEATHER_IMPACT: ("weather_severity_rank", "descending"),
    }
    for mart, secondary_key in secondary_sort_keys.items():
        files = sorted(
            Path(
                build.mart_path(
                    BlueGreenFolder(spark, lake.mart_root).current_path(), mart
                )
            ).glob("part-*")
        )
        actual = pa.concat_tables(map(pq.read_table, files))
        assert len(files) > 1 and actual.equals(
            actual.sort_by([("flight_date", "descending"), secondary_key])
        )
        assert_same_rows(actual, run_sql(sql.statement(mart), awkward))


def test_row_level_pages_are_globally_sorted_and_split_by_row_count(
    spark, lake, awkward, configure
):
    configure(ROWS_PER_TASK_SETTING, 1_000)
    build.write_marts(build.stage(TableReader(spark, awkward)), lake.mart_root)
    publish.publish_marts(lake)
    secondary_sort_keys = {
        "dash_flight_details": "arr_delay_minutes",
        "dash_weather_impact": "weather_severity_rank",
    }
    pages.refresh_dashboards(
        lake,
        [
            dataset
            for dataset in pages.PAGE_DATASETS
            if dataset.name in secondary_sort_keys
        ],
    )
    for name, secondary_key in secondary_sort_keys.items():
        files = sorted(Path(lake.dashboard_root, name).glob("part-*"))
        actual = pa.concat_tables(map(pq.read_table, files))
        sort_keys = [("flight_date", "descending"), (secondary_key, "descending")]
        assert len(files) > 1 and actual.equals(actual.sort_by(sort_keys))


def test_hourly_refresh_builds_and_validates_historical_and_new_rows_together(
    spark, awkward
):
    actual = warehouse.hourly_refresh(spark, awkward).collect()
    pq.write_table(
        run_sql(sql.statement("ingest_schedules"), awkward),
        f"{awkward}/raw_flights.parquet/new.parquet",
    )
    failures = Counter(
        model
        for model, *_, passed in query_reference_sql("quality_tests", awkward)
        if not passed
    )
    mart_counts = query_reference_sql("publish_marts", awkward)
    assert sorted(actual) == sorted(
        (mart, row_count, failures[mart], failures.total(), False, None)
        for mart, row_count, _ in mart_counts
    )


def test_quarantine_counts_reconcile_with_staged_rows(spark, awkward):
    invalid_predicates = {
        "stg_flights": "arr_iata IS NULL OR dep_iata IS NULL OR airline_iata IS NULL OR flight_date IS NULL",
        "stg_weather": "obs_timestamp IS NULL OR flight_category NOT IN ('VFR', 'MVFR', 'IFR', 'LIFR')",
        "stg_positions": "position_timestamp IS NULL",
    }
    actual = {
        row.dataset: row[1:]
        for row in warehouse.quarantine_and_publish(spark, awkward).collect()
    }
    for name, predicate in invalid_predicates.items():
        [(total_count, invalid_count)] = query_reference_sql(
            name, awkward, f"SELECT count(*), count(*) FILTER ({predicate}) FROM stated"
        )
        assert (
            actual[name] == (total_count - invalid_count, invalid_count)
            and invalid_count > 0
        )
