"""Tests for landing raw payloads. All responses, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import landing
from skyledger.jobs.landing import Landed, land
from skyledger.sources.feeds import FLIGHTS, PAYLOAD_SCHEMA, WEATHER
from tests.support.rows import (
    DAY,
    time_from_noon,
    day,
    make_flight,
    make_df,
    make_payload,
    raw,
    make_weather_report,
    make_response,
    values,
    write_parquet_file,
)

TWO_REPORTS = make_response(
    WEATHER, [make_weather_report("KATL"), make_weather_report("KORD")]
)
SAVED_PAYLOADS = [
    make_payload(1, TWO_REPORTS),
    make_payload(2, TWO_REPORTS),
    make_payload(3, TWO_REPORTS, fetched=24 * 60),
    make_payload(4, TWO_REPORTS, status=500),
    make_payload(5, '[{"icaoId": "KA'),
    make_payload(6, []),
]


@pytest.fixture
def saved(spark):
    return make_df(spark, PAYLOAD_SCHEMA, SAVED_PAYLOADS)


def test_partitions_records_by_date_and_counts_unusable_responses(lake, saved):
    assert land(lake.raw, WEATHER, saved) == Landed(payloads=6, unusable=2, rows=6)
    assert values(lake.raw.read(WEATHER).groupBy("date").count()) == [
        (DAY, 4),
        (day(1), 2),
    ]
    assert lake.raw.table(WEATHER).days() == [DAY, day(1)]


def test_retry_lands_only_missing_payloads(lake, saved):
    land(lake.raw, WEATHER, saved.filter("payload_id = 1"))
    assert land(lake.raw, WEATHER, saved).rows == 4
    assert land(lake.raw, WEATHER, saved).rows == 0
    assert lake.raw.read(WEATHER).count() == 6


def test_deduplicates_payload_ids_within_a_batch(lake, saved):
    assert land(
        lake.raw, WEATHER, saved.union(saved.filter("payload_id IN (1, 5)"))
    ) == Landed(6, 2, 6)
    assert lake.raw.read(WEATHER).count() == 6


def test_retry_does_not_commit_stale_task_output_from_a_killed_run(lake, saved):
    stale_task_dir = (
        Path(lake.raw.table(WEATHER).path)
        / "_temporary/0/task_202402281200_0001_m_000000"
        / f"date={DAY}"
    )
    write_parquet_file(
        stale_task_dir,
        WEATHER.record,
        [make_weather_report("KATL"), make_weather_report("KORD")],
    )
    land(lake.raw, WEATHER, saved)
    assert lake.raw.read(WEATHER).count() == 6


@pytest.mark.parametrize(
    "batch", [[], SAVED_PAYLOADS[3:]], ids=["no responses", "no records"]
)
def test_empty_batch_writes_no_files(spark, lake, batch):
    land(lake.raw, WEATHER, make_df(spark, PAYLOAD_SCHEMA, batch))
    assert not any(path.is_file() for path in Path(lake.root).rglob("*"))


def test_feed_failure_does_not_stop_other_feeds(lake, saved):
    failing_df = saved.withColumn("body", F.raise_error("lost input").cast("string"))
    with pytest.raises(Exception, match="lost input"):
        landing.land_feeds(lake.raw, {FLIGHTS: failing_df, WEATHER: saved})
    assert (lake.raw.read(FLIGHTS).count(), lake.raw.read(WEATHER).count()) == (0, 6)


def test_history_import_is_idempotent_and_distinguished_from_landed_rows(
    spark, lake, saved
):
    for _ in range(2):
        lake.raw.import_rows(
            WEATHER, raw(spark, WEATHER, [make_weather_report(fetched=30)])
        )
        land(lake.raw, WEATHER, saved)
    assert values(landing.build_inventory(lake.raw)) == [
        ("weather", DAY, 5, 4, 2, time_from_noon(30)),
        ("weather", day(1), 2, 2, 1, time_from_noon(24 * 60)),
    ]


def test_import_never_overwrites_landed_rows(spark, lake):
    lake.raw.table(FLIGHTS).append(raw(spark, FLIGHTS, [make_flight("X1")]))
    with pytest.raises(FileExistsError):
        lake.raw.import_rows(FLIGHTS, raw(spark, FLIGHTS, [make_flight("X2")]))
    assert values(lake.raw.read(FLIGHTS), "flight_iata") == [("X1",)]


def test_audit_quarantines_failed_responses(spark, lake, saved):
    counts_df = landing.audit_payloads({WEATHER: saved}, lake.quarantine_root)
    assert ("ok", 2, 4) in values(counts_df, "outcome", "payloads", "records")
    assert values(
        spark.read.parquet(lake.quarantine_root), "feed", "outcome", "body"
    ) == [
        ("weather", "http_error", SAVED_PAYLOADS[3]["body"]),
        ("weather", "malformed", SAVED_PAYLOADS[4]["body"]),
    ]
