import threading

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import build, flows
from skyledger.jobs.compaction import compact
from skyledger.jobs.landing import land
from skyledger.plans.marts import (
    AIRPORT_CONGESTION,
    AIRPORT_DELAYS,
    FLIGHT_DETAILS,
    WEATHER_IMPACT,
)
from skyledger.runtime.concurrency import side_by_side
from skyledger.sources.feeds import FLIGHTS, PAYLOAD_SCHEMA, POSITIONS, WEATHER
from tests.support.plans import explain_plan
from tests.support.rows import (
    DAY,
    make_flight,
    make_df,
    make_payload,
    make_position,
    raw,
    make_weather_report,
    make_response,
    values,
)

EXPECTED = [
    ("flights", DAY, 2),
    (AIRPORT_CONGESTION, DAY, 1),
    (AIRPORT_DELAYS, DAY, 1),
    (FLIGHT_DETAILS, DAY, 4),
    (WEATHER_IMPACT, DAY, 4),
    ("positions", DAY, 5),
    ("weather", DAY, 2),
]


@pytest.fixture
def batches(spark, lake) -> dict:
    """Seed three small position files and return two batches per feed; the second redelivers the first payload."""
    for second in range(3):
        lake.raw.table(POSITIONS).append(
            raw(spark, POSITIONS, [make_position(second=second)])
        )
    records = {
        FLIGHTS: [make_flight("X1"), make_flight("X2")],
        WEATHER: [make_weather_report()] * 2,
        POSITIONS: [make_position("late")] * 2,
    }
    payloads = {
        feed: [
            make_payload(n, make_response(feed, [row])) for n, row in enumerate(rows)
        ]
        for feed, rows in records.items()
    }
    return {
        feed: [make_df(spark, PAYLOAD_SCHEMA, rows[:count]) for count in (1, 2)]
        for feed, rows in payloads.items()
    }


def test_landing_is_not_blocked_by_build_or_compaction(lake, batches, monkeypatch):
    landing_done = threading.Event()
    original_write_marts = build.write_marts

    def signal_when_exhausted(items):
        yield from items
        landing_done.set()

    def write_marts_after_landing(*args):
        assert landing_done.wait(120)
        return original_write_marts(*args)

    monkeypatch.setattr(build, "write_marts", write_marts_after_landing)
    assert (
        values(
            flows.run_concurrently(
                lake, batches | {POSITIONS: signal_when_exhausted(batches[POSITIONS])}
            )
        )
        == EXPECTED
    )
    assert len(lake.raw.read(POSITIONS).inputFiles()) <= 3


def test_flow_failure_is_isolated_and_recovers_on_rerun(lake, batches):
    failing_df = batches[FLIGHTS][1].withColumn(
        "body", F.raise_error("lost input").cast("string")
    )
    with pytest.raises(Exception, match="lost input"):
        flows.run_concurrently(
            lake, batches | {FLIGHTS: [batches[FLIGHTS][0], failing_df]}
        )
    assert {("flights", DAY, 1), (FLIGHT_DETAILS, DAY, 2), *EXPECTED[-2:]} <= set(
        values(flows.count_rows_per_date(lake))
    )
    assert values(flows.run_concurrently(lake, batches)) == EXPECTED


def test_row_counts_group_by_date_only_and_include_null_dates(spark, lake):
    rows_by_feed = {
        FLIGHTS: [make_flight("X1"), make_flight("X2", dep_time_ts=None)],
        WEATHER: [make_weather_report()] * 2,
        POSITIONS: [make_position()],
    }
    for feed, rows in rows_by_feed.items():
        lake.raw.table(feed).append(raw(spark, feed, rows))
    build.write_marts(build.stage(lake.raw), lake.mart_root)
    counts_df = flows.count_rows_per_date(lake)
    assert "Aggregate" not in explain_plan(counts_df).partition("Union")[0]
    assert {
        (FLIGHT_DETAILS, DAY, 2),
        (FLIGHT_DETAILS, None, 2),
        ("flights", DAY, 2),
    } <= set(values(counts_df))


def test_redelivered_payloads_land_exactly_once_during_continuous_compaction(
    spark, lake
):
    payloads = [
        make_payload(i, make_response(POSITIONS, [make_position(second=i)]))
        for i in range(8)
    ]
    landing_done = threading.Event()

    def run_landing_loop() -> None:
        try:
            for count in range(1, len(payloads) + 1):
                land(
                    lake.raw,
                    POSITIONS,
                    make_df(spark, PAYLOAD_SCHEMA, payloads[:count]),
                )
        finally:
            landing_done.set()

    def run_compaction_loop() -> None:
        while not landing_done.is_set():
            compact(lake.raw, POSITIONS)

    def run_recovery_loop() -> None:
        while not landing_done.wait(0.005):
            lake.raw.table(POSITIONS).recover()

    side_by_side(
        spark,
        lambda flow: flow(),
        [run_landing_loop, run_compaction_loop, run_recovery_loop],
    )
    df = lake.raw.read(POSITIONS)
    assert df.count() == df.distinct().count() == len(payloads) > len(df.inputFiles())
