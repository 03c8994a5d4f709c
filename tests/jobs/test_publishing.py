import os
from pathlib import Path

import pytest

from skyledger.jobs import build, publish
from skyledger.jobs.hourly import run_hourly_refresh
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.jobs.quarantine import quarantine_and_publish
from skyledger.plans.marts import (
    AIRPORT_CONGESTION,
    AIRPORT_DELAYS,
    FLIGHT_DETAILS,
    MARTS,
    WEATHER_IMPACT,
)
from skyledger.runtime.files import Location
from skyledger.sources.feeds import FLIGHTS, PAYLOAD_SCHEMA, POSITIONS, WEATHER
from skyledger.storage.folders import (
    IncompleteFolderError,
    BlueGreenFolder,
    replace_folder,
)
from tests.support.faults import stopped_at
from tests.support.rows import (
    make_flight,
    make_df,
    make_payload,
    make_position,
    raw,
    make_weather_report,
    make_response,
    values,
)


@pytest.fixture
def filled(spark, lake):
    """Return a lakehouse seeded with raw rows that pass all data quality checks."""
    for feed, rows in {
        FLIGHTS: [make_flight("X1")],
        WEATHER: [make_weather_report()] * 2,
        POSITIONS: [make_position()],
    }.items():
        lake.raw.table(feed).append(raw(spark, feed, rows))
    return lake


def make_schedule_payloads(spark, *flights):
    return make_df(
        spark,
        PAYLOAD_SCHEMA,
        [
            make_payload(n, make_response(FLIGHTS, [row]))
            for n, row in enumerate(flights)
        ],
    )


def write_stub_marts(lake, df, marts=MARTS) -> None:
    with BlueGreenFolder(lake.spark, lake.mart_root).next_version() as version:
        for mart in marts:
            replace_folder(df, build.mart_path(version, mart))


def published(lake, mart):
    return lake.spark.table(lake.table_name(mart))


def test_build_registers_models_as_views(spark, filled):
    counts = dict(
        values(build.build_models(filled.raw, filled.mart_root), "model", "row_count")
    )
    assert counts["int_flights_with_weather"] == counts[FLIGHT_DETAILS] == 2
    assert (
        values(
            spark.sql("SELECT flight_iata, arr_temp_c FROM int_flights_with_weather")
        )
        == [("X1", 10.0)] * 2
    )


def test_hourly_refresh_resumes_after_interruption_and_publishes_only_if_checks_pass(
    spark, filled
):
    valid_flight = make_flight("X2")
    with stopped_at(build, "write_marts"):
        run_hourly_refresh(filled, make_schedule_payloads(spark, valid_flight))
    assert not spark.catalog.databaseExists(filled.database)

    passed_summary = values(
        run_hourly_refresh(filled, make_schedule_payloads(spark, valid_flight))
    )
    assert (FLIGHT_DETAILS, 4, 0, 0, True, 4) in passed_summary
    assert filled.raw.read(FLIGHTS).count() == 2

    blocked_summary = values(
        run_hourly_refresh(
            filled,
            make_schedule_payloads(
                spark, valid_flight, make_flight("X3", airline_iata=None)
            ),
        )
    )
    assert (FLIGHT_DETAILS, 6, 1, 1, False, None) in blocked_summary and (
        WEATHER_IMPACT,
        6,
        0,
        1,
        False,
        None,
    ) in blocked_summary
    assert published(filled, FLIGHT_DETAILS).count() == 4


def test_republish_overwrites_tables_regardless_of_schema(spark, lake):
    for df in (spark.range(3), spark.range(2).toDF("other"), spark.range(0)):
        write_stub_marts(lake, df)
        assert set(publish.publish_marts(lake).values()) == {(df.count(), df.count())}
        assert published(lake, AIRPORT_DELAYS).columns == df.columns


def test_publish_copies_mounted_mart_files_without_reencoding(spark, lake):
    write_stub_marts(lake, spark.range(100, numPartitions=3))
    assert set(publish.publish_marts(lake).values()) == {(100, 100)}
    mart_files, published_files = (
        {(file.name, file.read_bytes()) for file in Path(root).rglob("part-*")}
        for root in (lake.mart_root, lake.table_root)
    )
    assert len(mart_files) == 3 * len(MARTS) and mart_files <= published_files
    for count in (1, 2):
        write_stub_marts(lake, spark.range(count))
    assert values(published(lake, FLIGHT_DETAILS)) == values(spark.range(100))


def test_publish_falls_back_to_spark_for_unmounted_marts(spark, lake, monkeypatch):
    monkeypatch.setattr(Location, "mounted_path", lambda self: None)
    write_stub_marts(lake, spark.range(3))
    assert set(publish.publish_marts(lake).values()) == {(3, 3)}


def test_publish_does_not_drop_table_when_schema_is_unchanged(spark, lake):
    write_stub_marts(lake, spark.range(3))
    publish.publish_marts(lake)
    spark.sql(f"COMMENT ON TABLE {lake.table_name(AIRPORT_DELAYS)} IS 'still here'")
    write_stub_marts(lake, spark.range(5))
    assert set(publish.publish_marts(lake).values()) == {(5, 5)}
    assert (
        spark.catalog.getTable(lake.table_name(AIRPORT_DELAYS)).description
        == "still here"
    )


def test_interrupted_build_keeps_previous_marts_readable(spark, filled):
    write_stub_marts(filled, spark.range(3))
    with stopped_at(build, "replace_folder", call=3):
        build.write_marts(build.stage(filled.raw), filled.mart_root)
    assert {
        df.count() for df in build.read_marts(spark, filled.mart_root).values()
    } == {3}


def test_publish_supports_relative_lakehouse_path_with_special_characters(spark, lake):
    relative_lake = Lakehouse(
        spark, os.path.relpath(f"{lake.root}/O'Hare team"), lake.database
    )
    for count in (3, 5):
        write_stub_marts(relative_lake, spark.range(count))
        assert set(publish.publish_marts(relative_lake).values()) == {(count, count)}


def test_interrupted_publish_leaves_tables_unchanged(spark, lake):
    write_stub_marts(lake, spark.range(3))
    publish.publish_marts(lake)
    write_stub_marts(lake, spark.range(5))
    with stopped_at(publish, "replace_folder", call=3):
        publish.publish_marts(lake)
    assert {published(lake, mart).count() for mart in MARTS} == {3}
    assert set(publish.publish_marts(lake).values()) == {(5, 5)}


def test_consecutive_interrupted_publishes_leave_tables_consistent(spark, lake):
    write_stub_marts(lake, spark.range(3))
    publish.publish_marts(lake)
    write_stub_marts(lake, spark.range(5))
    with stopped_at(Location, "move_to", after=True):
        publish.publish_marts(lake)
    write_stub_marts(lake, spark.range(7))
    with stopped_at(publish, "replace_folder", call=3):
        publish.publish_marts(lake)
    assert {published(lake, mart).count() for mart in MARTS} == {5}


def test_publish_fails_when_a_mart_is_missing(spark, lake):
    write_stub_marts(lake, spark.range(3), MARTS[:3])
    with pytest.raises(IncompleteFolderError):
        publish.publish_marts(lake)


def test_quarantine_records_failure_reasons_and_publishes_valid_rows(spark, filled):
    superseded_flight = make_flight("X2")
    invalid_flight = make_flight("X2", fetched=60, arr_iata=None, dep_time_ts=None)
    filled.raw.table(FLIGHTS).append(
        raw(spark, FLIGHTS, [superseded_flight, invalid_flight])
    )
    filled.raw.table(WEATHER).append(
        raw(
            spark,
            WEATHER,
            [make_weather_report(fltcat="UNK"), make_weather_report(fltcat=None)],
        )
    )
    filled.raw.table(POSITIONS).append(
        raw(spark, POSITIONS, [make_position(time_position=None)])
    )
    assert values(quarantine_and_publish(filled, build.stage(filled.raw))) == [
        (AIRPORT_CONGESTION, 1, 0),
        (AIRPORT_DELAYS, 2, 0),
        (FLIGHT_DETAILS, 3, 0),
        (WEATHER_IMPACT, 2, 0),
        ("stg_flights", 1, 1),
        ("stg_positions", 1, 1),
        ("stg_weather", 3, 1),
    ]
    quarantined_df = spark.read.parquet(f"{filled.quarantine_root}/stg_flights")
    assert values(quarantined_df, "flight_iata", "reasons") == [
        ("X2", ["arr_iata:not_null", "flight_date:not_null"])
    ]
