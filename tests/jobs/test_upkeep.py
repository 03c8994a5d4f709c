"""Tests for compaction, backfill, merges and the incremental mart."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.backfill import CongestionByDate
from skyledger.jobs.compaction import compact
from skyledger.jobs.incremental import IncrementalAirportDelays
from skyledger.jobs.merges import FlightTable, ObservationTable
from skyledger.plans import marts, staging
from skyledger.runtime.files import Location
from skyledger.sources.feeds import FLIGHTS, POSITIONS, WEATHER
from skyledger.storage.dated import DatePartitionedTable
from skyledger.storage.folders import (
    IncompleteFolderError,
    BlueGreenFolder,
    RowCountMismatchError,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_at
from tests.support.rows import (
    DAY,
    NOON,
    time_from_noon,
    day,
    make_flight,
    make_position,
    raw,
    make_weather_report,
    values,
)

MINUTES_PER_DAY = 24 * 60


def append(lake, feed, *rows) -> None:
    lake.raw.table(feed).append(raw(lake.spark, feed, rows).coalesce(1))


@pytest.fixture
def polled(spark, lake):
    """Return a raw store with four position files for one date (one with an undeclared column) and one for the next."""
    for second in range(3):
        append(
            lake,
            POSITIONS,
            make_position(second=second),
            make_position(second=second),
            make_position(None),
        )
    lake.raw.table(POSITIONS).append(
        raw(spark, POSITIONS, [make_position()]).withColumn("category", F.lit(7))
    )
    append(lake, POSITIONS, make_position(date=day(1)))
    return lake.raw


def test_compaction_merges_files_and_preserves_rows_and_columns(spark, polled):
    before = polled.read(POSITIONS).toArrow()
    assert values(compact(polled, POSITIONS, target_bytes=1)) == [
        (DAY, 4, 4),
        (day(1), 1, 1),
    ]
    assert values(compact(polled, POSITIONS)) == [(DAY, 4, 1), (day(1), 1, 1)]
    assert values(compact(polled, POSITIONS)) == [(DAY, 1, 1), (day(1), 1, 1)]
    assert_same_rows(polled.read(POSITIONS), before)
    assert (
        spark.read.parquet(polled.table(POSITIONS).day_path(DAY))
        .filter("category = 7")
        .count()
        == 1
    )


def test_each_task_compacts_at_most_one_date_partition(lake, polled):
    append(lake, POSITIONS, make_position(date=day(1)))
    compact(polled, POSITIONS)
    # Each file name starts with the task number and job ID of its writer.
    writer_ids = {
        Path(file).name.partition(".")[0]
        for file in polled.read(POSITIONS).inputFiles()
    }
    assert len(writer_ids) == 2


def test_compaction_preserves_rows_landed_after_final_validation(lake, polled):
    @contextmanager
    def append_before_swap():
        append(lake, POSITIONS, make_position("late"))
        yield

    before = values(polled.read(POSITIONS), "icao24")
    assert (DAY, 4, 2) in values(
        compact(polled, POSITIONS, exchange_guard=append_before_swap())
    )
    assert Counter(values(polled.read(POSITIONS), "icao24")) == Counter(
        [*before, ("late",)]
    )


def test_compaction_leaves_files_unchanged_on_row_count_mismatch(polled, monkeypatch):
    files_before = set(polled.read(POSITIONS).inputFiles())
    original_overwrite = DatePartitionedTable.overwrite
    monkeypatch.setattr(
        DatePartitionedTable,
        "overwrite",
        lambda table, df: original_overwrite(table, df.limit(3)),
    )
    with pytest.raises(RowCountMismatchError):
        compact(polled, POSITIONS)
    assert set(polled.read(POSITIONS).inputFiles()) == files_before


def test_interrupted_compaction_never_exposes_a_partial_partition(polled):
    before = polled.read(POSITIONS).toArrow()
    with stopped_at(DatePartitionedTable, "overwrite", after=True):
        compact(polled, POSITIONS)
    assert_same_rows(polled.read(POSITIONS), before)
    # The first move commits, the second adds the compacted file, and later moves take the old files out.
    with stopped_at(Location, "move_to", call=4):
        compact(polled, POSITIONS)
    with pytest.raises(IncompleteFolderError):
        polled.read(POSITIONS)
    assert values(compact(polled, POSITIONS), "files_after") == [(1,), (1,)]
    assert_same_rows(polled.read(POSITIONS), before)


def test_backfill_overwrites_only_partitions_in_its_date_range(spark, lake):
    mart = CongestionByDate(spark, lake.path("by_date"))
    append(
        lake, POSITIONS, *[make_position("a", date=day(offset)) for offset in range(3)]
    )
    mart.backfill(lake.raw, day(0), day(2))
    out_of_range_files = set(Path(lake.path(f"by_date/ingestion_date={DAY}")).iterdir())
    append(
        lake, POSITIONS, *[make_position("b", date=day(offset)) for offset in range(3)]
    )
    mart.backfill(lake.raw, day(1), day(1))
    assert values(mart.read(), "ingestion_date", "aircraft_count") == [
        (day(0), 1),
        (day(1), 2),
        (day(2), 1),
    ]
    assert (
        set(Path(lake.path(f"by_date/ingestion_date={DAY}")).iterdir())
        == out_of_range_files
    )


def test_flight_upsert_updates_only_when_fetch_time_is_strictly_later(spark, lake):
    existing_rows = [
        make_flight(flight_iata, fetched=60, arr_delayed=5.0)
        for flight_iata in ("later", "same", "older", "untouched")
    ]
    incoming_rows = [
        make_flight("later", fetched=61),
        make_flight("same", fetched=60, arr_delayed=9.0),
        make_flight("older"),
        make_flight("new"),
    ]
    flights = FlightTable(spark, lake.path("flights"))
    flights.merge(raw(spark, FLIGHTS, existing_rows), "first")
    with stopped_at(Location, "move_to"):
        flights.merge(raw(spark, FLIGHTS, incoming_rows), "second")
    assert flights.read().count() == len(existing_rows)
    flights.merge(raw(spark, FLIGHTS, incoming_rows), "second")
    assert values(
        flights.outcome_of("second"), "flight_iata", "arr_delay_minutes", "action"
    ) == [
        ("later", None, "updated"),
        ("new", None, "inserted"),
        ("older", 5, "kept"),
        ("same", 5, "kept"),
        ("untouched", 5, "kept"),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_observation_merge_is_order_independent(spark, lake, order):
    batches = [
        [make_weather_report(fetched=0), make_weather_report(fetched=60, fltcat="IFR")],
        [make_weather_report(fetched=60, fltcat="LIFR", temp=None)],
    ]
    observations = ObservationTable(spark, lake.path("observations"))
    for index in order:
        observations.merge(raw(spark, WEATHER, batches[index]))
    assert values(observations.read()) == [
        ("KATL", NOON, "LIFR", None, 5, None, NOON, time_from_noon(60))
    ]


def assert_matches_full_rebuild(mart: IncrementalAirportDelays, lake) -> None:
    rebuilt_df = marts.airport_delays(
        staging.flights(lake.raw.read(FLIGHTS)), staging.weather(lake.raw.read(WEATHER))
    )
    assert_same_rows(mart.read(), rebuilt_df)


def test_incremental_mart_handles_rerouted_flights_late_data_and_new_weather(
    spark, lake
):
    mart = IncrementalAirportDelays(spark, lake.path("delays"))
    append(
        lake,
        FLIGHTS,
        make_flight("moved", arr_iata="XAA", arr_delayed=90.0),
        make_flight("stays", fetched=60),
    )
    assert mart.catch_up(lake.raw) == [DAY]
    assert_matches_full_rebuild(mart, lake)

    append(
        lake,
        FLIGHTS,
        make_flight("moved", fetched=MINUTES_PER_DAY),
        make_flight("stays", status="cancelled", date=day(1)),
    )
    append(lake, WEATHER, make_weather_report(observed=MINUTES_PER_DAY))
    with stopped_at(BlueGreenFolder, "replace"):
        mart.catch_up(lake.raw)
    assert mart.done_dates() == [DAY]
    assert mart.catch_up(lake.raw) == [day(1)]
    assert values(
        mart.read(), "airport_iata", "total_flights", "cancelled_flights"
    ) == [("ATL", 2, 0)]
    assert mart.catch_up(lake.raw) == []

    append(
        lake, WEATHER, make_weather_report(observed=MINUTES_PER_DAY + 30, fltcat="IFR")
    )
    assert mart.catch_up(lake.raw) == [day(1)]
    assert_matches_full_rebuild(mart, lake)
