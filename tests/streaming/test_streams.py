"""Tests for streaming jobs with out-of-order edge-case rows, multiple micro-batches and injected failures."""

from collections import Counter
from collections.abc import Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from skyledger.queries import sql, streams
from skyledger.sources.feeds import FEEDS, FLIGHTS, PAYLOAD_SCHEMA, POSITIONS, WEATHER
from skyledger.sources.streams import FileStream
from skyledger.sources.tables import TableReader
from skyledger.storage.partitioned import PartitionedTable
from skyledger.streaming.flights import DelayBoard, DisruptionAlerts, LatestFlights
from skyledger.streaming.holding_weather import HoldingInWeather
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.landing import StreamingIngestion
from skyledger.streaming.positions import AircraftState, AirportVisits, HourlyCongestion
from skyledger.streaming.volume import FeedVolume
from tests.support.awkward import generate_raw_rows
from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import stopped_at
from tests.support.rows import (
    time_from_noon,
    epoch,
    make_flight,
    make_payload,
    make_position,
    make_weather_report,
    make_response,
    values,
    write_parquet_file,
)

SQL_NAME_BY_JOB = {
    LatestFlights: "stream_latest_flights",
    DelayBoard: "stream_delay_board",
    HourlyCongestion: "stream_congestion",
    AircraftState: "stream_aircraft_state",
    AirportVisits: "stream_airport_visits",
    HoldingInWeather: "stream_holding_weather",
    FeedVolume: "stream_feed_volume",
}


def run_batches_with_replay(
    job: StreamingJob, inputs: Mapping[Path, tuple[StructType, list[list[dict]]]]
) -> None:
    """Process each input's batches in order, failing the second after it is applied so that Spark replays it."""

    def drain() -> None:
        job.drain(
            *[
                FileStream(job.spark, str(input_dir), schema)
                for input_dir, (schema, _) in inputs.items()
            ]
        )

    for batch_index in range(max(len(batches) for _, batches in inputs.values())):
        for input_dir, (schema, batches) in inputs.items():
            write_parquet_file(input_dir, schema, batches[batch_index])
        if batch_index == 1:
            with stopped_at(type(job), "apply", after=True):
                drain()
        drain()


@pytest.mark.parametrize("kind", SQL_NAME_BY_JOB)
def test_output_is_independent_of_batching_and_restarts(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    inputs = {}
    for feed in FEEDS:
        write_parquet_file(tmp_path / f"{feed.raw_table}.parquet", feed.raw_schema, [])
    for feed in job.feeds:
        rows = generate_raw_rows(feed, Random(8))
        inputs[tmp_path / f"{feed.raw_table}.parquet"] = (
            feed.raw_schema,
            [rows[start::3] for start in range(3)],
        )
    run_batches_with_replay(job, inputs)
    expected = run_sql(sql.statement(SQL_NAME_BY_JOB[kind]), str(tmp_path))
    assert expected.num_rows > 0
    assert_same_rows(job.read().select(*expected.column_names), expected)


def test_raw_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableReader(spark, str(tmp_path)).raw_stream(POSITIONS)


def test_alerts_are_emitted_once_and_never_retracted(spark, tmp_path):
    disrupted = make_flight(
        "both", dep_time_utc=None, status="cancelled", arr_delayed=59.5
    )
    batches = [
        [
            disrupted,
            disrupted,
            make_flight("almost", arr_delayed=59.4),
            make_flight(None, status="cancelled"),
        ],
        [disrupted, make_flight("late", fetched=60, arr_delayed=60.0)],
        [
            make_flight("late", fetched=120, arr_delayed=0.0),
            make_flight("late", fetched=-60, arr_delayed=99.0),
        ],
    ]
    job = DisruptionAlerts(spark, str(tmp_path / "job"))
    run_batches_with_replay(job, {tmp_path / "in": (FLIGHTS.raw_schema, batches)})
    assert values(job.read(), "flight_iata", "kind", "fetched_at") == [
        ("both", "cancelled", time_from_noon(0)),
        ("both", "delayed", time_from_noon(0)),
        ("late", "delayed", time_from_noon(60)),
    ]


def test_every_alert_matches_a_qualifying_source_row(spark, data_dir):
    query = """SELECT flight_iata, dep_time_utc, kind, arr_iata, CAST(_fetched_at AS TIMESTAMP)
               FROM (SELECT *, 'cancelled' AS kind FROM raw_flights WHERE status = 'cancelled'
                     UNION ALL SELECT *, 'delayed' FROM raw_flights WHERE try_cast(arr_delayed AS INTEGER) >= 60)
               WHERE flight_iata IS NOT NULL"""
    qualifying_rows = {
        tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()
    }
    alerts = values(streams.stream_disruption_alerts(spark, data_dir))
    assert set(alerts) <= qualifying_rows
    assert Counter(alert[:3] for alert in alerts) == Counter(
        {row[:3] for row in qualifying_rows}
    )


def test_late_position_merges_two_visits_across_midnight(spark, tmp_path):
    midnight = 12 * 3600
    first_batch = [
        make_position(second=midnight + offset) for offset in (-600, 600, 1201)
    ]
    job = AirportVisits(spark, str(tmp_path / "job"))
    run_batches_with_replay(
        job,
        {
            tmp_path
            / "in": (
                POSITIONS.raw_schema,
                [first_batch, [make_position(second=midnight)]],
            )
        },
    )
    assert values(job.read(), "visit_start", "visit_end", "reports") == [
        (
            time_from_noon(seconds=midnight - 600),
            time_from_noon(seconds=midnight + 600),
            3,
        ),
        (
            time_from_noon(seconds=midnight + 1201),
            time_from_noon(seconds=midnight + 1201),
            1,
        ),
    ]


def test_very_late_position_updates_long_visit_without_rewriting_unrelated_partitions(
    spark, tmp_path
):
    seconds_per_day = 86_400
    parked = [
        make_position("parked", second) for second in range(0, 3 * seconds_per_day, 600)
    ]
    job = AirportVisits(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    run_batches_with_replay(
        job,
        {
            input_dir: (
                POSITIONS.raw_schema,
                [[*parked, make_position("other", 9 * seconds_per_day)]],
            )
        },
    )
    unrelated_glob = (
        f"job/visits/slot={epoch(seconds=9 * seconds_per_day) // 3600}.*/*.parquet"
    )
    files_before = set(tmp_path.glob(unrelated_glob))
    run_batches_with_replay(
        job, {input_dir: (POSITIONS.raw_schema, [[make_position("parked", 300)]])}
    )
    assert values(job.read(), "icao24", "reports") == [
        ("other", 1),
        ("parked", len(parked) + 1),
    ]
    assert files_before and set(tmp_path.glob(unrelated_glob)) == files_before


def test_redelivered_responses_are_ingested_exactly_once(lake, tmp_path):
    body = make_response(WEATHER, [make_weather_report()])
    # The truncated body is synthetic test data.
    batches = [
        [make_payload(1, body), make_payload(2, "[{")],
        [make_payload(3, body)],
        [make_payload(1, body), make_payload(4, body, -3000)],
    ]
    job = StreamingIngestion(lake.raw, WEATHER, str(tmp_path / "job"))
    run_batches_with_replay(job, {tmp_path / "in": (PAYLOAD_SCHEMA, batches)})
    assert values(job.read(), "date") == [
        (time_from_noon(-3000).date(),),
        (time_from_noon(0).date(),),
        (time_from_noon(0).date(),),
    ]
    assert (job.landed.rows, job.landed.unusable) == (3, 1)


@pytest.mark.parametrize("order", [1, -1])
def test_feed_volume_counts_rows_arriving_forty_days_late(spark, tmp_path, order):
    offset_minutes = 40 * 24 * 60
    batches = [
        [make_position(second=60 * offset_minutes)],
        [make_position(fetched=1), *[make_position(fetched=9.99, latitude=None)] * 4],
    ]
    job = FeedVolume(spark, str(tmp_path / "job"))
    run_batches_with_replay(
        job, {tmp_path / "in": (POSITIONS.raw_schema, batches[::order])}
    )
    assert values(job.read()) == [
        (time_from_noon(0), 5, 1, 4),
        (time_from_noon(offset_minutes), 1, 1, 0),
    ]


def test_file_stream_handles_schema_drift(spark, tmp_path):
    drifted_schema = StructType.fromDDL(
        "icao24 string, time_position double, latitude double, longitude double"
    )
    input_dir = tmp_path / "new, unsorted"
    write_parquet_file(input_dir, POSITIONS.raw_schema, [make_position("usual")])
    write_parquet_file(
        input_dir,
        drifted_schema,
        [make_position("double"), make_position("untimed", time_position=None)],
    )
    file_stream = FileStream(spark, str(input_dir), POSITIONS.raw_schema)
    job = HourlyCongestion(spark, str(tmp_path / "job")).drain(file_stream)
    assert values(job.read(), "hour_window", "aircraft_count") == [
        (time_from_noon(0), 2)
    ]


def test_job_accepts_any_streaming_dataframe(spark, tmp_path):
    write_parquet_file(tmp_path / "in", POSITIONS.raw_schema, [make_position()] * 2)
    stream_df = spark.readStream.schema(POSITIONS.raw_schema).parquet(
        str(tmp_path / "in")
    )
    assert values(
        AircraftState(spark, str(tmp_path / "job")).drain(stream_df).read(), "reports"
    ) == [(2,)]


@pytest.mark.parametrize("kind", [HourlyCongestion, AirportVisits, DelayBoard])
def test_per_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch, kind):
    job, (feed,) = kind(spark, str(tmp_path / "job")), kind.feeds
    for i in range(6):
        flights = [
            make_flight("daily", 1440 * i),
            make_flight("undated", dep_time_utc="TBD", fetched=i),
        ]
        positions = [
            make_position(f"{address}", 3600 * i + 1800) for address in range(3)
        ]
        write_parquet_file(
            tmp_path / "in",
            feed.raw_schema,
            flights if feed is FLIGHTS else positions,
            written=i,
        )
    original_read = PartitionedTable.read
    original_apply = job.apply
    files_read = []
    batch_costs = []

    def read_spy(*args):
        df = original_read(*args)
        files_read.extend(
            file for file in df.inputFiles() if "flight_totals" not in file
        )
        return df

    def apply_spy(*args):
        files_before = set(Path(job.root).glob("*/slot=*/*.parquet"))
        files_read.clear()
        original_apply(*args)
        files_written = set(Path(job.root).glob("*/slot=*/*.parquet")) - files_before
        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in files_written
            if "hours" not in file.parts
        )
        batch_costs.append((len(files_read), rows_written))

    # The output aggregates (one row per airport and hour or day) are expected to grow, so they are not counted.
    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    monkeypatch.setattr(job, "apply", apply_spy)
    job.drain(
        FileStream(spark, str(tmp_path / "in"), feed.raw_schema, files_per_batch=1)
    )
    assert len(batch_costs) == 6 and len(set(batch_costs[1:])) == 1
