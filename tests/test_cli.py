import json

import pytest

from skyledger import cli
from skyledger.plans.marts import AIRPORT_DELAYS
from skyledger.sources.feeds import FLIGHTS, PAYLOAD_SCHEMA, POSITIONS, WEATHER
from tests.support.rows import (
    DAY,
    make_flight,
    make_payload,
    make_position,
    make_weather_report,
    make_response,
    values,
    write_parquet_file,
)


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.fixture
def run(lake):
    return lambda command, *options: cli.main(
        [command, lake.root, *map(str, options), "--database", lake.database]
    )


def test_pipeline_end_to_end_from_payloads_to_dashboards(
    spark, lake, run, tmp_path, capsys
):
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / "1.json").write_text(
        json.dumps(make_response(WEATHER, [make_weather_report()]))
    )
    write_parquet_file(
        tmp_path / "states",
        PAYLOAD_SCHEMA,
        [make_payload(1, make_response(POSITIONS, [make_position()]))],
    )
    write_parquet_file(
        tmp_path / "schedules",
        PAYLOAD_SCHEMA,
        [make_payload(1, make_response(FLIGHTS, [make_flight(arr_delayed=30.0)]))],
    )
    assert run("land", "--weather", tmp_path / "weather", "--json") == cli.OK
    assert run("stream-landing", "positions", tmp_path / "states") == cli.OK
    assert run("hourly", tmp_path / "schedules") == cli.OK

    # The next command may run in a new session that does not share this session's catalog.
    assert (
        cli.main(["dashboards", lake.root, "--database", f"{lake.database}_later"])
        == cli.OK
    )
    most_delayed_df = spark.read.parquet(f"{lake.dashboard_root}/dash_most_delayed")
    assert values(most_delayed_df) == [("X1", "X", "ORD", "ATL", 30, "VFR", DAY)]

    assert (
        cli.main(
            [
                "query",
                "route_performance",
                lake.root,
                "--output",
                str(tmp_path / "routes"),
            ]
        )
        == cli.OK
    )
    assert values(
        spark.read.parquet(str(tmp_path / "routes")), "arr_iata", "avg_delay_minutes"
    ) == [("ATL", 30.0)]

    statement = f"SELECT dep_iata || max_delay_minutes FROM stg_flights NATURAL JOIN {lake.table_name(AIRPORT_DELAYS)}"
    assert run("sql", statement, "--views") == cli.OK
    assert "ORD30" in capsys.readouterr().out

    assert (
        run("stream", "aircraft_state", "--positions", lake.raw.table(POSITIONS).path)
        == cli.OK
    )
    assert "abc123" in capsys.readouterr().out


def test_column_test_failures_set_exit_code(spark, lake, run, tmp_path):
    write_parquet_file(
        tmp_path / "history", FLIGHTS.raw_schema, [make_flight(arr_iata=None)]
    )
    assert run("import-raw", "flights", tmp_path / "history") == cli.OK
    assert run("build") == cli.OK
    assert run("test") == cli.TESTS_FAILED
    assert ("stg_flights", "arr_iata", "not_null", 1, False) in values(
        spark.read.parquet(lake.test_results)
    )


def test_audit_and_merge_print_summaries(run, tmp_path, capsys):
    payloads = [
        make_payload(1, make_response(FLIGHTS, [make_flight()])),
        make_payload(2, None, status=None),
    ]
    write_parquet_file(tmp_path / "schedules", PAYLOAD_SCHEMA, payloads)
    run("audit", "--flights", tmp_path / "schedules")
    assert "http_error" in capsys.readouterr().out
    run("land", "--flights", tmp_path / "schedules")
    for action in ("inserted", "kept"):
        run("merge", "--first", DAY)
        assert action in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "inventory",
        "catch-up",
        "backfill --first 2024-02-28",
        "compact positions",
        "flows",
        "refresh",
    ],
)
def test_maintenance_commands_succeed_on_empty_lakehouse(run, command):
    assert run(*command.split()) == cli.OK


def test_stream_requires_input_directory_for_each_feed(run, capsys):
    with pytest.raises(SystemExit):
        run("stream", "holding_weather", "--positions", "somewhere")
    assert "needs --weather" in capsys.readouterr().err


def test_query_writes_result_to_output_directory(spark, data_dir, tmp_path):
    assert (
        cli.main(
            ["query", "chart_totals", data_dir, "--output", str(tmp_path / "totals")]
        )
        == cli.OK
    )
    assert spark.read.parquet(str(tmp_path / "totals")).first().total_flights > 0
