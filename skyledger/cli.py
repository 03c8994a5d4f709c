"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

On success, a command prints its report and exits with 0. The exit code is 1 for a runtime error, 2 for a usage error,
and 3 for column test failures, which are not retryable.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import (
    build,
    compaction,
    flows,
    hourly,
    landing,
    pages,
    publish,
    quarantine,
    refresh,
)
from skyledger.jobs.backfill import CongestionByDate
from skyledger.jobs.incremental import IncrementalAirportDelays
from skyledger.jobs.lakehouse import DEFAULT_DATABASE, Lakehouse
from skyledger.jobs.merges import FlightTable, ObservationTable
from skyledger.plans.quality import Verdict, run_column_tests
from skyledger.queries.catalog import QUERIES
from skyledger.runtime.session import build_session
from skyledger.sources.drift import read_with_schema_drift
from skyledger.sources.feeds import FEEDS, FLIGHTS, PAYLOAD_SCHEMA, WEATHER, Feed
from skyledger.sources.payloads import read_response_files
from skyledger.sources.streams import FILES_PER_BATCH, FileStream
from skyledger.storage.folders import replace_folder
from skyledger.streaming.flights import DelayBoard, DisruptionAlerts, LatestFlights
from skyledger.streaming.holding_weather import HoldingInWeather
from skyledger.streaming.landing import StreamingIngestion
from skyledger.streaming.positions import AircraftState, AirportVisits, HourlyCongestion
from skyledger.streaming.volume import FeedVolume

OK = 0
TESTS_FAILED = 3

_FEEDS = {feed.name: feed for feed in FEEDS}
_STREAMS = {
    "latest_flights": LatestFlights,
    "delay_board": DelayBoard,
    "disruption_alerts": DisruptionAlerts,
    "congestion": HourlyCongestion,
    "aircraft_state": AircraftState,
    "airport_visits": AirportVisits,
    "holding_weather": HoldingInWeather,
    "feed_volume": FeedVolume,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run in (_land, _audit) and not _get_input_paths(args):
        parser.error("name the responses of at least one feed")
    if args.run is _stream:
        missing_options = [
            f"--{feed.name}"
            for feed in _STREAMS[args.job].feeds
            if feed not in _get_input_paths(args)
        ]
        if missing_options:
            parser.error(f"{args.job} needs {' and '.join(missing_options)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return args.run(build_session(args.master), args) or OK


def _import_raw(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a feed's raw table from historical Parquet files, allowing for schema drift."""
    feed = _FEEDS[args.feed]
    _create_lakehouse(spark, args).raw.import_rows(
        feed, read_with_schema_drift(spark, args.paths, declared=feed.raw_schema)
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest saved responses for the given feeds, skipping any that were already ingested."""
    landing.land_feeds(_create_lakehouse(spark, args).raw, _read_payloads(spark, args))


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count valid, empty and failed responses, and copy the failed ones to the quarantine folder."""
    counts_df = landing.audit_payloads(
        _read_payloads(spark, args),
        f"{_create_lakehouse(spark, args).quarantine_root}/payloads",
    )
    _show(
        counts_df.orderBy(
            ["fetch_date", "feed", "outcome"], ascending=[False, True, True]
        )
    )


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """List row and run counts in the raw store, latest date first."""
    _show(
        landing.build_inventory(_create_lakehouse(spark, args).raw).orderBy(
            ["date", "feed"], ascending=[False, True]
        )
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four marts from the raw store."""
    lake = _create_lakehouse(spark, args)
    _show(build.build_models(lake.raw, lake.mart_root))


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the column tests on the staging models and the materialized marts."""
    lake = _create_lakehouse(spark, args)
    models = {
        **build.stage(lake.raw).staged(),
        **build.read_marts(spark, lake.mart_root),
    }
    results_df = replace_folder(run_column_tests(models), lake.test_results)
    _show(results_df)
    return OK if Verdict.of(results_df).passed else TESTS_FAILED


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the materialized marts as tables, without testing them."""
    _show(publish.publish_and_report(_create_lakehouse(spark, args)))


def _hourly(spark: SparkSession, args: Namespace) -> int:
    """Ingest schedules, rebuild and test the marts, and publish them if every test passes."""
    summary_df = hourly.run_hourly_refresh(
        _create_lakehouse(spark, args), _read_payloads(spark, args)[FLIGHTS]
    )
    _show(summary_df)
    return OK if summary_df.first().published else TESTS_FAILED


def _flows(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, position compaction and a mart build concurrently, then rebuild the marts."""
    batches = {
        feed: flows.split_into_batches(payloads_df, args.batches)
        for feed, payloads_df in _read_payloads(spark, args).items()
    }
    _show(
        flows.run_concurrently(_create_lakehouse(spark, args), batches).orderBy(
            ["date", "dataset"], ascending=[False, True]
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts, update the live congestion table from the raw store, and report data freshness."""
    _show(refresh.refresh_store(_create_lakehouse(spark, args)))


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine rows that would fail a test, and publish marts built from the valid rows."""
    lake = _create_lakehouse(spark, args)
    _show(quarantine.quarantine_and_publish(lake, build.stage(lake.raw)))


def _dashboards(spark: SparkSession, args: Namespace) -> None:
    """Refresh the page and chart datasets from the published tables."""
    lake = _create_lakehouse(spark, args)
    publish.attach(lake)
    _show(pages.refresh_dashboards(lake, pages.PAGE_DATASETS + pages.CHART_DATASETS))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the staging and intermediate views and the published tables."""
    lake = _create_lakehouse(spark, args)
    publish.attach(lake)
    if args.views:
        build.create_views(build.stage(lake.raw))
    _write_or_show(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a feed's small raw files."""
    store = _create_lakehouse(spark, args).raw
    _show(
        compaction.compact(
            store, _FEEDS[args.feed], args.target_mb * 2**20, args.first, args.last
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill congestion metrics for a range of ingestion dates."""
    lake = _create_lakehouse(spark, args)
    CongestionByDate(spark, lake.path("congestion_by_date")).backfill(
        lake.raw, args.first, args.last
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a date range of raw data into the current flights and deduplicated weather observations tables."""
    lake = _create_lakehouse(spark, args)
    merge_id = datetime.now(UTC).isoformat()
    ObservationTable(spark, lake.path("observations")).merge(
        lake.raw.read(WEATHER, args.first, args.last)
    )
    flight_table = FlightTable(spark, lake.path("current_flights"))
    flight_table.merge(lake.raw.read(FLIGHTS, args.first, args.last), merge_id)
    _show(flight_table.outcome_of(merge_id).groupBy("action").count())


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Update the incremental airport delay mart from raw partitions that are new or have new data."""
    lake = _create_lakehouse(spark, args)
    mart = IncrementalAirportDelays(spark, lake.path("incremental_airport_delays"))
    for day in mart.catch_up(lake.raw, args.first, args.last):
        print(f"applied {day}")


def _stream_landing(spark: SparkSession, args: Namespace) -> None:
    """Ingest a feed's responses as their Parquet files arrive in a folder."""
    lake = _create_lakehouse(spark, args)
    job = StreamingIngestion(
        lake.raw, _FEEDS[args.feed], lake.path(f"streams/land_{args.feed}")
    )
    job.start(
        FileStream(spark, args.path, PAYLOAD_SCHEMA, args.files_per_batch),
        every=args.every,
    ).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a live table as raw Parquet files arrive in the given folders."""
    job = _STREAMS[args.job](
        spark, _create_lakehouse(spark, args).path(f"streams/{args.job}")
    )
    input_streams = [
        FileStream(
            spark, _get_input_paths(args)[feed], feed.raw_schema, args.files_per_batch
        )
        for feed in job.feeds
    ]
    job.start(*input_streams, every=args.every).awaitTermination()
    _show(job.read())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a folder of flat tables or a lakehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _create_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.database)


def _get_input_paths(args: Namespace) -> dict[Feed, str]:
    """Return the input path for each feed specified on the command line."""
    return {feed: path for feed in FEEDS if (path := getattr(args, feed.name, None))}


def _read_payloads(spark: SparkSession, args: Namespace) -> dict[Feed, DataFrame]:
    return {
        feed: (
            read_response_files(spark, path)
            if args.json
            else spark.read.schema(PAYLOAD_SCHEMA).parquet(path)
        )
        for feed, path in _get_input_paths(args).items()
    }


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="skyledger",
        description="Flight-delay, weather and congestion jobs on Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    lake_options = ArgumentParser(add_help=False)
    lake_options.add_argument("root", help="the lakehouse's folder, local or remote")
    lake_options.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="the catalog database of the published tables",
    )

    feed_options = ArgumentParser(add_help=False)
    feed_options.add_argument("feed", choices=_FEEDS)

    input_options = ArgumentParser(add_help=False)
    for name in _FEEDS:
        input_options.add_argument(
            f"--{name}", metavar="PATH", help=f"the input of the {name} feed"
        )

    format_options = ArgumentParser(add_help=False)
    format_options.add_argument(
        "--json",
        action="store_true",
        help="responses are one JSON file each, not Parquet",
    )

    date_options = ArgumentParser(add_help=False)
    date_options.add_argument(
        "--first",
        type=date.fromisoformat,
        default=date.min,
        help="the first raw date, YYYY-MM-DD",
    )
    date_options.add_argument(
        "--last",
        type=date.fromisoformat,
        default=date.max,
        help="the last raw date, included",
    )

    trigger_options = ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--every", help="an interval such as '1 minute'; without one, catch up and stop"
    )
    trigger_options.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files in a batch",
    )

    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="a new folder to write the whole result to, in place of printing its start",
    )

    add_command("import-raw", _import_raw, lake_options, feed_options).add_argument(
        "paths", nargs="+"
    )
    add_command("land", _land, lake_options, input_options, format_options)
    add_command("audit", _audit, lake_options, input_options, format_options)
    add_command("inventory", _inventory, lake_options)
    add_command("build", _build, lake_options)
    add_command("test", _test, lake_options)
    add_command("publish", _publish, lake_options)
    add_command("hourly", _hourly, lake_options, format_options).add_argument(
        "flights", help="the saved schedule responses"
    )
    flows_parser = add_command(
        "flows", _flows, lake_options, input_options, format_options
    )
    flows_parser.add_argument(
        "--batches",
        type=int,
        default=1,
        help="the parts in which each feed's responses land",
    )
    add_command("refresh", _refresh, lake_options)
    add_command("quarantine", _quarantine, lake_options)
    add_command("dashboards", _dashboards, lake_options)
    compact_parser = add_command(
        "compact", _compact, lake_options, feed_options, date_options
    )
    compact_parser.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )
    add_command("backfill", _backfill, lake_options, date_options)
    add_command("merge", _merge, lake_options, date_options)
    add_command("catch-up", _catch_up, lake_options, date_options)
    add_command(
        "stream-landing", _stream_landing, lake_options, feed_options, trigger_options
    ).add_argument("path")
    add_command(
        "stream", _stream, lake_options, input_options, trigger_options
    ).add_argument("job", choices=_STREAMS)
    sql_parser = add_command("sql", _sql, lake_options, output_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--views",
        action="store_true",
        help="stage the raw store first, to offer the models as views",
    )
    query_parser = add_command("query", _query, output_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir", help="the folder of input tables")
    return parser
