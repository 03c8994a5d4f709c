"""End-to-end tests for every query on the provided, edge-case, extreme-value and empty datasets."""

import math
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.airports import MONITORED_CODES
from skyledger.queries import sql
from skyledger.queries.catalog import QUERIES
from tests.support.awkward import (
    write_awkward_tables,
    write_empty_tables,
    write_extreme_tables,
)
from tests.support.compare import assert_same_rows, run_sql

DATASETS = ("given", "awkward", "empty")
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

# Sort keys for queries that guarantee an output order. Nulls always sort last.
SORT_ORDERS = {
    "mart_airport_delays": "-flight_date -total_flights",
    "mart_flight_details": "-flight_date +arr_scheduled",
    "mart_weather_impact": "-flight_date -weather_severity_rank",
    "mart_airport_congestion": "-hour_window -aircraft_count",
    "dash_airport_delays": "-flight_date -total_flights",
    "dash_flight_details": "-flight_date -arr_delay_minutes",
    "dash_most_delayed": "-arr_delay_minutes +flight_iata +flight_date",
    "dash_airline_delays": "-avg_delay_minutes",
    "dash_weather_impact": "-flight_date -weather_severity_rank",
    "dash_congestion": "-hour_window -aircraft_count",
    "dash_holding": "-hour_window",
    "chart_congestion_series": "+hour_window",
}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    writers = {
        "awkward": write_awkward_tables,
        "extreme": write_extreme_tables,
        "empty": write_empty_tables,
    }
    root = tmp_path_factory.mktemp("tables")
    for name, write in writers.items():
        write(root / name)
    return {"given": data_dir, **{name: str(root / name) for name in writers}}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests. Planning dominates small queries, so they run concurrently."""

    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    unique_cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_query, *case) for case in unique_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", DATASETS)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql(sql.statement(name), folders[tables])
    )


@pytest.mark.parametrize("name, tables", [("dash_airport_delays", "awkward")])
def test_airport_delay_counts_match_python_reference(results, folders, name, tables):
    raw_flights = pq.read_table(f"{folders[tables]}/raw_flights.parquet").to_pylist()
    weather_reports = pq.read_table(
        f"{folders[tables]}/raw_weather.parquet"
    ).to_pylist()
    raw_flights.sort(
        key=lambda row: [
            (value is not None, value) for value in (row["_fetched_at"], *row.values())
        ]
    )
    latest_flights = {
        (row["flight_iata"], row["dep_time_utc"]): row
        for row in raw_flights
        if row["flight_iata"] is not None
    }
    expected_counts = Counter(
        (row["arr_iata"], row["dep_time_ts"] and row["dep_time_ts"] // 86_400, category)
        for row in latest_flights.values()
        if row["arr_iata"] in MONITORED_CODES
        for category in [
            report["fltcat"]
            for report in weather_reports
            if (report["icaoid"] or "")[1:] == row["arr_iata"]
        ]
        or [None]
    )
    assert (len(expected_counts), expected_counts.total()) == (46, 3947)
    actual = results[name, tables].result()
    key_columns = (
        actual["airport_iata"],
        actual["flight_date"].cast(pa.int32()),
        actual["weather_category"],
    )
    assert (
        dict(
            zip(
                zip(*[column.to_pylist() for column in key_columns]),
                actual["total_flights"].to_pylist(),
            )
        )
        == expected_counts
    )


@pytest.mark.parametrize("name", SORT_ORDERS)
@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_query_returns_rows_in_expected_sort_order(results, name, tables):
    sort_keys = [
        (key[1:], "descending" if key[0] == "-" else "ascending")
        for key in SORT_ORDERS[name].split()
    ]
    actual = results[name, tables].result().select([column for column, _ in sort_keys])
    assert actual.equals(actual.sort_by(sort_keys))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_reference_sql_returns_finite_values(results, name, tables):
    assert_finite(results[name, tables].result())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["extreme"])
def test_query_handles_extreme_values(results, name, tables):
    assert_finite(results[name, tables].result())


def assert_finite(result: pa.Table) -> None:
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert all(map(math.isfinite, column.drop_null().to_pylist()))
