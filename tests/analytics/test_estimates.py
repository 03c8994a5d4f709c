"""Test analyses with no exact SQL equivalent against exact reference results for the input tables."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.analytics import sketches
from skyledger.queries import airspace, conditions, punctuality
from tests.support.compare import query_reference_sql
from tests.support.exact import linear_fit, reference_pagerank


def assert_percentiles(actual_df, reference_rows, quantiles) -> None:
    """Assert that each estimate is a value in its group, with a rank error of at most 1% of the group plus one row."""
    groups = {(airport, period): values for airport, period, values in reference_rows}
    rows = actual_df.collect()
    assert len(rows) == len(groups) > 0
    for airport, period, count, *estimates in rows:
        values, tolerance = groups[airport, period], 0.01 * count + 1
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                estimate in values
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_delay_percentiles(spark, data_dir):
    query = """SELECT arr_iata, flight_date, list_sort(list(arr_delay_minutes))
               FROM stated WHERE arr_delay_minutes IS NOT NULL GROUP BY ALL"""
    reference_rows = query_reference_sql("stg_flights", data_dir, query)
    assert_percentiles(
        punctuality.approx_delay_percentiles(spark, data_dir),
        reference_rows,
        [0.5, 0.9, 0.99],
    )


def test_altitude_profile(spark, data_dir):
    query = """SELECT airport_iata, hour_window, list_sort(list(baro_altitude)) FROM stated
               WHERE NOT on_ground AND baro_altitude IS NOT NULL AND hour_window IS NOT NULL GROUP BY ALL"""
    reference_rows = query_reference_sql("airport_positions", data_dir, query)
    assert_percentiles(
        airspace.approx_altitude_profile(spark, data_dir),
        reference_rows,
        [0.1, 0.5, 0.9],
    )


def test_aircraft_counts(spark, data_dir):
    query = """SELECT airport_iata, grain, period_start, count(*), count(DISTINCT icao24)
               FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                            unnest([hour_window, date_trunc('day', hour_window), NULL]) AS period_start
                     FROM stated WHERE hour_window IS NOT NULL)
               GROUP BY ALL"""
    expected = {
        row[:3]: row[3:]
        for row in query_reference_sql("airport_positions", data_dir, query)
    }
    actual = airspace.approx_aircraft_counts(spark, data_dir).collect()
    assert len(actual) == len(expected) > 0
    for row in actual:
        report_count, aircraft_count = expected[row[:3]]
        assert (row.reports, row.approx_aircraft) == (
            report_count,
            pytest.approx(aircraft_count, rel=0.05, abs=2),
        )


def test_frequent_aircraft_when_cardinality_exceeds_sketch_capacity(spark):
    icao24_expr = """CASE WHEN id < 60000 THEN 'shared' WHEN id < 62000 THEN 'one percent'
                      WHEN id < 62990 THEN 'too rare' ELSE string(id) END AS icao24"""
    actual = sketches.find_frequent_aircraft(
        spark.range(200_000, numPartitions=9).selectExpr(icao24_expr)
    ).collect()
    assert {row.total_reports for row in actual} == {200_000}
    assert {row.icao24: row.approx_reports for row in actual} == pytest.approx(
        {"shared": 60_000, "one percent": 2_000}, abs=1_000
    )


def test_airport_centrality(spark, data_dir):
    query = "SELECT dep_iata, arr_iata, count(*) FROM stated WHERE dep_iata <> arr_iata GROUP BY ALL"
    routes = query_reference_sql("stg_flights", data_dir, query)
    actual = punctuality.airport_centrality(spark, data_dir).collect()
    assert {row.airport_iata: row.score for row in actual} == pytest.approx(
        reference_pagerank(routes), rel=1e-3
    )
    for row in actual:
        assert row.departures == sum(
            count for origin, _, count in routes if origin == row.airport_iata
        )
        assert row.arrivals == sum(
            count for _, destination, count in routes if destination == row.airport_iata
        )


def test_weather_delay_regression(spark, data_dir):
    query = """SELECT arr_iata, list(measures)
               FROM (SELECT arr_iata, [list_position(['VFR', 'MVFR', 'IFR', 'LIFR'], arr_flight_category),
                                       arr_wind_speed_knots, arr_temp_c, arr_delay_minutes] AS measures
                     FROM stated)
               WHERE list_count(measures) = 4 GROUP BY ALL"""
    samples_by_airport = dict(
        query_reference_sql("flights_weather_asof", data_dir, query)
    )
    actual = conditions.weather_delay_regression(spark, data_dir).collect()
    assert len(actual) == len(samples_by_airport) > 0
    for airport, flight_count, *fit in actual:
        assert flight_count == len(samples_by_airport[airport])
        assert fit == pytest.approx(
            linear_fit(samples_by_airport[airport], min_rows=10), abs=1e-6
        )
