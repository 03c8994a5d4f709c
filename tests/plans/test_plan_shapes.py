"""Regression tests for the physical plan properties that the queries need in order to scale."""

import pytest

from skyledger.queries.catalog import QUERIES
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from tests.support.compare import assert_same_rows
from tests.support.plans import explain_plan, scan_details


@pytest.fixture
def query(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stg_weather",
        "stg_positions",
        "select_monitored_flights",
        "point_in_box_join",
        "ceiling_and_gusts",
    ],
)
def test_row_level_queries_do_not_shuffle(query, name):
    assert "Exchange" not in explain_plan(query(name))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("select_stations", "In(icaoid"),
        ("select_monitored_flights", "Or(In(arr_iata"),
        ("conus_filter", "GreaterThanOrEqual(latitude,25.0)"),
        ("point_in_box_join", "LessThanOrEqual(longitude,-73.7)"),
        ("point_in_many_boxes", "GreaterThanOrEqual(longitude"),
        ("track_segments", "IsNotNull(time_position)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(query, name, pushed):
    assert pushed in scan_details(query(name), "PushedFilters")


@pytest.mark.parametrize(
    "name",
    ["dash_airport_delays", "dash_congestion", "flights_weather_asof", "feed_gaps"],
)
def test_unused_wide_columns_are_pruned(query, name):
    read_schema = scan_details(query(name), "ReadSchema")
    assert read_schema and not any(
        f"{column}:" in read_schema
        for column in ("live", "aircraft", "rawob", "clouds", "sensors")
    )


def test_flights_are_partially_deduplicated_before_single_shuffle(query):
    post_shuffle, pre_shuffle = explain_plan(query("stg_flights")).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_delay_mart_aggregates_both_sides_before_join(query):
    above_join, below_join = explain_plan(query("dash_airport_delays")).split("Join")
    assert "Aggregate" not in above_join and below_join.count("HashAggregate") == 4


@pytest.mark.parametrize(
    "name, second_key",
    [
        ("dash_flight_details", "arr_delay_minutes"),
        ("dash_weather_impact", "weather_severity_rank"),
    ],
)
def test_sort_merge_join_preserves_order_without_post_join_shuffle(
    query, configure, name, second_key
):
    expected = query(name).toArrow()
    sort_keys = ["flight_date", second_key]
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(ROWS_PER_TASK_SETTING, 10_000)
    joined = query(name)
    actual = joined.toArrow()
    assert_same_rows(actual, expected)
    assert actual.select(sort_keys).equals(expected.select(sort_keys))
    assert "Exchange" not in explain_plan(joined).partition("SortMergeJoin")[0]


def test_distinct_aircraft_counts_avoid_expand(query):
    assert "Expand" not in explain_plan(query("dash_congestion"))


@pytest.mark.parametrize(
    "name",
    [
        "flights_weather_asof",
        "low_visibility_episodes",
        "runway_movements",
        "nearest_weather_station",
    ],
)
def test_range_conditions_use_equi_joins(query, name):
    plan = explain_plan(query(name))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
