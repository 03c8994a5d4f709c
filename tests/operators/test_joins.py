"""Test fan-out, as-of and bounding-box joins against nested-loop reference implementations."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.operators.asof import AsOfLookup
from skyledger.operators.boxes import join_boxes
from skyledger.operators.fanout import fan_out_join
from skyledger.operators.sorting import salted_sort, sort_with_duplicates
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from tests.support.plans import largest_task_share, sum_plan_metric, explain_plan
from tests.support.rows import time_from_noon, table, values

# Covers a hot key with duplicate rows, a many-to-one key, a one-to-many key, unmatched keys and null keys.
LEFT_ROWS = (
    [("hub", 0)] * 150
    + [("thin", n) for n in range(400)]
    + [("wide", 7), ("lonely", 1), (None, 2)]
)
RIGHT_ROWS = (
    [("hub", n % 3) for n in range(60)]
    + [("wide", n) for n in range(300)]
    + [("thin", 0), ("idle", 0), (None, 0)]
)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_strategy(request, configure) -> str:
    configure(ROWS_PER_TASK_SETTING, 500)
    if request.param == "shuffle":
        configure(BROADCAST_LIMIT_SETTING, -1)
    return request.param


def run_fan_out_join(spark, how: str, order_by=()):
    left = table(spark, "key string, a int", LEFT_ROWS)
    right = table(spark, "key string, b int", RIGHT_ROWS)
    return fan_out_join(left, right, ["key"], how, order_by)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_emits_each_pair_once_and_splits_hot_key_across_tasks(
    spark, either_strategy, how
):
    expected = Counter(
        (key, a, b)
        for key, a in LEFT_ROWS
        for right_key, b in RIGHT_ROWS
        if key and key == right_key
    )
    if how == "left":
        expected.update([("lonely", 1, None), (None, 2, None)])
    joined = run_fan_out_join(spark, how)
    assert ("Broadcast" in explain_plan(joined)) == (either_strategy == "broadcast")
    assert Counter(values(joined)) == expected
    assert largest_task_share(joined) < 0.25


def test_fan_out_returns_sorted_output_without_post_join_shuffle(
    spark, either_strategy
):
    joined = run_fan_out_join(spark, "left", [F.desc("a")])
    actual = joined.collect()
    assert [row.a for row in actual] == sorted((row.a for row in actual), reverse=True)
    assert Counter(map(tuple, actual)) == Counter(
        values(run_fan_out_join(spark, "left"))
    )
    assert "Exchange" not in explain_plan(joined).partition("Join")[0]


def test_sorted_fan_out_balances_output_across_range_partitions(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 500)
    configure(BROADCAST_LIMIT_SETTING, -1)
    assert largest_task_share(run_fan_out_join(spark, "left", [F.desc("a")])) < 0.1


def test_broadcast_fan_out_avoids_sort_and_range_partitioning(spark):
    plan = explain_plan(run_fan_out_join(spark, "left", [F.desc("a")]))
    assert "Sort" not in plan and "rangepartitioning" not in plan


def test_salted_sort_splits_hot_key_across_tasks(spark):
    df = spark.range(4_000).withColumn(
        "rank", F.when(F.col("id") < 40, F.col("id")).otherwise(20)
    )
    sorted_df = salted_sort(df, [F.asc("rank")], tasks=8)
    ranks = [row.rank for row in sorted_df.collect()]
    assert ranks == sorted(ranks)
    assert largest_task_share(sorted_df) < 0.25


def test_sort_with_duplicates_preserves_rows_and_splits_ties_across_tasks(
    spark, configure
):
    configure(ROWS_PER_TASK_SETTING, 500)
    rows = [(n, 1, 2, 0.5) for n in range(3_000)] + [
        (n, n % 3 or None, n % 5 or None, None) for n in range(300)
    ]
    rows += (
        [(0, 2, 1, 0.0)] * 256
        + [(0, 2, 1, -0.0)] * 257
        + [(None, None, None, float("nan"))] * 2
    )
    df = table(spark, "id int, day int, rank int, value double", rows)
    order_by = [F.desc("day"), F.desc("rank")]
    sorted_df = sort_with_duplicates(df, order_by)
    actual = sorted_df.collect()
    assert Counter(repr(tuple(row)) for row in actual) == Counter(map(repr, rows))
    keys = [(row.day or 0, row.rank or 0) for row in actual]
    assert keys == sorted(keys, reverse=True)
    assert largest_task_share(sorted_df) < 0.3
    assert sort_with_duplicates(df.filter("id < 0"), order_by).collect() == []


def test_duplicate_rows_span_tasks_without_being_shuffled(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 2_000)
    sorted_df = sort_with_duplicates(
        spark.range(20_000).select(F.lit(1).alias("rank")), [F.asc("rank")]
    )
    assert sum_plan_metric(sorted_df, "Exchange", "shuffleRecordsWritten") < 200
    assert sorted_df.count() == 20_000 and largest_task_share(sorted_df) < 0.25


@pytest.mark.parametrize("bucket_seconds", [7, 1800])
def test_asof_lookup_finds_latest_version_within_tolerance(spark, bucket_seconds):
    rng, tolerance = Random(1), 20
    versions = sorted({(rng.choice("ab"), rng.randrange(600)) for _ in range(50)})
    lookups = [
        (key, second)
        for key in ("a", "b", "c", None)
        for second in (*range(-5, 630), None)
    ]

    def find_latest_version(key, second):
        candidates = [
            valid_from
            for version_key, valid_from in versions
            if version_key == key and second is not None and valid_from <= second
        ]
        return max(
            (
                valid_from
                for valid_from in candidates
                if second - valid_from <= tolerance
            ),
            default=None,
        )

    def make_timestamped_df(rows):
        timestamped_rows = [
            (key, second, None if second is None else time_from_noon(seconds=second))
            for key, second in rows
        ]
        return table(
            spark, "key string, second int, time timestamp_ntz", timestamped_rows
        )

    asof_lookup = AsOfLookup(
        make_timestamped_df(versions), "key", "time", tolerance, bucket_seconds
    )
    actual = asof_lookup.attach(make_timestamped_df(lookups), "key", "time", "version")
    expected = Counter(
        (key, second, find_latest_version(key, second)) for key, second in lookups
    )
    assert Counter(values(actual, "key", "second", "version.second")) == expected


@pytest.mark.parametrize("widest", [1, 150])
def test_join_boxes_matches_each_containing_box_once_regardless_of_size(
    spark, either_strategy, widest
):
    rng = Random(2)

    def sample_quarter_degrees(low: float, high: float) -> float:
        return rng.randint(4 * low, 4 * high) / 4

    corners = [
        (sample_quarter_degrees(-3, 3), sample_quarter_degrees(-3, 3))
        for _ in range(30)
    ]
    boxes = [
        (
            n,
            y,
            min(90, y + sample_quarter_degrees(0, widest)),
            x,
            x + sample_quarter_degrees(0, widest),
        )
        for n, (y, x) in enumerate(corners)
    ]
    points = [
        (sample_quarter_degrees(-4, 4), sample_quarter_degrees(-4, 4))
        for _ in range(200)
    ] + [(1.0, 1.0)] * 100
    expected = [
        (y, x, n)
        for y, x in points
        for n, south, north, west, east in boxes
        if south <= y <= north and west <= x <= east
    ]
    actual = join_boxes(
        table(
            spark,
            "latitude double, longitude double",
            [*points, (None, 1.0), (1e300, -1e300)],
        ),
        table(
            spark,
            "box int, lat_min double, lat_max double, lon_min double, lon_max double",
            boxes,
        ),
    )
    assert "NestedLoop" not in explain_plan(actual)
    assert values(actual) == sorted(expected)
