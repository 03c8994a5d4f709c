"""Test time-sliced sequence operators against a reference built from one sorted list per key."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.operators.sequences import Sequences, within
from skyledger.operators.slicing import TimeSlicing
from skyledger.runtime.checkpoints import materialize
from skyledger.runtime.sizing import ROWS_PER_TASK_SETTING
from tests.support.rows import table, values

GAP = 4


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple[int, int]]]:
    """Return sorted (second, value) pairs for each key. The hot key has a burst with several rows per second."""
    rng = Random(3)

    def generate_events(count: int, seconds: range) -> set[tuple[int, int]]:
        return {(rng.choice(seconds), rng.randrange(50)) for _ in range(count)}

    events_by_key = {
        "hot": generate_events(400, range(100)) | generate_events(80, range(-300, 300)),
        "cold": generate_events(40, range(300)),
        "one": {(5, 5)},
    }
    return {key: sorted(history) for key, history in events_by_key.items()}


@pytest.fixture(scope="module")
def rows(spark, histories):
    records = [(key, *row) for key, history in histories.items() for row in history]
    return materialize(
        table(spark, "key string, second bigint, value int", records).repartition(20)
    )


@pytest.fixture(params=[1, 7, 10_000, "fitted"])
def sequences(request, rows, configure) -> Sequences:
    configure(ROWS_PER_TASK_SETTING, 30)
    slicing = (
        TimeSlicing.fitted(rows, "key", "second", 100)
        if request.param == "fitted"
        else TimeSlicing(request.param)
    )
    return Sequences(rows, ["key"], ["second", "value"], slicing)


def split_into_runs(history: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    runs = []
    for row in history:
        if runs and row[0] - runs[-1][-1][0] <= GAP:
            runs[-1].append(row)
        else:
            runs.append([row])
    return runs


def test_pairs_returns_consecutive_rows_matching_predicate(sequences, histories):
    actual = sequences.pairs(lambda prev, curr: curr["value"] > prev["value"] + 10)
    expected = [
        (key, a, b)
        for key, history in histories.items()
        for a, b in pairwise(history)
        if b[1] > a[1] + 10
    ]
    assert values(actual) == sorted(expected)


def test_runs_and_aggregates_span_slice_boundaries(sequences, histories):
    def abs_delta(prev, curr):
        return F.abs(curr["value"] - prev["value"])

    def summarize_run(run):
        deltas = [abs(b[1] - a[1]) for a, b in pairwise(run)]
        return (
            run[0],
            run[-1],
            len(run),
            sum(value for _, value in run),
            sum(deltas),
            max(deltas, default=None),
        )

    step_aggs = {"travelled": (F.sum, abs_delta), "widest": (F.max, abs_delta)}
    actual = sequences.runs(
        within(GAP, "second"),
        over_rows={"total": (F.sum, "value")},
        over_steps=step_aggs,
    )
    assert values(actual) == sorted(
        (key, *summarize_run(run))
        for key in histories
        for run in split_into_runs(histories[key])
    )


def test_label_runs_adds_run_start_and_position_to_each_row(sequences, histories):
    runs = [(key, run) for key in histories for run in split_into_runs(histories[key])]
    expected = [
        (key, *row, run[0], position)
        for key, run in runs
        for position, row in enumerate(run)
    ]
    assert values(sequences.label_runs(within(GAP, "second"))) == sorted(expected)


def test_fitted_slicing_splits_hot_key_burst_without_affecting_other_keys(
    rows, configure
):
    configure(ROWS_PER_TASK_SETTING, 30)
    sliced = TimeSlicing.fitted(rows, "key", "second", 100).with_slice(
        rows, "second", "slice"
    )
    sizes = values(sliced.groupBy("key", "slice").count())
    assert max(size for _, _, size in sizes) <= 2 * 30
    assert [start for key, start, _ in sizes if key == "cold"] == [0, 100, 200]
