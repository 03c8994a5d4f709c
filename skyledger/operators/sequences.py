"""Consecutive pairs and runs (sessions) in each key's time-ordered rows, without sorting a whole key in one task.

A window over `partitionBy(key)` stalls on a hot key, such as a transponder address shared by many aircraft. This
module instead splits each key's rows into time slices that are processed independently. Only the boundary rows, at
most two per slice, are combined across slices in a second window. The results are identical to those of a single
window, regardless of the slicing.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import (
    ColumnOrName,
    is_true,
    alias_columns,
    zero_if_null,
)
from skyledger.operators.slicing import TimeSlicing

# A function of two consecutive rows, each passed as a struct of its non-key columns.
Step = Callable[[Column, Column], Column]
# `F.sum`, `F.min` or `F.max`: aggregates that can also merge their own partial results.
Aggregate = Callable[[ColumnOrName], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: zero_if_null(left) + zero_if_null(right),
    F.min: F.least,
    F.max: F.greatest,
}


class Sequences:
    """Per-key row sequences sorted by the `order` columns, the first of which is a time in epoch seconds.

    Keys and times must be non-null, and `order` must be unique within each key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slicing: TimeSlicing,
    ):
        self._keys = list(keys)
        self._columns = rows.columns
        self._row = F.struct(
            *order, *[name for name in rows.columns if name not in (*keys, *order)]
        )
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
        self._sliced = slicing.with_slice(rows, order[0], "_slice").withColumns(
            {
                "_previous": F.lag(self._row).over(self._in_slice),
                "_ends_slice": F.lead(order[0]).over(self._in_slice).isNull(),
            }
        )

    def pairs(self, predicate: Step) -> DataFrame:
        """Return the keys and the `previous` and `current` structs for each consecutive pair matching `predicate`.

        The first and last rows of all of a key's slices share one window partition. Interior rows already have their
        predecessor, so they are filtered early and stay partitioned by slice.
        """
        previous = F.col("_previous")
        current = F.col("current")
        is_boundary = previous.isNull() | F.col("_ends_slice")
        merge_window = Window.partitionBy(
            *self._keys, F.when(~is_boundary, F.col("_slice"))
        ).orderBy("_slice", current)
        return (
            self._sliced.withColumn("current", self._row)
            .filter(is_boundary | _matches_rule(predicate, current))
            .withColumn(
                "_previous", F.coalesce(previous, F.lag(current).over(merge_window))
            )
            .filter(_matches_rule(predicate, current))
            .select(*self._keys, previous.alias("previous"), current)
        )

    def runs(
        self,
        continues: Step,
        over_rows: Mapping[str, tuple[Aggregate, ColumnOrName]] | None = None,
        over_steps: Mapping[str, tuple[Aggregate, Step]] | None = None,
    ) -> DataFrame:
        """Return one row per maximal run in which every pair of consecutive rows satisfies `continues`.

        The output has the keys, the `first` and `last` structs, the row count as `length`, and the named aggregates
        over the run's rows (`over_rows`) and consecutive pairs (`over_steps`). A sum over no pairs is 0.
        """
        over_rows, over_steps = over_rows or {}, over_steps or {}
        previous = F.col("_previous")
        continues_run = F.col("_joined")
        step_cols = {
            name: step(previous, self._row) for name, (_, step) in over_steps.items()
        }
        partial_aggs = {}
        run_aggs = {
            "first": F.min("first"),
            "last": F.max("last"),
            "length": F.sum("length"),
        }
        for name, (aggregate, value) in over_rows.items():
            partial_aggs[name], run_aggs[name] = aggregate(value), aggregate(name)
        for name, (aggregate, step) in over_steps.items():
            partial_aggs[name] = aggregate(F.when(continues_run, F.col(name)))
            boundary_agg = aggregate(
                F.when(continues_run, step(previous, F.col("first")))
            )
            run_aggs[name] = _MERGE_FUNCTIONS[aggregate](aggregate(name), boundary_agg)
        partial_runs = self._stitched(
            self._in_pieces(continues).withColumns(step_cols),
            continues,
            *alias_columns(partial_aggs),
        )
        return (
            partial_runs.groupBy(*self._keys, "_lane", "_run")
            .agg(*alias_columns(run_aggs))
            .drop("_lane", "_run")
        )

    def label_runs(self, continues: Step) -> DataFrame:
        """Label each row with `run_start`, the first row of its run as a struct, and a zero-based `run_position`.

        The input is read twice, so materialize it if it is expensive to compute.
        """
        run_window = Window.partitionBy(*self._keys, "_lane", "_run").orderBy(
            "_slice", "_piece"
        )
        run_offsets = self._stitched(self._in_pieces(continues), continues).select(
            *self._keys,
            "_slice",
            "_joined",
            F.first("first").over(run_window).alias("_carried_start"),
            (F.sum("length").over(run_window) - F.col("length")).alias("_carried_rows"),
        )
        partial_window = Window.partitionBy(*self._keys, "_slice", "_piece").orderBy(
            self._row
        )
        labelled = self._in_pieces(continues).withColumns(
            {
                "_start": F.first(self._row).over(partial_window),
                "_position": F.row_number().over(partial_window) - 1,
            }
        )
        starts_slice = F.col("_piece") == 1
        return labelled.join(
            run_offsets.filter("_joined").drop("_joined"),
            [*self._keys, "_slice"],
            "left",
        ).select(
            *self._columns,
            F.coalesce(F.when(starts_slice, F.col("_carried_start")), "_start").alias(
                "run_start"
            ),
            (
                F.col("_position")
                + zero_if_null(F.when(starts_slice, F.col("_carried_rows")))
            ).alias("run_position"),
        )

    def _in_pieces(self, continues: Step) -> DataFrame:
        """Add `_piece`, which numbers the partial runs (runs within a single slice) from 1."""
        df = self._sliced.withColumn("_joined", _matches_rule(continues, self._row))
        cumulative_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(
            "_piece", F.count_if(~F.col("_joined")).over(cumulative_window)
        )

    def _stitched(
        self, rows: DataFrame, continues: Step, *aggregates: Column
    ) -> DataFrame:
        """Return one row per partial run. The keys, `_lane` and `_run` identify the full run it belongs to.

        Only a slice's first and last partial runs can extend into other slices. They share a null `_lane`, while
        interior runs use their slice as `_lane`. Each window partition therefore holds either at most two partial
        runs per slice or the interior runs of a single slice.
        """
        partial_runs = rows.groupBy(*self._keys, "_slice", "_piece").agg(
            F.min(self._row).alias("first"),
            F.max(self._row).alias("last"),
            F.count("*").alias("length"),
            F.bool_or("_ends_slice").alias("_ends_slice"),
            *aggregates,
        )
        starts_slice = F.col("_piece") == 1
        merge_window = Window.partitionBy(*self._keys, "_lane").orderBy(
            "_slice", "_piece"
        )
        cumulative_window = merge_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_runs.withColumn(
                "_lane", F.when(~starts_slice & ~F.col("_ends_slice"), F.col("_slice"))
            )
            .withColumn("_previous", F.lag("last").over(merge_window))
            .withColumn(
                "_joined", starts_slice & _matches_rule(continues, F.col("first"))
            )
            .withColumn("_run", F.count_if(~F.col("_joined")).over(cumulative_window))
        )


def within(max_gap_seconds: int, time_col: str) -> Step:
    """Return a predicate that checks whether a row is at most `max_gap_seconds` after the previous row."""
    return (
        lambda previous, current: current[time_col] - previous[time_col]
        <= max_gap_seconds
    )


def _matches_rule(predicate: Step, row: Column) -> Column:
    """Check that the row has a predecessor and that the pair satisfies `predicate`."""
    previous = F.col("_previous")
    return previous.isNotNull() & is_true(predicate(previous, row))
