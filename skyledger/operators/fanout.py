"""A many-to-many equi-join for low-cardinality keys with many rows on both sides.

The output of such a join is far larger than its inputs, but Spark sizes tasks by input, so by default one task would
compute a hot key's entire cross product. This join counts the rows per key first and sizes tasks by their output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import zero_if_null
from skyledger.functions.measures import sum_columns
from skyledger.operators.sorting import salted_sort
from skyledger.runtime.checkpoints import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from skyledger.runtime.sizing import fits_broadcast, row_bytes, task_count

# Tiles (key, left salt, right salt) are hash-partitioned. Several small ones per task balance better than a large one.
_TILES_PER_TASK = 8


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return the inner or left join on the keys `on`, sorted by `order`, which may only reference left columns.

    If the matching right rows are small enough, they are broadcast. The left rows are then sorted before the fan-out,
    so the output needs no sort. Otherwise hot keys are salted or, for a sorted result, the left rows are
    range-partitioned. The join output is never shuffled.

    Both inputs are read more than once, so materialize any input that is expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    on = list(on)
    spark = left.sparkSession
    stats = _join_key_stats(left, right, on)
    num_tasks = task_count(spark, stats.metrics["pairs"])
    matched_right = right.join(stats.join_side(), on, "left_semi")

    if fits_broadcast(spark, stats.metrics["right_bytes"]):
        # The optimizer drops a sort below a join, so materialize the sorted rows. A broadcast join preserves order.
        partitioned_left = (
            materialize(salted_sort(left, order, num_tasks))
            if order
            else left.repartition(num_tasks)
        )
        return partitioned_left.join(F.broadcast(matched_right), on, how)

    if order:
        return _range_partitioned_join(
            left, matched_right, on, how, order, stats, num_tasks
        )
    pairs_per_tile = max(1, stats.metrics["pairs"] // (num_tasks * _TILES_PER_TASK))
    return _salted_join(
        left,
        matched_right,
        on,
        how,
        _salt_factors(stats.rows, on, pairs_per_tile),
        num_tasks,
    )


def _join_key_stats(
    left: DataFrame, right: DataFrame, on: list[str]
) -> MaterializedFrame:
    """Compute the row count of each side and the right side's size in bytes for each join key in `left`."""
    row_stats = left.select(*on, F.lit(1).alias("left_rows")).unionByName(
        right.select(
            *on, F.lit(1).alias("right_rows"), row_bytes(right).alias("right_bytes")
        ),
        allowMissingColumns=True,
    )
    stats = (
        row_stats.groupBy(*on)
        .agg(*sum_columns("left_rows", "right_rows", "right_bytes"))
        .dropna(subset="left_rows")
    )
    pair_count = F.col("left_rows") * F.coalesce("right_rows", F.lit(1))
    return materialize_with_stats(
        stats,
        pairs=zero_if_null(F.sum(pair_count)),
        right_bytes=zero_if_null(F.sum("right_bytes")),
    )


def _range_partitioned_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    order: Sequence[Column],
    stats: MaterializedFrame,
    num_tasks: int,
) -> DataFrame:
    """Split the sorted left rows into ranges of equal output size, and replicate matching right rows to each range.

    The range ID is also the partition ID, so the output is globally ordered across partitions.
    """
    fan_out = F.coalesce("right_rows", F.lit(1)).alias("_pairs")
    weighted_left = left.join(stats.join_side(), on, "left").select(
        *left.columns, fan_out
    )
    position_cols = {
        "_run": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_left = materialize(salted_sort(weighted_left, order, num_tasks)).withColumns(
        position_cols
    )
    # There is only one total per sort partition, so an unpartitioned window over the totals is cheap.
    totals = sorted_left.groupBy("_run").agg(F.sum("_pairs").alias("_pairs"))
    offsets = totals.select(
        "_run",
        (F.sum("_pairs").over(Window.orderBy("_run")) - F.col("_pairs")).alias(
            "_start"
        ),
    )
    row_offset = (
        F.col("_start")
        + F.sum("_pairs").over(Window.partitionBy("_run").orderBy("_place"))
        - F.col("_pairs")
    )
    range_id = F.least(
        F.floor(row_offset / max(stats.metrics["pairs"], 1) * num_tasks),
        F.lit(num_tasks - 1),
    ).cast("int")
    left_with_offsets = sorted_left.join(
        materialize_with_stats(offsets).join_side(), "_run"
    )
    left_with_ranges = materialize(
        left_with_offsets.select(*left.columns, range_id.alias("_range"))
    )

    range_keys = materialize_with_stats(
        left_with_ranges.select("_range", *on).distinct()
    ).join_side()
    replicated_right = (
        right.join(range_keys, on).repartitionById(num_tasks, "_range").hint("merge")
    )
    joined = left_with_ranges.repartitionById(num_tasks, "_range").join(
        replicated_right, ["_range", *on], how
    )
    return joined.sortWithinPartitions(*order).drop("_range")


def _salt_factors(stats: DataFrame, on: list[str], pairs_per_tile: int) -> DataFrame:
    """Compute the number of salt buckets per side for each hot key. Square tiles minimize row replication."""
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    num_tiles = F.ceil(left_rows * right_rows / pairs_per_tile)
    left_buckets = F.least(
        num_tiles, F.ceil(F.sqrt(num_tiles / right_rows * left_rows))
    )
    hot_keys = stats.filter(num_tiles > 1).select(
        *on,
        left_buckets.alias("_left_strips"),
        F.ceil(num_tiles / left_buckets).alias("_right_strips"),
    )
    return materialize_with_stats(hot_keys).join_side()


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    salt_factors: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Salt each row and replicate it across the other side's salt buckets, so each pair is joined exactly once."""
    salted_keys = [*on, "_left_strip", "_right_strip"]

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_buckets, other_buckets = (
            F.coalesce(f"{side}_strips", F.lit(1)) for side in (this_side, other_side)
        )
        # Salting by row ID also spreads duplicate rows. Materializing first keeps the IDs stable across task retries.
        df_with_ids = materialize(df).withColumn(
            "_number", F.monotonically_increasing_id()
        )
        return (
            df_with_ids.join(salt_factors, on, "left")
            .select(
                *df.columns,
                F.col("_left_strips").isNotNull().alias(f"{this_side}_is_tiled"),
                F.pmod(F.xxhash64("_number"), this_buckets).alias(f"{this_side}_strip"),
                F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(
                    f"{other_side}_strip"
                ),
            )
            .repartition(num_tasks, *salted_keys)
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left").hint("merge"), salted_keys, how
    )
    # A salted key always has matches, so drop the spurious unmatched rows produced by empty right-side buckets.
    joined = joined.filter(
        F.col("_right_is_tiled").isNotNull() | ~F.col("_left_is_tiled")
    )
    return joined.drop(
        "_left_strip", "_right_strip", "_left_is_tiled", "_right_is_tiled"
    )
