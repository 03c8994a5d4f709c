"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_STRIPE_BITS = 9


def with_offset(
    df: DataFrame,
    weight_col: str,
    key: Column,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add `offset`, the sum of `weight_col` over all preceding rows in the same `within` group.

    Rows are ordered by `first_by`, then by a hash of the unique `key`, giving a deterministic pseudorandom order. To
    avoid sorting a whole group in one task, rows are bucketed into stripes by the leading hash bits, and only the
    stripe totals are combined. The result does not depend on the number of stripes.
    """
    stripe_bits = max(
        _MIN_STRIPE_BITS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length(),
    )
    key_hash = F.xxhash64(key)
    striped = df.withColumn(
        "stripe",
        F.struct(
            *within, *first_by, F.shiftright(key_hash, 64 - stripe_bits).alias("range")
        ),
    )
    group_window = Window.partitionBy(
        *[F.col("stripe")[name] for name in within]
    ).orderBy("stripe")
    stripe_offsets = (
        striped.groupBy("stripe")
        .agg(F.sum(weight_col).alias("total"))
        .select(
            "stripe",
            (F.sum("total").over(group_window) - F.col("total")).alias("stripe_start"),
        )
    )
    stripe_window = (
        Window.partitionBy("stripe")
        .orderBy(key_hash, key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        F.col("stripe_start")
        + F.sum(weight_col).over(stripe_window)
        - F.col(weight_col)
    )
    return striped.join(stripe_offsets, "stripe").select(
        *df.columns, offset.alias("offset")
    )
