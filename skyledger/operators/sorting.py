"""Global sorts for skewed or low-cardinality sort keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import zero_if_null
from skyledger.runtime.checkpoints import materialize_with_stats
from skyledger.runtime.sizing import task_count

# Maximum duplicates represented by one shuffled row. A small limit spreads a frequent row across several tasks.
_COPIES_PER_BUNDLE = 256


def salted_sort(
    df: DataFrame, order: Sequence[Column], tasks: int | None = None
) -> DataFrame:
    """Sort by low-cardinality keys, such as a date and a rank.

    `orderBy` sends all rows with the same key to one task. Salting with a row hash lets a key span several partitions.
    """
    range_keys = [*order, F.xxhash64(*df.columns)]
    partitioned = (
        df.repartitionByRange(tasks, *range_keys)
        if tasks
        else df.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*order)


def sort_with_duplicates(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort heavily duplicated rows by counting duplicates before the shuffle and expanding them after the sort."""
    # Grouping normalizes -0.0 to 0.0, so also store zeros as strings to preserve their sign.
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    zero_strings = {
        f"_zero_{name}": F.when(F.col(name) == 0, F.col(name).cast("string"))
        for name in float_types
    }
    signed = {
        name: F.coalesce(F.col(f"_zero_{name}").cast(dtype), name)
        for name, dtype in float_types.items()
    }
    counts = (
        df.withColumns(zero_strings)
        .groupBy(*df.columns, *zero_strings)
        .agg(F.count("*").alias("_copies"))
    )
    unique = materialize_with_stats(
        counts.withColumns(signed).drop(*zero_strings),
        total=zero_if_null(F.sum("_copies")),
    )

    remaining = F.explode(F.sequence("_copies", F.lit(1), F.lit(-_COPIES_PER_BUNDLE)))
    bundles = unique.rows.select(*df.columns, remaining.alias("_remaining"))
    sorted_bundles = salted_sort(
        bundles, order, task_count(df.sparkSession, unique.metrics["total"])
    )
    copy_indices = F.sequence(
        F.lit(1), F.least("_remaining", F.lit(_COPIES_PER_BUNDLE))
    )
    return sorted_bundles.withColumn("_copy", F.explode(copy_indices)).select(
        *df.columns
    )
