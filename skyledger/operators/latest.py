"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1 in `rank_col`. Null is treated as a regular key value.

    Spark also applies the window group limit before the shuffle, so each task shuffles at most `limit` rows per key
    regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing `order_cols` lexicographically with nulls lowest."""
    order = [F.desc_nulls_last(name) for name in order_cols if name not in keys]
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")
