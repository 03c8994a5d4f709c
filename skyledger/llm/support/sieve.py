"""Join a large table to a much smaller one without shuffling the entire large table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.columns import unique_column_name
from skyledger.runtime.checkpoints import materialize_with_stats, materialize_to_parquet
from skyledger.runtime.sizing import fits_broadcast

# The Bloom filter is capped at 2^21 rows of 24 bytes (48 MiB) regardless of the key count. Its false positive rate is
# about 1% for ten million keys and about one third for fifty million.
_WORD_NUMBER_BITS = 21
_BITS_PER_KEY = 3
# Up to this fraction of a table, materializing the selected rows is cheaper than rescanning the table.
_STORED_SHARE = 0.25


def semi_filtered_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join on `join_key`, optimized for repeated reads. Null keys never match, and duplicate keys multiply rows.

    `small_df` is broadcast if its measured size allows. If it also selects few rows, the result is materialized to
    avoid rescanning `large_df`. If it is too big to broadcast, only the rows that pass a Bloom filter of its keys are
    shuffled, and the result is always materialized so that the shuffle runs only once.
    """
    small_side = materialize_with_stats(small_df)
    if not fits_broadcast(large_df.sparkSession, small_side.size_bytes):
        return materialize_to_parquet(
            bloom_prefilter(large_df, small_side.rows, join_key).join(
                small_side.join_side(), join_key
            ),
            "selected",
        )
    joined = large_df.join(small_side.join_side(), join_key)
    return (
        materialize_to_parquet(joined.hint("rebalance"), "selected")
        if small_side.count <= _STORED_SHARE * large_df.count()
        else joined
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose `join_key` is in `keys_df`, plus false positives. Each key sets a few bits in one 64-bit word."""
    common_type = df.select(join_key).union(keys_df.select(join_key)).schema[0].dataType
    key_hash = F.xxhash64(F.col(join_key).cast(common_type))
    word_idx = F.shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_filter = keys_df.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    return df.join(
        F.broadcast(bloom_filter),
        (F.col(word_col) == word_idx) & (F.col(bits_col).bitwiseAND(mask) == mask),
        "semi",
    )
