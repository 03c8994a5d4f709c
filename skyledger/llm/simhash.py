"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two 64-bit fingerprints are within Hamming distance k, at least one of their k // 2 + 1 segments differs in at most
one bit. Each segment is indexed once per bit, with that bit as a wildcard, so the two fingerprints share a signature.
An equi-join on signatures generates candidate pairs, which are then verified by Hamming distance. For even k the last
segment needs no wildcard: if every other segment differs in two or more bits, it must match exactly.

Identical fingerprints are deduplicated before the search. Segment values shared by many fingerprints (hot keys) are
excluded from the join; those fingerprints are linked exactly, in linear work, through their Hamming midpoints.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise, starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.columns import Arrays, map_texts, pack_rows
from skyledger.llm.support.components import connected_components
from skyledger.llm.support.texts import Texts
from skyledger.runtime.checkpoints import materialize, materialize_with_stats

_BITS = 64
_MAX_DISTANCE = 4
_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words and the maximum Hamming distance between linked fingerprints.

    A segment value shared by more than `crowd_size` fingerprints is a hot key. This threshold does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    crowd_size: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= _MAX_DISTANCE:
            raise ValueError(
                f"a shingle has one word or more, and the distance is from 0 to {_MAX_DISTANCE} bits"
            )


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a bigint `fingerprint` column. A bit is set if it is set in more than half of the text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted.
    A text shorter than the shingle size forms a single shingle. Null texts and texts without words get fingerprint 0.
    """
    return map_texts(
        docs,
        text_col,
        "fingerprint bigint",
        partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    method: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum id in the connected component) for each row.

    Texts are never truncated, and null and empty texts are linked like any others. Duplicate rows are preserved.
    `component_id` is null only if every id in the group is null. Empty input produces empty output.
    """
    fingerprints = _materialize_fingerprints(docs, id_col, text_col, method)
    groups = fingerprints.join(
        _group_representatives(fingerprints, method), "fingerprint"
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    method: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Keep the row with the minimum id in each group from `near_duplicate_groups`, with its columns unchanged.

    If several rows in a group share that id, an arbitrary one is kept.
    """
    fingerprints = _materialize_fingerprints(docs, id_col, text_col, method)
    leaders = _group_representatives(fingerprints, method)
    distinct_leaders = leaders.filter(
        F.col("fingerprint") == F.col("leader.fingerprint")
    ).select("leader")
    is_leader = F.struct("doc_id", "fingerprint") == F.col("leader")
    by_id = fingerprints.join(leaders, "fingerprint").groupBy(
        F.struct("doc_id").alias("key")
    )
    id_stats = by_id.agg(F.count("*").alias("rows"), F.bool_or(is_leader).alias("wins"))
    # Most ids identify a single row that is kept. Join only against the other ids, so the texts rarely need a shuffle.
    flagged_ids = materialize_with_stats(
        id_stats.filter((F.col("rows") > 1) | ~F.col("wins")), shared=F.count_if("wins")
    )
    keyed = (
        pack_rows(docs)
        .withColumn("doc_id", F.col(f"row.{id_col}"))
        .withColumn("key", F.struct("doc_id"))
    )
    deduplicated = keyed.join(flagged_ids.join_side(), "key", "anti").select("row")
    if flagged_ids.metrics["shared"]:
        shared_id_rows = keyed.join(
            flagged_ids.join_side().filter("wins"), "key", "semi"
        )
        leader_rows = with_fingerprint(
            shared_id_rows, f"row.{text_col}", method.shingle_words
        ).join(distinct_leaders, is_leader, "semi")
        deduplicated = deduplicated.union(
            leader_rows.dropDuplicates(["fingerprint"]).select("row")
        )
    return deduplicated.select("row.*")


def fingerprint_links(
    fingerprints: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) between fingerprints within the maximum Hamming distance.

    The input must be distinct. Every pair within the distance is connected, though not necessarily by a direct edge.
    """
    segments = _segments(method.max_distance)
    variants = [
        (segment, wildcard)
        for segment, wildcards in segments.items()
        for wildcard in wildcards
    ]
    segment_key = ["segment", "value"]
    signature_key = ["variant", "value"]

    # Detect hot keys from segment values alone, so the far more numerous signatures are generated only for the join.
    segmented = _segment_values(fingerprints, segments)
    hot_keys = materialize_with_stats(
        segmented.groupBy(segment_key)
        .count()
        .filter(F.col("count") > method.crowd_size)
        .select(segment_key)
    )
    non_skewed = (
        segmented.join(hot_keys.join_side(), segment_key, "anti")
        if hot_keys.count
        else segmented
    )
    # A signature covers at most two segment values, so at most 2 * crowd_size fingerprints share one here.
    signatures = _signatures(non_skewed, segments)

    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    # Equal segments match on every variant. To avoid duplicates, later variants require the wildcard bit to differ.
    required_diff = _lookup_by_variant(
        wildcard * (wildcard != segments[segment][0]) for segment, wildcard in variants
    )
    is_first_match = diff_bits.bitwiseAND(required_diff) == required_diff
    is_valid_pair = (F.col("fingerprint") < F.col("other")) & (
        F.bit_count(diff_bits) <= method.max_distance
    )
    candidates = (
        signatures.alias("one")
        .hint("merge")
        .join(signatures.alias("two"), signature_key)
    )
    pairs = candidates.select(
        "variant", "one.fingerprint", F.col("two.fingerprint").alias("other")
    )
    links = pairs.filter(is_valid_pair & is_first_match).drop("variant")
    if not hot_keys.count:
        return links
    # Any pair the join missed has a hot key on one side; the other side is equal or differs by one wildcard bit.
    flipped = hot_keys.rows.withColumn(
        "flip", F.explode(_lookup_by_segment({0, *bits} for bits in segments.values()))
    )
    neighbor_keys = materialize_with_stats(
        flipped.select(
            "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
        )
    )
    skewed = materialize(
        segmented.join(neighbor_keys.join_side(), segment_key, "semi")
        .select("fingerprint")
        .distinct()
    )
    return links.union(_midpoint_links(skewed, method.max_distance))


def _compute_fingerprints(texts: Texts, shingle_words: int) -> Arrays:
    hashes, text_idx = texts.translate(_LOWER_CASE).shingle_hashes(shingle_words)
    # A histogram of byte values takes an eighth of the work of counting each bit separately.
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _materialize_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, method: SimHashConfig
) -> DataFrame:
    projected = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    return materialize(
        with_fingerprint(projected, "text", method.shingle_words).drop("text")
    )


def _group_representatives(fingerprints: DataFrame, method: SimHashConfig) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the id and fingerprint of its group's representative document."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = connected_components(
        fingerprint_links(distinct.select("fingerprint"), method)
    )
    with_roots = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    members = with_roots.select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
    leaders = materialize(
        members.groupBy("root").agg(
            F.min_by(F.struct("doc_id", "fingerprint"), sort_key).alias("leader")
        )
    )
    return materialize(members.join(leaders, "root").select("fingerprint", "leader"))


def _segments(max_distance: int) -> dict[int, list[int]]:
    """Map each segment's bitmask to the wildcard bits of its variants, or to [0] if it needs no wildcard."""
    num_segments, segments = max_distance // 2 + 1, {}
    for low, high in pairwise(
        _BITS * i // num_segments for i in range(num_segments + 1)
    ):
        needs_wildcard = high < _BITS or max_distance % 2 == 1
        segments[(1 << high) - (1 << low)] = (
            [1 << bit for bit in range(low, high)] if needs_wildcard else [0]
        )
    return segments


def _segment_values(fingerprints: DataFrame, masks: Iterable[int]) -> DataFrame:
    """Explode fingerprints to one row per mask, with the mask index as `segment` and the masked bits as `value`."""
    exploded = fingerprints.select(
        "fingerprint", F.posexplode(_bigint_array(masks)).alias("segment", "mask")
    )
    return exploded.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).drop("mask")


def _signatures(segmented: DataFrame, segments: dict[int, list[int]]) -> DataFrame:
    """Explode segment values to one row per wildcard, clearing that bit. `variant` ids are unique across segments."""
    variant_ids = starmap(
        range, pairwise(accumulate(map(len, segments.values()), initial=0))
    )
    mask = _lookup_by_variant(
        segment ^ wildcard
        for segment, wildcards in segments.items()
        for wildcard in wildcards
    )
    exploded = segmented.select(
        "fingerprint", F.explode(_lookup_by_segment(variant_ids)).alias("variant")
    )
    return exploded.withColumn("value", F.col("fingerprint").bitwiseAND(mask))


def _lookup_by_segment(values_by_segment: Iterable[Iterable[int]]) -> Column:
    return F.array(*map(_bigint_array, values_by_segment))[F.col("segment")]


def _lookup_by_variant(masks: Iterable[int]) -> Column:
    return _bigint_array(masks)[F.col("variant")]


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints within `max_distance` by joining on their Hamming midpoints.

    Two values are within the distance if and only if some point is within half that distance of both. For an odd
    distance, one radius is rounded up. All values near a point are linked to the minimum value in the smaller radius.
    """

    def explode_neighbors(radius: int) -> DataFrame:
        point = F.col("fingerprint").bitwiseXOR(F.col("flips"))
        return fingerprints.withColumn(
            "flips", F.explode(_bit_flip_masks(radius))
        ).select("fingerprint", point.alias("point"))

    representatives = (
        explode_neighbors(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    links = explode_neighbors(max_distance - max_distance // 2).join(
        representatives, "point"
    )
    return links.filter(F.col("fingerprint") != F.col("other")).select(
        "fingerprint", "other"
    )


def _bit_flip_masks(radius: int) -> Column:
    """Return an array of all masks with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(_BITS), size)
    )
    return _bigint_array(sum(1 << bit for bit in bits) for bits in bit_combinations)


def _bigint_array(masks: Iterable[int]) -> Column:
    """Build an array literal of unsigned 64-bit masks reinterpreted as signed bigints."""
    return F.expr(
        f"array({', '.join(f'{int.from_bytes(mask.to_bytes(8), signed=True)}L' for mask in masks)})"
    )
