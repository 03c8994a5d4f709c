import random
from itertools import combinations

import pytest

from skyledger.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm import plain
from tests.support.plans import sum_plan_metric

DOCUMENT_SCHEMA = "doc_id bigint, text string, fingerprint string"


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_groups_for_edge_case_texts(spark, odd_texts):
    docs = spark.createDataFrame(
        [(*item, "old") for item in enumerate(odd_texts)], DOCUMENT_SCHEMA
    )
    rows_by_id = plain.collect_by_id(near_duplicate_groups(docs))
    assert [
        rows_by_id[doc_id].fingerprint % 2**64 for doc_id in sorted(rows_by_id)
    ] == list(map(plain.fingerprint, odd_texts))
    duplicates = {
        doc_id: row.component_id
        for doc_id, row in rows_by_id.items()
        if row.component_id != doc_id
    }
    assert duplicates == {1: 0, 2: 0, 10: 9}


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"),
    [(0, 4), (1, 4), (2, 4), (2, 1000), (3, 4), (4, 4), (4, 1000)],
)
def test_link_components_match_brute_force(spark, max_distance, crowd_size):
    rng, values = random.Random(max_distance), set()
    for cluster_size, bit_positions in [
        (120, rng.sample(range(64), 14)),
        (40, range(32, 64)),
        *[(3, range(64))] * 80,
    ]:
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(bit_positions, rng.randint(0, 6 if cluster_size > 3 else 3))
            for _ in range(cluster_size)
        )
        values |= {signed(centre ^ sum(1 << bit for bit in bits)) for bits in flips}
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    links = fingerprint_links(
        df, SimHashConfig(max_distance=max_distance, crowd_size=crowd_size)
    ).collect()
    assert all(hamming_distance(*link) <= max_distance for link in links)
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert plain.components(values, links) == plain.components(values, expected)


def test_links_cover_every_two_bit_difference(spark):
    rng = random.Random(0)
    centres = {bits: rng.getrandbits(64) for bits in combinations(range(64), 2)}
    pairs = {
        frozenset(map(signed, (centre, centre ^ 1 << low ^ 1 << high)))
        for (low, high), centre in centres.items()
    }
    df = spark.createDataFrame(
        [(value,) for pair in pairs for value in pair], "fingerprint bigint"
    )
    assert set(map(frozenset, fingerprint_links(df).collect())) == pairs


def test_hot_bucket_does_not_inflate_signature_count_of_other_fingerprints(spark):
    rng = random.Random(1)
    uniform = [signed(rng.getrandbits(64)) for _ in range(3_000)]
    hot_bucket = [7 << 32 | low for low in range(40)]

    def count_generated_rows(values: list[int]) -> int:
        df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
        return sum_plan_metric(fingerprint_links(df), "Generate", "numOutputRows")

    assert count_generated_rows(uniform + hot_bucket) < 1.1 * count_generated_rows(
        uniform
    )


def test_links_fingerprints_one_bit_from_hot_bucket_key(spark):
    rng = random.Random(2)
    hot_bucket = [rng.getrandbits(31) << 32 | 5 for _ in range(40)]
    pairs = {
        frozenset((member, member ^ 1 << bit ^ 1 << 40))
        for bit, member in enumerate(hot_bucket[:32])
    }
    df = spark.createDataFrame(
        [(value,) for value in set(hot_bucket).union(*pairs)], "fingerprint bigint"
    )
    assert set(map(frozenset, fingerprint_links(df).collect())) == pairs


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    long_text = plain.generate_text(1, 3000)
    second = plain.generate_text(2)
    third = plain.generate_text(3)
    fourth = plain.generate_text(4)
    assert (
        hamming_distance(
            plain.fingerprint(long_text), plain.fingerprint(f"{long_text} more")
        )
        <= 2
    )
    expected = [
        (1, f"{long_text} more"),
        (4, second),
        (None, third),
        (4, fourth),
        (6, None),
    ]
    duplicates = [
        (2, long_text),
        (3, long_text.upper()),
        (None, long_text),
        (4, second),
        (None, third),
        (7, ""),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in duplicates + expected], DOCUMENT_SCHEMA
    )
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=repr) == sorted(
        [(*row, "mine") for row in expected], key=repr
    )
    assert near_duplicate_groups(docs).count() == len(duplicates + expected)


def test_empty_input_returns_no_groups(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert near_duplicate_groups(empty_df).count() == 0
