import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.support import texts
from skyledger.llm.support.columns import attach, map_texts
from skyledger.llm.support.components import connected_components
from skyledger.llm.support.offsets import with_offset
from skyledger.runtime.sizing import ROWS_PER_TASK_SETTING
from tests.llm import plain
from tests.support.plans import explain_plan


def test_tokenization_respects_text_boundaries(odd_texts):
    strings = pa.array(["skipped", *(text or "" for text in odd_texts)])[1:]
    tokenized = [
        words
        for _, batch in texts.iter_text_slices(strings, 1000)
        for words in [batch.words()]
    ]
    assert [count for words in tokenized for count in words.per_text] == [
        len(plain.split_words(text)) for text in odd_texts
    ]
    expected = [word for text in odd_texts for word in plain.split_words(text)]
    assert [
        word for words in tokenized for word in words.strings.to_pylist()
    ] == expected


def test_min_hashes_group_near_duplicates_and_are_batch_independent(odd_texts):
    def compute_min_hashes(strings: list[str]) -> list[int]:
        batch = texts.Texts(pa.array(strings))
        return batch.min_hashes(batch.words()).tolist()

    strings = [text or "" for text in odd_texts]
    assert compute_min_hashes(strings) == [
        compute_min_hashes([text])[0] for text in strings
    ]
    assert (
        Counter(
            compute_min_hashes(plain.make_near_duplicates(plain.generate_text(1), 100))
        ).most_common(1)[0][1]
        > 80
    )
    unrelated_hashes = compute_min_hashes(
        [plain.generate_text(seed) for seed in range(400)]
    )
    assert (
        len(set(unrelated_hashes)) == 400
        and min(Counter(value % 16 for value in unrelated_hashes).values()) > 10
    )


def test_combine_partial_counts_preserves_totals_on_buffer_overflow(monkeypatch):
    monkeypatch.setattr(texts, "_TALLY_ROWS", 16)
    key_batches = [random.Random(seed).choices(range(12), k=7) for seed in range(40)]
    totals = Counter()
    for batch in texts.combine_partial_counts(
        (pa.table({"key": keys, "count": [1] * 7}) for keys in key_batches), ["key"]
    ):
        totals.update(dict(zip(batch["key"].to_pylist(), batch["count"].to_pylist())))
    assert totals == Counter(key for keys in key_batches for key in keys)


def test_map_texts_overwrites_same_name_columns_and_preserves_others(spark):
    # The second text is deliberately invalid UTF-8.
    df = spark.sql(
        "SELECT string(x) text, 'old' WORDS, 1 `a.b`, 2 _result_0 FROM VALUES X'612062', X'FF' t(x)"
    )
    counts_df = map_texts(
        df, "text", "words bigint", lambda batch: {"words": batch.words().per_text}
    )
    assert counts_df.columns == ["text", "words", "a.b", "_result_0"]
    assert [tuple(row) for row in counts_df.drop("text").collect()] == [
        (2, 1, 2),
        (1, 1, 2),
    ]
    assert explain_plan(counts_df.filter("words > 1")).count("ArrowEvalPython") == 1


def test_attach_uses_null_safe_join(spark):
    df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (2, "c")], "id int, _match_0 string"
    )
    lookup_df = spark.createDataFrame([(None, 7), (1, 8)], "key int, value int")
    assert {tuple(row) for row in attach(df, "id", lookup_df, "key").collect()} == {
        (None, "a", 7),
        (1, "b", 8),
    }


def test_offsets_are_contiguous_and_ordered_by_rank_within_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 3, 0) AS part", "id % 5 AS rank", "1 + id % 7 AS size"
    )
    actual = with_offset(
        df, "size", F.col("id"), within=["part"], first_by=["rank"]
    ).collect()
    for part in (None, 1, 2):
        group_rows = sorted(
            (row for row in actual if row.part == part), key=lambda row: row.offset
        )
        assert len(group_rows) == 1000
        assert [row.offset for row in group_rows] == list(
            accumulate((row.size for row in group_rows[:-1]), initial=0)
        )
        assert [row.rank for row in group_rows] == sorted(
            row.rank for row in group_rows
        )


@pytest.mark.parametrize("rows_per_task", [150, 1_000_000])
def test_connected_components_on_long_chain_star_and_pairs(
    spark, configure, rows_per_task
):
    configure(ROWS_PER_TASK_SETTING, rows_per_task)
    nodes = random.Random(5).sample(range(-(10**6), 10**6), 1000)
    star_edges = [(nodes[300], leaf) for leaf in nodes[300:800]]
    edges = [*pairwise(nodes[:300]), *star_edges, *zip(nodes[800::2], nodes[801::2])]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    expected = {
        node: root
        for node, root in plain.components(nodes, edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected
