"""Test the predefined queries and the pipeline on the sample tables and on edge-case inputs."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import queries
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.llm import plain
from tests.llm.plain import collect_by_id

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
KEY_COLUMNS = {
    queries.url_verdicts: "page_id",
    queries.quality_verdicts: "doc_id",
    queries.simhash_groups: "doc_id",
    queries.document_shards: "doc_id",
    queries.token_digests: "doc_id",
    queries.embedding_groups: "vec_id",
    queries.language_predictions: "doc_id",
    queries.page_texts: "page_id",
    queries.toxicity_scores: "doc_id",
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return side_by_side(
        spark,
        lambda query: collect_by_id(query(spark, data_dir), KEY_COLUMNS[query]),
        KEY_COLUMNS,
    )


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return collect_by_id(queries.read_table(spark, data_dir, "documents"))


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return collect_by_id(queries.read_table(spark, data_dir, "labels"))


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return collect_by_id(queries.read_table(spark, data_dir, "pages"), "page_id")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_url_verdicts(results, pages):
    actual = results[queries.url_verdicts]
    for page_id, page in pages.items():
        host, _, path = re.split("[?#]", page.url.split("://", 1)[1])[0].partition("/")
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [
            rule for rule in host_rules if f"/{path}".startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        model_verdict = "block" if actual[page_id].block_score >= 0.5 else "allow"
        assert actual[page_id][1:5] == (
            host,
            f"/{path}",
            rule and rule.name,
            rule.verdict if rule else model_verdict,
        )


def test_quality_verdicts(results, docs, labels):
    actual = results[queries.quality_verdicts]
    expected = {doc_id: plain.base_counts(doc.text) for doc_id, doc in docs.items()}
    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == expected
    assert (
        np.mean(
            [
                actual[doc_id].kept
                for doc_id, label in labels.items()
                if label.quality and not actual[doc_id].base_failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [
                actual[doc_id].kept
                for doc_id, label in labels.items()
                if not label.quality
            ]
        )
        <= 0.1
    )


def test_simhash_groups(results, docs):
    actual = results[queries.simhash_groups]
    fingerprints = {doc_id: int(row.fingerprint, 16) for doc_id, row in actual.items()}
    assert all(
        actual[doc_id].fingerprint == f"{plain.fingerprint(doc.text):016x}"
        for doc_id, doc in docs.items()
    )
    edges = [
        (left, right)
        for left, right in combinations(docs, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    ]
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == plain.components(docs, edges)


def test_document_shards(results, docs):
    actual = results[queries.document_shards]
    contents = {doc_id: doc.text.encode() for doc_id, doc in docs.items()}
    expected = {
        doc_id: (len(content) + 8, zlib.crc32(content), "bytes")
        for doc_id, content in contents.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    shards = [
        [row for row in actual.values() if row.shard == shard] for shard in range(24)
    ]
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards
    )
    loads = np.array([sum(row.size for row in rows) for rows in shards])
    assert np.abs(loads / loads.mean() - 1).max() < 0.05
    assert len(
        {(contents[doc_id], row.shard) for doc_id, row in actual.items()}
    ) == len(set(contents.values()))


def test_token_digests(results, docs, tokenizer):
    for doc_id, doc in docs.items():
        token_ids = tokenizer.encode_ordinary(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc.text)
        ]
        assert results[queries.token_digests][doc_id] == (
            doc_id,
            len(token_ids),
            *digests,
        )


def test_embedding_groups(spark, data_dir, results):
    ids, vectors, labels = map(
        np.array, zip(*queries.read_table(spark, data_dir, "embeddings").collect())
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = plain.components(ids, ids[np.argwhere(adjacency)])
    expected = {
        vec_id: (num_matches - 1, component_ids[vec_id])
        for vec_id, num_matches in zip(ids, adjacency.sum(axis=1))
    }
    assert {
        vec_id: row[1:3] for vec_id, row in results[queries.embedding_groups].items()
    } == expected


def test_source_mixture(spark, data_dir, docs):
    tokens_before = Counter()
    tokens_after = dict(
        queries.source_mixture(spark, data_dir)
        .groupBy("source")
        .sum("n_tokens")
        .collect()
    )
    for doc in docs.values():
        tokens_before[doc.source] += len(plain.split_words(doc.text))
    assert sum(tokens_after.values()) == pytest.approx(tokens_before.total(), rel=0.02)
    assert set(tokens_after) == set(tokens_before) and np.std(
        list(tokens_after.values())
    ) <= np.std(list(tokens_before.values()))


def test_language_predictions(results, docs):
    actual = results[queries.language_predictions]
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[doc_id].lang
                for doc_id, row in actual.items()
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_page_texts(results, pages):
    for page_id, page in pages.items():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert results[queries.page_texts][page_id][1:4] == (page.url, text, len(text))


def test_toxicity_scores(results, docs, labels):
    actual = results[queries.toxicity_scores]
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in docs
    }
    assert all(row.predicted == (row.score >= 0.5) for row in actual.values())
    confusion_matrix = Counter(
        (label.toxic, actual[doc_id].predicted)
        for doc_id, label in labels.items()
        if actual[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1]
    )


def test_toxicity_scores_are_unchanged_when_labels_exceed_broadcast_limit(
    spark, data_dir, configure, results
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert (
        collect_by_id(queries.toxicity_scores(spark, data_dir))
        == results[queries.toxicity_scores]
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, results
):
    def is_in_fold(num_folds: int, fold: int):
        return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold

    column_overrides = {
        "documents": {"lang": F.when(is_in_fold(3, 1), "xx").otherwise(F.col("lang"))},
        "labels": {
            "toxic": F.when(is_in_fold(5, 0), 1 - F.col("toxic")).otherwise(
                F.col("toxic")
            )
        },
    }
    for table, columns in column_overrides.items():
        queries.read_table(spark, data_dir, table).withColumns(columns).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    for query in (queries.language_predictions, queries.toxicity_scores):
        assert collect_by_id(query(spark, str(tmp_path))) == results[query]


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(
    spark, data_dir, results, docs, tokenizer
):
    high_quality_ids = {
        doc_id for doc_id, row in results[queries.quality_verdicts].items() if row.kept
    }
    non_toxic_ids = {
        doc_id
        for doc_id in high_quality_ids
        if not results[queries.toxicity_scores][doc_id].predicted
    }
    fingerprints = {
        doc_id: int(results[queries.simhash_groups][doc_id].fingerprint, 16)
        for doc_id in non_toxic_ids
    }
    edges = [
        (left, right)
        for left, right in combinations(non_toxic_ids, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    ]
    deduplicated_ids = set(plain.components(non_toxic_ids, edges).values())
    assert (
        len(docs) > len(high_quality_ids) > len(non_toxic_ids) > len(deduplicated_ids)
    )
    deduplicated_df = queries.read_table(spark, data_dir, "documents").filter(
        F.col("doc_id").isin(deduplicated_ids)
    )
    mixed_df = corpus_pipeline.mix_sources(spark, deduplicated_df, data_dir)

    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in mixed_df.collect()
    )
    assert all(
        row.ids == tokenizer.encode_ordinary(docs[row.doc_id].text) for row in rows
    )


def test_all_stages_handle_edge_case_rows_column_name_conflicts_and_empty_input(
    spark, data_dir, odd_texts
):
    rows = [
        (i or None, text, [None, "en"][i % 2], None, None)
        for i, text in enumerate(odd_texts)
    ]
    conflicting_columns = dict.fromkeys(
        ("row", "key", "kept", "score", "fingerprint", "weight", "epoch", "ids"),
        F.lit("mine"),
    )
    edge_case_df = (
        spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )
    inputs = {"odd": edge_case_df, "empty": edge_case_df.limit(0)}
    stages = dict(corpus_pipeline.STAGES)
    cases = [(stage, table) for stage in stages for table in inputs]
    actual = side_by_side(
        spark,
        lambda case: stages[case[0]](spark, inputs[case[1]], data_dir).collect(),
        cases,
    )
    assert [len(actual[stage, "odd"]) for stage in stages] == [6, 26, 10, 26, 26]
    assert [actual[stage, "empty"] for stage in stages] == [[]] * 5
    input_rows = [row.asDict() for row in edge_case_df.collect()]
    assert all(
        row.asDict() in input_rows
        for stage in list(stages)[:-1]
        for row in actual[stage, "odd"]
    )
