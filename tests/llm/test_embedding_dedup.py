from collections import Counter

import numpy as np
import pytest

from skyledger.llm.embedding_dedup import (
    SearchConfig,
    _replicate_to_band_pairs,
    find_near_duplicate_vectors,
)
from skyledger.llm.hnsw import Graph
from tests.llm import plain

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate singletons, pairs above and below the threshold, a dense cluster (a third of all rows), a chain and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(700, 32)))
    near_duplicates = base_vectors[:200] + rng.normal(size=(200, 32)) * 0.065
    cluster = base_vectors[300] + rng.normal(size=(500, 32)) * 0.02
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return np.concatenate(
        [
            base_vectors,
            near_duplicates,
            cluster,
            chain,
            near_duplicates[:30],
            near_duplicates[:30],
            3 * cluster[:30],
        ]
    )


def find_actual_and_expected_duplicates(
    spark, vectors: np.ndarray, config: SearchConfig
) -> tuple[list, np.ndarray]:
    df = spark.createDataFrame(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    return (
        sorted(find_near_duplicate_vectors(df, config).collect()),
        l2_normalize(vectors) @ l2_normalize(vectors).T >= config.threshold,
    )


@pytest.mark.parametrize("shard_size", [8192, 400])
def test_links_and_components_match_brute_force(spark, vectors, shard_size):
    actual, adjacency = find_actual_and_expected_duplicates(
        spark, vectors, SearchConfig(shard_size=shard_size)
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert {row.vec_id: row.component_id for row in actual} == plain.components(
        range(len(vectors)), np.argwhere(adjacency)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_empty_shard_adds_no_links(spark, vectors):
    actual, adjacency = find_actual_and_expected_duplicates(
        spark, vectors[900:912], SearchConfig(shard_size=1, band_values=0)
    )
    assert (
        [row.n_links for row in actual]
        == (adjacency.sum(axis=1) - 1).tolist()
        == [11] * 12
    )


def test_vectors_are_replicated_once_per_band_and_bands_shrink_with_dimension(spark):
    shards_df = spark.range(100).selectExpr(
        "int(id) AS shard", "100 AS shards", "explode(array(64, 1024)) AS length"
    )
    replicated_df = _replicate_to_band_pairs(
        shards_df.selectExpr("*", "array_repeat(1D, length) AS vector"), SearchConfig()
    )
    assert dict(replicated_df.groupBy("length").count().collect()) == {
        64: 100 * 13,
        1024: 100 * 100,
    }


def test_beam_widens_until_low_quality_graph_passes_recall_audit(spark, vectors):
    actual, adjacency = find_actual_and_expected_duplicates(
        spark,
        vectors[:900],
        SearchConfig(shard_size=450, degree=3, build_beam=4, beam=1),
    )
    link_counts = np.array([row.n_links for row in actual])
    expected = adjacency.sum(axis=1) - 1
    assert all(row.beam > 1 and row.audited_recall >= 0.99 for row in actual)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.97 * expected.sum()


def test_single_shard_recall_audit_detects_missed_links_when_duplicates_are_rare(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(3000, 32)))
    points = np.concatenate(
        [base_vectors, base_vectors[:15] + rng.normal(size=(15, 32)) * 0.04]
    )
    actual, adjacency = find_actual_and_expected_duplicates(
        spark, points, SearchConfig(degree=3, build_beam=4, beam=1)
    )
    assert sum(row.n_links for row in actual) == adjacency.sum() - len(points) == 30
    assert all(row.beam > 1 and row.audited_recall == 1 for row in actual)


def test_search_finds_near_duplicates_without_visiting_most_nodes(monkeypatch):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(4000, 64)))
    graph = Graph.build(points, degree=16, beam=48)
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15]
    visit_counts, score_fn = [], graph._scores
    monkeypatch.setattr(
        graph,
        "_scores",
        lambda *args: visit_counts.append(args[2].sum()) or score_fn(*args),
    )
    queries = l2_normalize(points[-200:] + rng.normal(size=(200, 64)) * 0.03)
    actual = {
        pair for chunk in graph.within(queries, 0.93, beam=32) for pair in zip(*chunk)
    }
    assert (
        actual <= {(query, 3800 + query) for query in range(200)} and len(actual) >= 190
    )
    assert sum(visit_counts) < 200 * 4000 / 3


def test_narrow_beam_finds_entire_cluster_without_duplicate_pairs(vectors):
    points = l2_normalize(vectors)
    queries = points[900:937]
    chunks = Graph.build(points, degree=16, beam=48).within(
        queries, 0.9, beam=2, starts=np.arange(900, 937)
    )
    actual = sorted([query, node] for chunk in chunks for query, node in zip(*chunk))
    assert (
        actual == np.argwhere(queries @ points.T >= 0.9).tolist()
        and len(actual) > 37 * 500
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (1, [1.0, 0.0], None),
            (2, [1.0, 0.0], None),
            (3, [1.0, 0.0], 2),
            (4, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (5, [1e300, 0.0], 1),
            (6, [1e-320, 0.0], 1),
            (6, [1e-320, 0.0], 1),
            (None, [1.0, 0.1], 1),
        ],
        *[(7, [0.0, 1.0], 1), (8, [-0.0, 1.0], 1), (9, [-1.0, 0.0], 1)],
    ]
    df = spark.createDataFrame(
        [(*row, "a", "b") for row in rows], f"{VECTOR_SCHEMA}, node string, kept string"
    )
    actual = Counter(
        tuple(row)[:4] for row in find_near_duplicate_vectors(df).collect()
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 4, 9, *range(100, 112))
    ]
    expected_duplicates = [
        (vec_id, 3, 5, vec_id == 5) for vec_id in (5, 6, 6, None)
    ] + [(7, 1, 7, True), (8, 1, 7, False)]
    assert actual == Counter(expected_singletons + expected_duplicates)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], VECTOR_SCHEMA), label=None
        ).count()
        == 0
    )
