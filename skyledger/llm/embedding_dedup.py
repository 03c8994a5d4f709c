"""Near-duplicate embedding detection with one hierarchical navigable small-world (HNSW) index per shard.

Identical vectors are deduplicated, and each label's vectors are hash-partitioned into shards of bounded size. Each
shard's graph is built once and materialized. Every vector then queries every shard of its label. Shards are grouped
into small bands, with one task per band pair, so a vector is replicated once per band rather than once per shard.
Before each search, recall is audited on a sample against brute force, and the beam width doubles until the audit
passes. Candidate matches are verified in double precision.

Each task returns a vector's match count and a single edge to its local component root, never the matching pairs, so a
large cluster of near-duplicates does not increase the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import zero_if_null
from skyledger.llm.hnsw import BATCH_SIZE, Graph, similarities
from skyledger.llm.support.components import connected_components, union_components
from skyledger.runtime.checkpoints import materialize, materialize_with_stats
from skyledger.runtime.shipping import ship_package

_INDEX_SCHEMA = """
    family bigint, shard int, shards int, node bigint, draw bigint, copies bigint, vector array<double>,
    edges array<array<int>>
"""
_SEARCH_RESULT_SCHEMA = (
    "node bigint, root bigint, n_links bigint, beam int, audited_recall double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold for a match, plus index and search settings.

    A shard holds up to roughly `shard_size` distinct vectors; a task needs one byte per pair of them. `degree` and
    `build_beam` control graph construction. The search beam width starts at `beam` and grows until mean recall reaches
    `min_recall`, measured on up to `audit_queries` queries that have a match. A multi-shard band holds up to roughly
    `band_values` vector elements, which bounds task memory without affecting results.
    """

    threshold: float = 0.93
    shard_size: int = 8192
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    audit_queries: int = 256
    min_recall: float = 0.99
    band_values: int = 2**22

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.degree < 2
            or min(self.shard_size, self.beam, self.audit_queries) < 1
        ):
            raise ValueError(
                "the threshold is above 0 and at most 1, the degree is 2 or more, and sizes are positive"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors into connected components, returning one row per input row.

    Two vectors match if they have the same label and dimension and their cosine similarity meets the threshold;
    `label=None` compares all vectors of the same dimension. Alongside `vec_id`, `n_links` counts the other rows matched
    directly, `component_id` is the smallest id in the row's component (including its own), and `kept` is true if that
    is the row's own id. `beam` and `audited_recall` are the maximum beam width and minimum recall over its searches.

    A row has no matches if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Duplicate rows match each other and are all returned. `component_id` is null only if the component has no
    non-null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    ship_package(embeddings.sparkSession)
    vector = F.col(embedding_col).cast("array<double>")
    group_key = F.col(label) if label else F.lit(0)
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = group_key.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    # Use a 128-bit digest as the join key back to the input rows, to avoid shuffling the vectors a second time.
    digest = F.when(
        is_valid,
        F.array(*[F.xxhash64(F.lit(seed), group_key, vector) for seed in range(2)]),
    )
    rows = embeddings.select(
        id_col, digest, F.struct(group_key, F.size(vector)), vector
    )
    rows = rows.toDF("vec_id", "digest", "kind", "vector")
    by_vector = rows.filter(F.col("digest").isNotNull()).groupBy(
        "kind", "digest", "vector"
    )
    deduplicated = materialize(
        by_vector.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    # Assign node ids after materializing, so they are stable across jobs and retries.
    nodes = deduplicated.withColumn("node", F.monotonically_increasing_id())

    search_results = materialize(
        _query_every_shard(materialize(_index(nodes, config)), config)
    )
    node_stats = search_results.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("audited_recall").alias("audited_recall"),
    )
    roots = connected_components(
        search_results.select("node", "root").filter(F.col("node") != F.col("root"))
    )
    members = (
        nodes.select("node", "digest", "first_id", "copies")
        .join(node_stats, "node")
        .join(roots, "node", "left")
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "node")))
    min_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("smallest"))
    )
    component_id = F.coalesce("smallest", "vec_id")
    return rows.join(members.join(min_ids, "root"), "digest", "left").select(
        "vec_id",
        zero_if_null(F.col("n_links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        "beam",
        "audited_recall",
    )


def _index(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Build one HNSW graph per shard, returning each distinct vector with its shard and per-layer `edges`."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        layers = Graph.build(
            _normalize_vectors(shard), config.degree, config.build_beam
        ).layers
        edges = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(shard))
        ]
        return shard.append_column(
            "edges", pa.array(edges, pa.list_(pa.list_(pa.int32())))
        )

    num_shards = F.ceil(F.count("*") / config.shard_size).cast("int")
    groups = materialize_with_stats(
        nodes.groupBy("kind").agg(
            F.min("node").alias("family"), num_shards.alias("shards")
        )
    )
    shard_id = F.pmod(F.col("digest")[0], "shards").cast("int").alias("shard")
    sort_key = F.col("digest")[1].alias("draw")
    joined = nodes.join(groups.join_side(), "kind")
    sharded = joined.select(
        "family", shard_id, "shards", "node", sort_key, "copies", "vector"
    )
    return sharded.groupBy("family", "shard").applyInArrow(
        build_shard_index, _INDEX_SCHEMA
    )


def _query_every_shard(index: DataFrame, config: SearchConfig) -> DataFrame:
    def search_band_pair(rows: pa.Table) -> pa.Table:
        shard_ids = sorted(pc.unique(rows["shard"]).to_pylist())
        shards = [
            _Shard(rows.filter(pc.field("shard") == shard_id)) for shard_id in shard_ids
        ]
        bands = {rows["low"][0].as_py(), rows["high"][0].as_py()}
        pairs = combinations_with_replacement(shards, 2)
        return _merge_search_results(
            [
                _link_shards(left, right, config)
                for left, right in pairs
                if {left.band, right.band} == bands
            ]
        )

    return (
        _replicate_to_band_pairs(index, config)
        .groupBy("family", "low", "high")
        .applyInArrow(search_band_pair, _SEARCH_RESULT_SCHEMA)
    )


def _replicate_to_band_pairs(index: DataFrame, config: SearchConfig) -> DataFrame:
    """Replicate each indexed vector once per band of its label, keyed by that band and its own as (`low`, `high`).

    Wider bands reduce replication. Width is capped at the square root of the label's shard count to keep enough
    parallelism.
    """
    max_band_width = F.floor(config.band_values / config.shard_size / F.size("vector"))
    band_width = F.greatest(
        F.least(max_band_width, F.floor(F.sqrt("shards"))), F.lit(1)
    )
    num_bands = F.ceil(F.col("shards") / band_width).cast("int")
    own_band = F.col("shard") % num_bands
    all_bands = F.sequence(F.lit(0), num_bands - 1)
    replicated = index.select(
        "*", own_band.alias("band"), F.explode(all_bands).alias("other")
    )
    return replicated.withColumns(
        {"low": F.least("band", "other"), "high": F.greatest("band", "other")}
    )


def _merge_search_results(results: list[pa.Table]) -> pa.Table:
    """Merge search results into one row per vector. `results` is empty if either band has no vectors."""
    if not results:
        return pa.table({})
    combined = pa.concat_tables(results)
    node_stats = combined.group_by("node").aggregate(
        [("n_links", "sum"), ("beam", "max"), ("audited_recall", "min")]
    )
    node_stats = node_stats.sort_by("node").rename_columns(
        ["node", "n_links", "beam", "audited_recall"]
    )
    nodes = node_stats["node"].to_numpy()
    endpoints = (
        np.searchsorted(nodes, combined[name].to_numpy()) for name in ("node", "root")
    )
    return node_stats.add_column(
        1, "root", pa.array(nodes[union_components(np.arange(len(nodes)), *endpoints)])
    )


class _Shard:
    """A searchable shard loaded from its materialized index rows."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("draw")
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.band = rows["band"][0].as_py()
        self.vectors = _normalize_vectors(rows)
        edges = rows["edges"].combine_chunks()
        levels = pc.list_value_length(edges).to_numpy()
        layer_edges = (
            pc.list_element(edges[: np.sum(levels > level)], level)
            for level in range(levels[0])
        )
        self.graph = Graph(
            self.vectors,
            [
                lists.flatten().to_numpy().reshape(len(lists), -1)
                for lists in layer_edges
            ],
        )

    def links(
        self,
        query_shard: "_Shard",
        query_indices: np.ndarray,
        threshold: float,
        beam: int,
        is_self_join: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified matches for vectors of `query_shard`, as positions in `query_indices` and in this shard.

        In a self-join each search starts at the query's own node, so that trivial self-match is excluded.
        """
        # Search with a looser threshold so the traversal can pass through vectors just below the real one.
        relaxed_threshold = min(2 * threshold - 1, threshold - 0.01)
        for start in range(0, len(query_indices), BATCH_SIZE):
            batch = query_indices[start : start + BATCH_SIZE]
            queries = query_shard.vectors[batch]
            for query_idx, node_idx in self.graph.within(
                queries, relaxed_threshold, beam, batch if is_self_join else None
            ):
                is_match = (
                    similarities(queries, self.vectors, query_idx, node_idx)
                    >= threshold
                )
                if is_self_join:
                    is_match &= batch[query_idx] != node_idx
                yield start + query_idx[is_match], node_idx[is_match]

    def audited_beam(
        self, query_shard: "_Shard", config: SearchConfig
    ) -> tuple[int, float]:
        """Return the first beam width that meets `min_recall`, and its recall. A shard-sized beam is exhaustive.

        Recall is averaged over queries, so a large cluster can't mask missed pairs. Queries from another shard start at
        the entry point, so in that case this shard's own vectors are audited from there too: each has at least one
        true match, itself.
        """
        is_self_join = query_shard is self
        audits = [
            (source, *self._linked_sample(source, config, is_self_join))
            for source in {query_shard, self}
        ]

        def measure_recall(
            source: _Shard, sample: np.ndarray, expected: np.ndarray, beam: int
        ) -> float:
            matches = self.links(source, sample, config.threshold, beam, is_self_join)
            actual = sum(
                (
                    np.bincount(query_idx, minlength=len(sample))
                    for query_idx, _ in matches
                ),
                np.zeros(len(sample)),
            )
            return np.mean(np.minimum(actual / expected, 1)) if len(sample) else 1.0

        beam = config.beam
        while (
            recall := min(measure_recall(*audit, beam) for audit in audits)
        ) < config.min_recall:
            if beam >= len(self.nodes):
                break
            beam *= 2
        return beam, recall

    def _linked_sample(
        self, query_shard: "_Shard", config: SearchConfig, is_self_join: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample queries that have matches here, with exact match counts, brute-forcing only as many batches as needed."""
        match_counts = np.zeros(len(query_shard.nodes), np.int64)
        for stop in range(len(match_counts), 0, -BATCH_SIZE):
            batch = np.arange(max(stop - BATCH_SIZE, 0), stop)
            is_match = query_shard.vectors[batch] @ self.vectors.T >= config.threshold
            if is_self_join:
                is_match[np.arange(len(batch)), batch] = False
            match_counts[batch] = is_match.sum(axis=1)
            if np.count_nonzero(match_counts) >= config.audit_queries:
                break
        sample = np.flatnonzero(match_counts)[-config.audit_queries :]
        return sample, match_counts[sample]


def _link_shards(left: _Shard, right: _Shard, config: SearchConfig) -> pa.Table:
    """Find matches between two shards, or within one. A match found in either direction is counted once."""
    is_self_join = left is right
    adjacency = np.zeros((len(left.nodes), len(right.nodes)), bool)
    audits = []
    for query_shard, target_shard, matrix in [
        (left, right, adjacency),
        (right, left, adjacency.T),
    ][: 1 if is_self_join else 2]:
        beam, recall = target_shard.audited_beam(query_shard, config)
        audits.append((beam, recall))
        for query_idx, node_idx in target_shard.links(
            query_shard,
            np.arange(len(query_shard.nodes)),
            config.threshold,
            beam,
            is_self_join,
        ):
            if is_self_join:
                matrix[node_idx, query_idx] = True
            matrix[query_idx, node_idx] = True

    nodes = left.nodes if is_self_join else np.concatenate([left.nodes, right.nodes])
    right_offset = len(nodes) - len(right.nodes)
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(adjacency), BATCH_SIZE):
        row, column = np.divmod(
            np.flatnonzero(adjacency[start : start + BATCH_SIZE]), len(right.nodes)
        )
        np.add.at(match_counts, start + row, right.copies[column])
        if not is_self_join:
            np.add.at(match_counts, right_offset + column, left.copies[start + row])
        roots = union_components(roots, start + row, right_offset + column)
    beams, recalls = zip(*audits)
    audit = {
        "beam": np.full(len(nodes), max(beams), np.int32),
        "audited_recall": np.full(len(nodes), min(recalls)),
    }
    return pa.table(
        {"node": nodes, "root": nodes[roots], "n_links": match_counts, **audit}
    )


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when the elements are squared.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
