"""Connected components for skewed graphs, where one component may contain a large fraction of all nodes.

Alternates the small-star and large-star steps of Kiveris et al. (2014); the number of iterations grows logarithmically
with component size. The small-star step is extended to a union-find over all edges in a partition, and the large-star
step is a join that Spark can split, so no single task has to process all edges of a high-degree node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.columns import Arrays, map_batches
from skyledger.runtime.checkpoints import materialize_with_stats, materialize_to_parquet
from skyledger.runtime.sizing import task_count

_STAR_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the minimum node in its component, given edges as two bigint columns."""
    edges = materialize_with_stats(
        map_batches(links, _STAR_EDGE_SCHEMA, lambda batches: map(_star_edges, batches))
    )
    while True:
        # The edges were just contracted locally, so each node has few edges to smaller nodes.
        num_partitions = task_count(links.sparkSession, edges.count)
        by_node = edges.rows.select("node", "root").repartition(num_partitions, "node")
        star_edges = materialize_to_parquet(
            map_batches(by_node, _STAR_EDGE_SCHEMA, _partition_star_edges), "stars"
        )
        roots = star_edges.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("rival")
        )
        min_roots = materialize_with_stats(
            roots, forks=F.count_if(F.col("root") != F.col("rival"))
        )
        root_parents = min_roots.rows.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        compressed = star_edges.join(root_parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"), "above"
        )
        edges = materialize_with_stats(compressed, lifted=F.count("above"))
        if not min_roots.metrics["forks"] and not edges.metrics["lifted"]:
            return min_roots.rows.select("node", "root")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in `roots` along edges (`left`, `right`) and return each node's minimum connected index."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _star_edges(links: pa.RecordBatch | pa.Table) -> Arrays:
    """Rewrite the edges so that each node points directly to the minimum node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    roots = nodes[union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _partition_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    if buffered := list(batches):
        yield _star_edges(pa.Table.from_batches(buffered))
