"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter, so long chains cost no more
than compact components. At convergence, a component's smallest node has an edge to every other member, and a single
task sorts those edges. This therefore suits graphs with bounded component sizes, such as the cells of a grid.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.runtime.checkpoints import materialize_with_stats

_STEPS_PER_JOB = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (its smallest connected node) for each endpoint of the `node`-`neighbour` edges."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    smallest = F.col("smallest")
    adjacency = _adjacency(edges.filter(node != neighbour))
    while True:
        for _ in range(_STEPS_PER_JOB):
            adjacency = _adjacency(_small_star(_large_star(adjacency)))
        # The graph has converged to stars once every node with a smaller neighbour has no other neighbours.
        checkpoint = materialize_with_stats(
            adjacency, unsettled=F.count_if((smallest < node) & (neighbour != smallest))
        )
        adjacency = checkpoint.rows
        if not checkpoint.metrics["unsettled"]:
            return adjacency.filter(neighbour == smallest).select(
                "node", F.least(node, smallest).alias("component")
            )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.withColumn(
        "smallest", F.min("neighbour").over(Window.partitionBy("node"))
    )


def _adjacency(edges: DataFrame) -> DataFrame:
    """Symmetrize and deduplicate the edges, and add each node's smallest neighbour."""
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reversed_edge))
    )
    return _with_smallest_neighbour(symmetric_edges.repartition("node").distinct())


def _large_star(adjacency: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its neighbourhood's minimum. All output edges point to a smaller node."""
    ascending_edges = adjacency.filter(F.col("neighbour") > F.col("node"))
    return ascending_edges.select("neighbour", F.least("node", "smallest")).toDF(
        "node", "neighbour"
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    source = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_smallest_neighbour(descending_edges)
        .select(source, "smallest")
        .toDF("node", "neighbour")
    )
