"""K-means over a few standardized features of a very large dataset, in about three passes.

MLlib first clusters a weighted grid summary, which is small and cheap to iterate on. Lloyd iterations over the full
dataset then refine the centres until convergence, which usually takes just one iteration to confirm.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.runtime.checkpoints import materialize

Point = tuple[float, ...]

# Side length of a cell in the grid summary, in standard deviations.
_CELL_SIZE = 0.05
_SEED = 7
_MAX_PASSES = 200


class Cluster(NamedTuple):
    """A cluster's centre in the original feature units, its row count, and the metrics aggregated over its rows."""

    centre: Point
    rows: int
    metrics: dict[str, Any]


def kmeans(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    metrics: Mapping[str, Column],
    tolerance: float = 0.02,
) -> list[Cluster]:
    """Return `k` non-empty clusters in ascending order of centre, or fewer if there are fewer distinct points.

    Features must be non-null and are scaled by their standard deviation. Each row is assigned to its nearest centre
    (the first on a tie), and each centre is within `tolerance` of its rows' mean. `metrics` are aggregated per cluster.
    """
    scales = _inverse_deviations(df, feature_cols)
    if scales is None:
        return []
    centres = _initial_centres(df, feature_cols, scales, k)
    for _ in range(_MAX_PASSES):
        centres = sorted(set(centres))
        cluster_stats = _assign_clusters(df, feature_cols, scales, centres, metrics)
        means = [
            tuple(np.clip(row.mean, row.low, row.high).tolist())
            for row in cluster_stats
        ]
        if len(cluster_stats) < k and _extents(cluster_stats, scales).any():
            centres = _split_widest_cluster(cluster_stats, means, scales)
        elif any(
            _has_moved(centres[row.cluster], mean, scales, tolerance)
            for row, mean in zip(cluster_stats, means)
        ):
            centres = means
        else:
            return [
                Cluster(
                    centres[row.cluster],
                    row.rows,
                    {name: row[name] for name in metrics},
                )
                for row in cluster_stats
            ]
    raise RuntimeError(f"the centres were still moving after {_MAX_PASSES} passes")


def _extents(cluster_stats: Sequence[Row], scales: np.ndarray) -> np.ndarray:
    return np.array([np.subtract(row.high, row.low) * scales for row in cluster_stats])


def _split_widest_cluster(
    cluster_stats: Sequence[Row], means: Sequence[Point], scales: np.ndarray
) -> list[Point]:
    """Return the means, replacing the widest cluster's with two centres at the min and max of its widest feature."""
    extents = _extents(cluster_stats, scales)
    index, axis = np.unravel_index(extents.argmax(), extents.shape)
    mean, widest = means[index], cluster_stats[index]
    new_centres = [
        (*mean[:axis], bound[axis], *mean[axis + 1 :])
        for bound in (widest.low, widest.high)
    ]
    return [*means[:index], *new_centres, *means[index + 1 :]]


def _has_moved(
    centre: Point, mean: Point, scales: np.ndarray, tolerance: float
) -> bool:
    shift = np.subtract(mean, centre)
    return bool(np.linalg.norm(shift * scales) > tolerance or shift[scales == 0].any())


def _inverse_deviations(
    df: DataFrame, feature_cols: Sequence[str]
) -> np.ndarray | None:
    """Return each feature's inverse standard deviation (0 for a constant feature), or None if `df` is empty."""
    scale_exprs = [
        F.when(F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev_pop(name)))
        for name in feature_cols
    ]
    count, *scales = df.agg(F.count("*"), *scale_exprs).first()
    return np.array([scale or 0.0 for scale in scales]) if count else None


def _initial_centres(
    df: DataFrame, feature_cols: Sequence[str], scales: np.ndarray, k: int
) -> list[Point]:
    if not scales.any():
        # MLlib fails when all points are identical. One Lloyd iteration finds that point from any initial centre.
        return [(0.0,) * len(feature_cols)]
    standardized = [
        F.col(name) * scale for name, scale in zip(feature_cols, scales.tolist())
    ]
    cells = df.groupBy(*[F.floor(value / _CELL_SIZE) for value in standardized]).agg(
        array_to_vector(F.array(*map(F.avg, standardized))).alias("features"),
        F.count("*").alias("weight"),
    )
    model = KMeans(k=k, weightCol="weight", seed=_SEED, tol=0.005, maxIter=100).fit(
        materialize(cells.select("features", "weight"))
    )
    return [
        tuple((centre / np.where(scales, scales, 1)).tolist())
        for centre in model.clusterCenters()
    ]


def _assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    scales: np.ndarray,
    centres: Sequence[Point],
    metrics: Mapping[str, Column],
) -> list[Row]:
    """Assign each point to its nearest centre and return one row of statistics per non-empty cluster."""

    def squared_distance(centre: Point) -> Column:
        deltas = [
            (F.col(name) - value) * scale
            for name, value, scale in zip(feature_cols, centre, scales.tolist())
        ]
        return sum(delta * delta for delta in deltas)

    min_distance = F.array_min("_distances")
    df_with_distances = df.withColumn(
        "_distances", F.array(*map(squared_distance, centres))
    )
    by_cluster = df_with_distances.groupBy(
        (F.array_position("_distances", min_distance) - 1).alias("cluster")
    )
    cluster_stats = by_cluster.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, feature_cols)).alias("mean"),
        F.array(*map(F.min, feature_cols)).alias("low"),
        F.array(*map(F.max, feature_cols)).alias("high"),
        *alias_columns(metrics),
    )
    return sorted(cluster_stats.collect())
