import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.kmeans import kmeans
from skyledger.operators.quantiles import quantile, with_positions
from skyledger.operators.regression import fit_least_squares
from tests.support.exact import linear_fit
from tests.support.rows import table


def test_histogram_quantiles_interpolate_between_values(spark):
    groups = {
        "spread": [-5, 0, 0, 0, 7, 7, 90, None],
        "two": [1, 2],
        "one": [3],
        "unknown": [None],
    }
    df = table(
        spark,
        "key string, value int",
        [(key, value) for key in groups for value in groups[key]],
    )
    probabilities = [0.0, 0.5, 0.9, 1.0]
    histogram = with_positions(
        df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    for key, *actual in (
        histogram.groupBy("key")
        .agg(*[quantile("value", p) for p in probabilities])
        .collect()
    ):
        non_null = [value for value in groups[key] if value is not None]
        assert actual == (
            pytest.approx(np.quantile(non_null, probabilities))
            if non_null
            else [None] * len(probabilities)
        )


def test_least_squares_matches_reference_including_degenerate_groups(spark):
    rng = np.random.default_rng(5)
    x, y, noise = rng.normal(size=(3, 40))
    groups = {
        "noisy": (x, y, 3 + 2 * x - y + noise),
        "far from zero": (x + 1e3, y, x + noise),
        "exact": (x, y, 1 + x + y),
        "constant predictor": (x, np.full(40, 0.1), noise),
        "collinear": (x, 0.3 * x + 7, noise),
        "too few": (x[:9], y[:9], noise[:9]),
    }
    data = {key: np.column_stack(columns).tolist() for key, columns in groups.items()}
    df = table(
        spark,
        "key string, x double, y double, z double",
        [(key, *row) for key in data for row in data[key]],
    )
    fits = fit_least_squares(df, ["key"], "z", ["x", "y"], min_rows=10).collect()
    assert len(fits) == len(groups)
    for key, count, *fit in fits:
        assert count == len(data[key])
        assert fit == pytest.approx(linear_fit(data[key], min_rows=10), abs=1e-6)


def test_kmeans_centroids_are_means_of_assigned_points(spark):
    points = np.random.default_rng(6).normal(size=(3_000, 2)) * [1000, 0.01]
    clusters = kmeans(
        table(spark, "x double, y double", points.tolist()),
        ["x", "y"],
        5,
        {"top": F.max("x")},
    )
    centroids = np.array([cluster.centre for cluster in clusters])
    stddevs = points.std(axis=0)
    assignments = np.linalg.norm(
        (points[:, None] - centroids) / stddevs, axis=2
    ).argmin(axis=1)
    assert len(clusters) == 5 and centroids.tolist() == sorted(centroids.tolist())
    for cluster_id, cluster in enumerate(clusters):
        members = points[assignments == cluster_id]
        assert (cluster.rows, cluster.metrics["top"]) == (
            len(members),
            members[:, 0].max(),
        )
        assert np.linalg.norm((members.mean(axis=0) - cluster.centre) / stddevs) <= 0.02


@pytest.mark.parametrize(
    "xs", [[1.0], [1.0, 2.0, 9.0], [0.0, 1e-4, 2e-4, 3e-4, 1000.0]]
)
def test_kmeans_returns_one_cluster_per_point_for_at_most_k_distinct_points(spark, xs):
    df = table(spark, "x double, constant double", [(x, 0.1) for x in xs] * 3)
    clusters = kmeans(df, ["x", "constant"], 5, {})
    assert [cluster.rows for cluster in clusters] == [3] * len(xs)
    assert {cluster.centre[1] for cluster in clusters} == {0.1}
