"""Dense, single-machine reference implementations for validating the numeric operators."""

from collections.abc import Iterable, Sequence

import numpy as np


def reference_pagerank(edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the linear system."""
    edges = list(edges)
    nodes = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes[source], nodes[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def linear_fit(rows: Sequence[Sequence[float]], min_rows: int) -> list[float | None]:
    """Fit ordinary least squares to (*predictors, target) rows and return [intercept, *coefficients, RMSE].

    All values are None if there are fewer than `min_rows` rows or the solution is not unique.
    """
    data = np.array(rows, dtype=float)
    design = np.column_stack([np.ones(len(data)), data[:, :-1]])
    target = data[:, -1]
    solution, _, rank, _ = np.linalg.lstsq(design, target, rcond=None)
    if len(data) < min_rows or rank < design.shape[1]:
        return [None] * (design.shape[1] + 1)
    return [*solution, np.sqrt(np.mean((design @ solution - target) ** 2))]


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (
        float(np.mean(np.sign(scores[labels][:, None] - scores[~labels][None, :])) + 1)
        / 2
    )
