"""Weighted PageRank with a guaranteed relative error bound.

PageRank is proportional to the solution of y = 1 + damping * P'y, where P holds the transition probabilities and
dangling nodes contribute nothing. This form needs no global sum per step, so several steps run as one Spark job.
If no node's residual exceeds e, every y has a relative error of at most e.

Hub-and-spoke networks converge slowly. After each job the iterates are therefore combined so that their residuals
cancel (reduced rank extrapolation; Sidi 2008), which saves about two thirds of the steps.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.runtime.checkpoints import materialize, materialize_with_stats

_STEPS_PER_JOB = 10


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` and its `score`. `edges` has one row per `source` and `target`, with a positive `weight`.

    Scores sum to 1, and each is within a relative error of `tolerance` of its stationary value.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_transition_edges(edges))
    ranks = transitions.filter("is_memory").select(
        F.col("source").alias("node"), F.lit(1 / (1 - damping)).alias("y")
    )
    while True:
        history = ranks.select("node", F.array("y").alias("history"))
        for _ in range(_STEPS_PER_JOB):
            history = _power_iteration_step(transitions, history, damping)
        checkpoint = materialize_with_stats(history)
        if not checkpoint.count:
            return ranks.withColumnRenamed("y", "score")
        y, max_residual, total = _best_estimate(checkpoint.rows)
        ranks = checkpoint.rows.select("node", y.alias("y"))
        # Both a node's value and the normalizing total may be off by the residual.
        if max_residual <= tolerance / (2 + tolerance):
            return ranks.select("node", (F.col("y") / total).alias("score"))


def _transition_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with transition probabilities, plus a zero-weight self-loop per node to carry its history."""
    probability = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    transitions = edges.select(
        "source", "target", probability.alias("share"), F.lit(False).alias("is_memory")
    )
    return transitions.union(nodes.select("node", "node", F.lit(0.0), F.lit(True)))


def _power_iteration_step(
    transitions: DataFrame, history: DataFrame, damping: float
) -> DataFrame:
    """Append the next iterate to every node's history."""
    contributions = transitions.join(
        history.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )
    incoming_rank = F.sum(F.col("share") * F.element_at("history", -1))
    previous_history = F.first(
        F.when(F.col("is_memory"), F.col("history")), ignorenulls=True
    )
    by_target = contributions.groupBy(F.col("target").alias("node"))
    return by_target.agg(
        F.concat(previous_history, F.array(1 + damping * incoming_rank)).alias(
            "history"
        )
    )


def _best_estimate(history: DataFrame) -> tuple[Column, float, float]:
    """Return the extrapolated or last iterate, whichever has lower total residual, with its max residual and sum."""
    last_iterate_weights = np.eye(_STEPS_PER_JOB)[-1]
    candidates = []
    for weights in (_extrapolation_weights(history), last_iterate_weights):
        y = _linear_combination(np.append(0.0, weights))
        residual = F.abs(y - _linear_combination(np.append(weights, 0.0)))
        candidates.append((y, F.struct(F.sum(residual), F.max(residual), F.sum(y))))
    stats = history.agg(*[stats_expr for _, stats_expr in candidates]).first()
    best = 0 if stats[0][0] < stats[1][0] else 1
    return candidates[best][0], stats[best][1], stats[best][2]


def _extrapolation_weights(history: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the sum of squares of the combined step residuals."""
    residuals = [
        f"(history[{step + 1}] - history[{step}])" for step in range(_STEPS_PER_JOB)
    ]
    by_step = history.selectExpr(
        "history", f"posexplode(array({', '.join(residuals)})) AS (step, residual)"
    )
    dot_products = by_step.groupBy("step").agg(
        *[F.expr(f"sum(residual * {other})") for other in residuals]
    )
    gram = np.array([row[1:] for row in sorted(dot_products.collect())])
    scale = np.sqrt(np.diag(gram))
    if not scale.all():
        return np.eye(_STEPS_PER_JOB)[-1]
    weights = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-13 * np.eye(_STEPS_PER_JOB), 1 / scale
        )
        / scale
    )
    return weights / weights.sum()


def _linear_combination(weights: np.ndarray) -> Column:
    terms = F.zip_with(
        "history", F.lit(weights.tolist()), lambda value, weight: value * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
