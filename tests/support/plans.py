"""Helpers for inspecting Spark query plans and execution metrics."""

import io
from contextlib import redirect_stdout

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def scan_details(df: DataFrame, label: str) -> str:
    """Return the plan's file scan lines that start with `label`, such as 'PushedFilters' or 'ReadSchema'."""
    return "\n".join(
        line
        for line in explain_plan(df, "formatted").splitlines()
        if line.startswith(label)
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute `df` and sum `metric` over the plan nodes named `operator`. Reused exchanges are counted once."""

    def sum_subtree(node: JavaObject) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
