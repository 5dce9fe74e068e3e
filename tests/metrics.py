"""Helpers for reading Spark SQL metrics from executed query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _sum_plan_metric(node, metric: str) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _sum_plan_metric(node.executedPlan(), metric)
    if node.nodeName().endswith("QueryStage"):
        return _sum_plan_metric(node.plan(), metric)
    node_value = (
        node.metrics().apply(metric).value() if node.metrics().contains(metric) else 0
    )
    return node_value + sum(
        _sum_plan_metric(node.children().apply(index), metric)
        for index in range(node.children().size())
    )


def measure_query(df: DataFrame, metric: str) -> int:
    """Execute a query and return the sum of a SQL metric across its physical plan."""
    df.collect()
    return _sum_plan_metric(df._jdf.queryExecution().executedPlan(), metric)
