"""Exact quantiles for arbitrarily large groups.

Spark's exact percentiles hold a whole group in one task's memory, and a ranking window sorts it
in one task. This module instead builds a coarse histogram per group to locate the bucket containing
each target rank. Oversized buckets are iteratively refined with finer histograms, and a final pass
counts the occurrences of each remaining value. Every pass aggregates before shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.operators.balance import skew_safe_join
from ridegap.workspace import materialize

# Order-preserving log-scale buckets. Each is about 6 percent wide, so 23,000 cover all doubles.
_LOG_BUCKET_EXPR = "floor(sign(value) * log1p(abs(value)) * 16)"
_LINEAR_BUCKET_EXPR = "coalesce(floor(try_divide(value - low, high - low) * 1024), 0)"

# Maximum number of values ranked by a single task.
VALUES_PER_TASK = 1_000_000


class Quantile(NamedTuple):
    """A nearest-rank quantile: the value of ``column`` at ascending rank ``max(ceil(fraction * n), 1)``."""

    column: str
    fraction: Fraction


def _build_histogram(
    values: DataFrame,
    group_key: Sequence[str],
    bucket_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a histogram per group.

    Each bucket has its count (``size``), minimum (``least``), maximum (``most``) and the number of
    values in preceding buckets (``before``).
    """
    agg_exprs = (
        F.count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_key).orderBy(bucket_col)
    ) - F.col("size")
    buckets = values.groupBy(*group_key, bucket_col).agg(
        *agg_exprs, *(F.sum(name).alias(name) for name in sum_cols)
    )
    return buckets.withColumn("before", preceding_count)


def _find_target_ranges(
    histogram: DataFrame, bucket_cols: Sequence[str], rank_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the ``low, high`` ranges containing a target rank, with ``value_count`` and the rank within the range."""
    relative_ranks = (
        f"if({rank} - before BETWEEN 1 AND size, {rank} - before, NULL) AS {name}"
        for name, rank in rank_exprs.items()
    )
    ranges = histogram.selectExpr(
        *bucket_cols,
        "least AS low",
        "most AS high",
        "size AS value_count",
        *relative_ranks,
    )
    return materialize(
        ranges.dropna(how="all", subset=list(rank_exprs)), "quantile-buckets"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    sum_cols: Sequence[str] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group, with a column for each quantile and for the sum of each of ``sum_cols``.

    Sums are computed in the first pass. Keys and values must not be null, and values must not be NaN.
    """
    value_cols = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    values = df.selectExpr(
        *keys,
        *sum_cols,
        f"posexplode(array({', '.join(value_cols)})) AS (measure, value)",
    )
    values = values.withColumn("bucket", F.expr(_LOG_BUCKET_EXPR))
    measure_key = [*keys, "measure"]
    bucket_key = [*keys, "measure", "bucket"]
    range_key = [*bucket_key, "low", *quantiles]

    def build_rank_expr(quantile: Quantile) -> str:
        numerator, denominator = quantile.fraction.as_integer_ratio()
        ceil_expr = f"(CAST(total AS DECIMAL(19)) * {numerator} + {denominator - 1}) DIV {denominator}"
        return f"if(measure = {value_cols.index(quantile.column)}, greatest({ceil_expr}, 1), NULL)"

    def get_values_in_ranges(ranges: DataFrame) -> DataFrame:
        return skew_safe_join(values, ranges, bucket_key).filter(
            "value BETWEEN low AND high"
        )

    totals = {
        name: F.sum(name).over(Window.partitionBy(*measure_key))
        for name in ("total", *sum_cols)
    }
    coarse_histogram = (
        _build_histogram(values, measure_key, "bucket", sum_cols)
        .withColumn("total", F.col("size"))
        .withColumns(totals)
    )
    ranges_with_sums = _find_target_ranges(
        coarse_histogram,
        [*bucket_key, *sum_cols],
        {name: build_rank_expr(quantile) for name, quantile in quantiles.items()},
    )
    ranges = ranges_with_sums.drop(*sum_cols)
    while ranges.filter(f"value_count > {values_per_task} AND low < high").head():
        fine_histogram = _build_histogram(
            get_values_in_ranges(ranges).withColumn(
                "slice", F.expr(_LINEAR_BUCKET_EXPR)
            ),
            range_key,
            "slice",
        )
        ranges = _find_target_ranges(
            fine_histogram, bucket_key, {name: name for name in quantiles}
        )

    value_counts = (
        get_values_in_ranges(ranges)
        .groupBy(*range_key, "value")
        .agg(F.count("*").alias("size"))
    )
    ranked = value_counts.withColumn(
        "through",
        F.sum("size").over(Window.partitionBy(*bucket_key, "low").orderBy("value")),
    )
    candidates = ranked.selectExpr(
        *keys, *(f"if(through >= {name}, value, NULL) AS {name}" for name in quantiles)
    )
    combined = (
        candidates.unionByName(
            ranges_with_sums.select(*keys, *sum_cols), allowMissingColumns=True
        )
        if sum_cols
        else candidates
    )
    return combined.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in (*quantiles, *sum_cols))
    )
