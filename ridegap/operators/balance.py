"""Repartitioning and data skew helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark skips skew handling when a join shares its shuffle with an upstream or downstream aggregation
    on the same keys. Adding a hash of the keys as an extra join key forces a separate shuffle and lets
    the sort compare numbers rather than strings. A small side is still broadcast as usual.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, lookup)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition into ``spark.sql.shuffle.partitions`` partitions, by ``keys`` or round-robin.

    Use before expensive per-row work, where AQE would otherwise coalesce a small input into very few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition like :func:`repartition_for_parallelism`, adding partitions as ``row_count`` grows.

    Partitions average at most :data:`ROWS_PER_TASK` rows, so per-task sorts and aggregations stay bounded.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min_partitions, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )
