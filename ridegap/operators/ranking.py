"""Rank zones by demand. Inputs must be per-zone aggregates, not individual trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def demand_rank(
    zones: DataFrame,
    trip_count_col: str = "trip_count",
    zone_id: str = "do_location_id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``demand_rank``, the 1-based row number by descending trip count, breaking ties by lowest zone id."""
    rank_window = Window.partitionBy(*within).orderBy(F.desc(trip_count_col), zone_id)
    return zones.withColumn(
        "demand_rank", F.row_number().over(rank_window).cast("bigint")
    )


def get_top_destinations(destinations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` destinations by trip count, breaking ties by lowest zone id."""
    return destinations.orderBy(F.desc("trip_count"), "do_location_id").limit(top_n)


def get_top_destinations_per_group(
    destinations: DataFrame, group_col: str, top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` destinations by trip count, with their ``demand_rank`` within the group."""
    return demand_rank(destinations, within=[group_col]).filter(
        F.col("demand_rank") <= top_n
    )
