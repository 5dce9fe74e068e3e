"""Trip-weighted k-means clustering of zones.

MLlib's k-means depends on the input partitioning and may produce empty clusters. Planning results
must be reproducible, so this implementation initializes deterministically and runs to convergence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.constants import array_literal
from ridegap.workspace import materialize

Centers = list[list[float]]

# Allow for floating-point rounding error, which varies with summation order.
_CONVERGENCE_TOLERANCE = 1e-12


def _assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add each point's nearest ``cluster`` and its ``squared_distance`` to that cluster's center."""
    squared_distances = F.transform(
        array_literal(centers, "array<array<double>>"),
        lambda center: F.aggregate(
            F.zip_with("features", center, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    return points.withColumn("distances", squared_distances).selectExpr(
        *points.columns,
        "array_position(distances, array_min(distances)) AS cluster",
        "array_min(distances) AS squared_distance",
    )


def _seed_centers(points: DataFrame, centers: Centers, num_clusters: int) -> Centers:
    """Extend ``centers`` to at most ``num_clusters`` using weighted farthest-point initialization.

    Each step adds the point with the largest trip-weighted squared distance to its nearest center,
    or the point with the most trips if there are no centers yet.
    """
    while len(centers) < num_clusters:
        candidates = _assign_clusters(points, centers).filter(
            "NOT squared_distance <=> 0"
        )
        next_center = candidates.orderBy(
            F.expr("-trip_count * coalesce(squared_distance, 1)"), "features"
        ).first()
        if next_center is None:
            break
        centers = [*centers, next_center.features]
    return centers


def _compute_weighted_means(points: DataFrame, centers: Centers) -> Centers:
    means_sql = ", ".join(
        f"sum(features[{i}] * trip_count) / sum(trip_count)"
        for i in range(len(centers[0]))
    )
    clusters = (
        _assign_clusters(points, centers)
        .groupBy("cluster")
        .agg(F.expr(f"array({means_sql})"))
    )
    return [mean for _, mean in sorted(clusters.collect())]


def _has_converged(old_centers: Centers, new_centers: Centers) -> bool:
    return len(old_centers) == len(new_centers) and all(
        math.dist(old, new) <= _CONVERGENCE_TOLERANCE * math.hypot(*old)
        for old, new in zip(old_centers, new_centers)
    )


def cluster_zones(zones: DataFrame, zone_id_col: str, num_clusters: int) -> DataFrame:
    """Cluster zones on ``features``, weighted by ``trip_count``, and add ``cluster_id`` and ``center``.

    ``cluster_id`` is the lowest zone ID in the cluster. The result has ``num_clusters`` clusters,
    or one per distinct feature vector if there are fewer.
    """
    points = materialize(zones, "cluster-points")
    previous_centers = []
    centers = _seed_centers(points, [], num_clusters)
    while not _has_converged(previous_centers, centers):
        previous_centers = centers
        centers = _seed_centers(
            points, _compute_weighted_means(points, centers), len(centers)
        )
    final_centers = array_literal(centers, "array<array<double>>")
    return _assign_clusters(points, previous_centers).select(
        *points.columns,
        F.min(zone_id_col).over(Window.partitionBy("cluster")).alias("cluster_id"),
        F.element_at(final_centers, F.col("cluster").cast("int")).alias("center"),
    )


def cluster_by_location(gap_zones: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster gap zones by location into areas that could each be served by one new route."""
    points = gap_zones.selectExpr(
        "location_id", "trip_count", "array(x, y) AS features"
    )
    return cluster_zones(points, "location_id", num_clusters).selectExpr(
        "location_id",
        "trip_count",
        "cluster_id",
        "center[0] AS center_x",
        "center[1] AS center_y",
    )


def cluster_by_hourly_profile(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster pickup zones by the distribution of their trips over the 24 hours of the day."""
    hourly_counts = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("pu_location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pu_location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            F.expr("map_from_entries(collect_list(struct(hour, count))) counts"),
        )
    )
    shares_sql = (
        "transform(sequence(0, 23), hour -> coalesce(counts[hour], 0) / trip_count)"
    )
    points = hourly_counts.selectExpr(
        "pu_location_id", "trip_count", f"{shares_sql} AS features"
    )
    return cluster_zones(points, "pu_location_id", num_clusters).withColumnRenamed(
        "features", "hour_shares"
    )
