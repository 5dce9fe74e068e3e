"""Zone boundary operators: rings, edges, areas, centroids, adjacency and release upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.geometry import path_segments, ring_moments
from ridegap.workspace import materialize

# Columns that identify a release and form the sort key for choosing the latest one.
_RELEASE_ORDER_COLUMNS = ["modified_at", "file_path"]


def explode_polygon_rings(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ring: ``piece``, ``ring`` (0 for the exterior ring) and its closed ``vertices``."""
    return (
        polygons.selectExpr(*keys, "posexplode_outer(geometry) AS (piece, rings)")
        .selectExpr(*keys, "piece", "posexplode_outer(rings) AS (ring, path)")
        .selectExpr(
            *keys,
            "piece",
            "ring",
            "if(get(path, 0) = try_element_at(path, -1), path, concat(path, slice(path, 1, 1))) AS vertices",
        )
    )


def explode_polygon_edges(polygons: DataFrame) -> DataFrame:
    """Return one row per ring edge, aliased ``edge``: ``location_id, objectid, piece, ring, x1, y1, x2, y2``."""
    rings = explode_polygon_rings(polygons, ["location_id", "objectid"])
    return rings.select(
        "location_id", "objectid", "piece", "ring", F.inline(path_segments("vertices"))
    ).alias("edge")


def compute_zone_centroids(
    polygons: DataFrame, keys: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Compute the area and area-weighted centroid of each group of polygons, excluding holes.

    The centroid is null if the area is zero. Overlaps are not removed.
    """
    rings = explode_polygon_rings(polygons, keys).withColumn(
        "moments", ring_moments("vertices")
    )
    totals = rings.groupBy(*keys).agg(
        F.expr("count_if(coalesce(piece, 0) = 0 AND coalesce(ring, 0) = 0)").alias(
            "polygon_count"
        ),
        F.expr("count_if(piece IS NOT NULL AND coalesce(ring, 0) = 0)").alias(
            "piece_count"
        ),
        *(
            F.expr(f"sum(if(ring = 0, 1, -1) * moments.{name})").alias(name)
            for name in ("area", "x", "y")
        ),
    )
    return totals.selectExpr(
        *keys,
        "polygon_count",
        "piece_count",
        "coalesce(area, 0) AS area_sq_ft",
        "try_divide(x, area) AS x",
        "try_divide(y, area) AS y",
    )


def dissolve_zone(
    polygons: DataFrame, keys: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Combine each zone's polygon parts into one ``geometry``, ordered by ``objectid``."""
    features = F.sort_array(F.collect_list(F.struct("objectid", "geometry")))
    return polygons.groupBy(*keys).agg(
        F.flatten(F.array_compact(features["geometry"])).alias("geometry")
    )


def build_adjacency_links(polygons: DataFrame) -> DataFrame:
    """Build ``source, target`` links connecting zones that share an edge. A shared vertex is not enough."""
    borders = (
        explode_polygon_edges(polygons)
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr(
            "location_id", "sort_array(array(array(x1, y1), array(x2, y2))) AS border"
        )
    )
    min_zone_id = F.min("location_id").over(Window.partitionBy("border"))
    return borders.select(
        F.col("location_id").alias("source"), min_zone_id.alias("target")
    )


def get_latest_boundaries(features: DataFrame) -> DataFrame:
    """Return the features from each zone's latest release, breaking ties by the greatest file path.

    Features without a release have no modification time and sort as the oldest.
    """
    with_release = features.withColumn("release", F.struct(*_RELEASE_ORDER_COLUMNS))
    latest_releases = materialize(
        with_release.groupBy("location_id").agg(F.max("release").alias("release")),
        "newest-releases",
    )
    return with_release.join(
        latest_releases, ["location_id", "release"], "left_semi"
    ).select(*features.columns)


def upsert_boundaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert releases into the existing boundaries. Idempotent and independent of arrival order."""
    unmatched = existing.join(
        updates.select(*_RELEASE_ORDER_COLUMNS).distinct(),
        _RELEASE_ORDER_COLUMNS,
        "left_anti",
    )
    return get_latest_boundaries(updates.unionByName(unmatched))
