"""Map layers, stored as a single feature table with a ``layer`` column.

Points and lines share the polygon geometry schema, with one part containing one array of vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.parsing import namespaced_id
from ridegap.operators.coverage import unnest_zones
from ridegap.operators.keys import ROUTE_KEY
from ridegap.operators.zones import compute_zone_centroids

# Marker sizes: the largest demand bubble, and a station marker's base size and per-station increment.
MAX_BUBBLE_SIZE = 800.0
STATION_BASE, STATION_STEP = 20.0, 15.0


def compute_polygon_centroids(polygons: DataFrame) -> DataFrame:
    """Replace each polygon's geometry with its centroid ``x, y``."""
    keys = ["objectid", "location_id", "zone"]
    return compute_zone_centroids(polygons, keys).select(*keys, "x", "y")


def attach_demand_to_zones(zones: DataFrame, demand: DataFrame) -> DataFrame:
    """Add ``trip_count`` to every polygon, defaulting to 0 for zones with no trips."""
    trip_counts = demand.selectExpr("do_location_id AS location_id", "trip_count")
    return zones.join(trip_counts, "location_id", "left").fillna({"trip_count": 0})


def demand_bubble_size(zones: DataFrame) -> Column:
    """Return a zone's demand bubble size, scaled relative to the maximum ``trip_count`` in ``zones``."""
    return F.try_divide(
        F.col("trip_count") * MAX_BUBBLE_SIZE, zones.agg(F.max("trip_count")).scalar()
    )


def station_marker_size(station_count: Column) -> Column:
    """Return the marker size for a zone's station count."""
    return station_count * STATION_STEP + STATION_BASE


def _build_zone_features(
    zones: DataFrame, layer: str, weight: Column, geometry: Column
) -> DataFrame:
    return zones.select(
        F.lit(layer).alias("layer"),
        F.col("objectid").cast("string").alias("feature_id"),
        F.col("zone").alias("label"),
        "status",
        weight.cast("double").alias("weight"),
        geometry.alias("geometry"),
    )


def build_marker_layers(zones: DataFrame, origin_id: int) -> DataFrame:
    """Build centroid markers for demand, the origin and, if ``zones`` has ``station_count``, stations."""
    centroid = F.expr("array(array(array(struct(x, y))))")
    markers = _build_zone_features(
        zones.filter("trip_count > 0"), "demand", demand_bubble_size(zones), centroid
    ).unionByName(
        _build_zone_features(
            zones.filter(F.col("location_id") == origin_id),
            "origin",
            F.lit(None),
            centroid,
        )
    )
    if "station_count" not in zones.columns:
        return markers
    station_zones = zones.filter("station_count > 0")
    return markers.unionByName(
        _build_zone_features(
            station_zones,
            "station",
            station_marker_size(F.col("station_count")),
            centroid,
        )
    )


def join_route_polygons(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Join routes to the polygons of the zones they cover, returning one row per route and polygon."""
    return unnest_zones(routes).join(zones, "location_id")


def build_schematic_route_lines(routes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build a line through each route's polygon centroids, in zone id order rather than travel order."""
    vertices = F.sort_array(
        F.collect_list(F.expr("struct(location_id, objectid, struct(x, y) AS center)"))
    )
    lines = (
        join_route_polygons(routes, centroids)
        .groupBy(*ROUTE_KEY, "route_name")
        .agg(vertices["center"].alias("line"))
    )
    return lines.filter("size(line) >= 2").select(
        F.lit("route").alias("layer"),
        namespaced_id(F.col("gtfs_source"), F.col("route_id")).alias("feature_id"),
        F.col("route_name").alias("label"),
        F.array(F.array("line")).alias("geometry"),
    )


def build_map_layers(
    polygons: DataFrame, zones: DataFrame, routes: DataFrame, origin_id: int
) -> DataFrame:
    """Union the zone, marker and route layers into one feature table.

    :param zones: output of :func:`compute_polygon_centroids` with ``status``, ``trip_count`` and, for
        maps that show the subway, ``station_count``. It is read once per layer, so materialize it first.
    :param routes: routes serving the origin, with ``route_name`` and ``location_ids``.
    """
    outlines = zones.join(polygons.select("objectid", "geometry"), "objectid")
    return (
        _build_zone_features(outlines, "zone", F.lit(None), F.col("geometry"))
        .unionByName(build_marker_layers(zones, origin_id))
        .unionByName(
            build_schematic_route_lines(routes, zones), allowMissingColumns=True
        )
    )
