"""Bus and subway coverage by zone.

A bus route covers a zone if any of its shapes passes through it, with or without a stop.
The subway covers a zone if it has a station there, whether or not it connects to the origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.geometry import segment_length
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.keys import ROUTE_KEY, SHAPE_KEY, STOP_KEY, TRIP_KEY
from ridegap.operators.shapes import join_shapes_to_routes
from ridegap.operators.spatial import ZoneIndex
from ridegap.workspace import materialize

# A route with less than this length inside a zone is treated as only touching it.
MIN_LENGTH_FT = 1.0


def build_route_zone_pairs(route_polygons: DataFrame) -> DataFrame:
    """Return one row per route and intersected zone, with the number of intersecting shapes."""
    return route_polygons.groupBy(*ROUTE_KEY, "location_id").agg(
        F.count_distinct("shape_id").alias("shape_count")
    )


def collect_route_zone_ids(route_polygons: DataFrame) -> DataFrame:
    """Collect each route's sorted ``location_ids``. The array size is bounded by the number of zones."""
    return route_polygons.groupBy(*ROUTE_KEY).agg(
        F.sort_array(F.collect_set("location_id")).alias("location_ids")
    )


def nest_zones(route_polygons: DataFrame, polygons: DataFrame) -> DataFrame:
    """Collect each route's sorted ``covered_zones``, using names from the polygons rather than the zone lookup."""
    named_zones = route_polygons.join(
        polygons.select("objectid", "zone", "borough"), "objectid"
    )
    zones = F.sort_array(F.collect_set(F.struct("location_id", "zone", "borough")))
    return named_zones.groupBy(*ROUTE_KEY).agg(zones.alias("covered_zones"))


def with_zone_ids(routes: DataFrame) -> DataFrame:
    """Add the distinct ``location_ids`` of a route's ``covered_zones``."""
    return routes.withColumn(
        "location_ids", F.array_distinct("covered_zones.location_id")
    )


def filter_routes_by_zone(routes: DataFrame, zone_id: int) -> DataFrame:
    """Return the routes whose ``location_ids`` contain ``zone_id``."""
    return routes.filter(F.array_contains("location_ids", zone_id))


def unnest_zones(routes: DataFrame) -> DataFrame:
    """Explode ``location_ids`` into one row per route and zone."""
    return routes.withColumn("location_id", F.explode("location_ids"))


def count_routes_per_zone(routes: DataFrame) -> DataFrame:
    """Return ``bus_route_count`` for each zone covered by at least one route."""
    return (
        unnest_zones(routes)
        .groupBy("location_id")
        .agg(F.count("*").alias("bus_route_count"))
    )


def attach_agency(routes: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add the ``agency`` name, falling back to its id. Single-agency feeds may omit the id in both tables."""
    join_key = F.struct("agency_id").alias("agency_key")
    agency_names = agencies.groupBy("gtfs_source", join_key).agg(
        F.max("agency_name").alias("agency_name")
    )
    joined = routes.select("*", join_key).join(
        agency_names, ["gtfs_source", "agency_key"], "left"
    )
    return joined.select(
        *routes.columns, F.coalesce("agency_name", "agency_id").alias("agency")
    )


def attach_route_names(coverage: DataFrame, routes: DataFrame) -> DataFrame:
    """Join route attributes, adding ``route_name`` (falling back to the id) and a non-null ``route_long_name``."""
    return coverage.join(routes.distinct(), ROUTE_KEY, "left").withColumns(
        {
            "route_name": F.expr("coalesce(nullif(route_short_name, ''), route_id)"),
            "route_long_name": F.expr("coalesce(route_long_name, '')"),
        }
    )


def route_documents(
    coverage: DataFrame, routes: DataFrame, agencies: DataFrame, headways: DataFrame
) -> DataFrame:
    """Build one document per route in ``coverage``, with its names, zones and headways."""
    enriched = attach_route_names(coverage, attach_agency(routes, agencies)).join(
        headways, ROUTE_KEY, "left"
    )
    return enriched.selectExpr(
        "route_id",
        "route_name",
        "route_long_name",
        "coalesce(agency, '') AS agency",
        "gtfs_source",
        "covered_zones",
        "headway_min",
    )


def summarize_zone_service(documents: DataFrame) -> DataFrame:
    """Aggregate route documents by zone: routes, shortest peak headway and number of hours with service."""
    zone_hours = unnest_zones(with_zone_ids(documents)).selectExpr(
        "location_id",
        "route_name",
        "headway_min.peak",
        "posexplode_outer(map_keys(headway_min.by_hour)) AS (hour_no, hour)",
    )
    return zone_hours.groupBy("location_id").agg(
        F.expr("count_if(coalesce(hour_no, 0) = 0)").alias("bus_route_count"),
        F.sort_array(F.collect_set("route_name")).alias("route_names"),
        F.min("peak").alias("best_peak_headway_min"),
        F.size(F.collect_set("hour")).cast("bigint").alias("served_hours"),
    )


def route_zone_lengths(
    segments: DataFrame, shape_routes: DataFrame, index: ZoneIndex
) -> DataFrame:
    """Compute each route's length within each zone, in feet and as a share of the total length of its shapes."""

    def sum_by_route(lengths: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return (
            join_shapes_to_routes(lengths, shape_routes)
            .groupBy(*ROUTE_KEY, *keys)
            .agg(F.sum("length_ft").alias(output_col))
        )

    zone_lengths = sum_by_route(
        index.lengths_in_zones(segments, SHAPE_KEY), "length_ft", "location_id"
    )
    shape_lengths = (
        segments.alias("segment")
        .groupBy(*SHAPE_KEY)
        .agg(F.sum(segment_length("segment")).alias("length_ft"))
    )
    route_lengths = sum_by_route(shape_lengths, "total_ft")
    return (
        zone_lengths.filter(F.col("length_ft") >= MIN_LENGTH_FT)
        .join(route_lengths, ROUTE_KEY)
        .selectExpr(
            *ROUTE_KEY,
            "location_id",
            "length_ft",
            "length_ft / total_ft AS length_share",
        )
    )


def count_passing_and_stopping_routes(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stop_zones: DataFrame
) -> DataFrame:
    """Count the routes that pass through each zone, stop in it, and pass through without stopping."""
    routes = materialize(routes, "routes")
    route_trips = (
        skew_safe_join(trips, routes, ROUTE_KEY, "left_semi")
        .select(*TRIP_KEY, "route_id")
        .distinct()
    )
    route_stop_times = skew_safe_join(
        stop_times, materialize(route_trips, "trips"), TRIP_KEY
    )
    route_stops = (
        route_stop_times.select(*ROUTE_KEY, "stop_id")
        .distinct()
        .join(stop_zones, STOP_KEY)
    )
    route_zones = route_stops.selectExpr(
        *ROUTE_KEY, "location_id", "true AS is_stop"
    ).unionByName(
        unnest_zones(routes).selectExpr(*ROUTE_KEY, "location_id", "false AS is_stop")
    )
    return (
        route_zones.groupBy(*ROUTE_KEY, "location_id")
        .agg(F.expr("any(NOT is_stop) AS passes"), F.expr("any(is_stop) AS stops"))
        .groupBy("location_id")
        .agg(
            F.count_if("passes").alias("passing_routes"),
            F.count_if("stops").alias("stopping_routes"),
            F.expr("count_if(passes AND NOT stops)").alias("nonstop_routes"),
        )
    )


def station_counts(station_polygons: DataFrame) -> DataFrame:
    """Return ``station_count`` per zone. A station is counted once for each polygon that contains it."""
    return station_polygons.groupBy("location_id").agg(
        F.count("*").alias("station_count")
    )


def complete_zone_counts(lookup: DataFrame, counts: DataFrame) -> DataFrame:
    """Return every zone in the lookup with its ``station_count``, defaulting to 0."""
    return lookup.join(counts, "location_id", "left").fillna({"station_count": 0})


def flag_has_subway(zones: DataFrame) -> DataFrame:
    """Add a ``has_subway`` flag before the ``station_count`` column."""
    return zones.selectExpr(
        "* EXCEPT (station_count)", "station_count > 0 AS has_subway", "station_count"
    )
