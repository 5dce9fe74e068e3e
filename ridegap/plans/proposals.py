"""Proposals for new airport bus service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.models import clustering
from ridegap.operators import planning, route_design, schedule, shuttles
from ridegap.study import Study
from ridegap.workspace import materialize


def gap_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent gap zones into contiguous regions, with their airport trip counts."""
    study = Study.of_tables(spark, data_dir)
    return planning.find_contiguous_regions(study.gap_zones, study.polygons)


def gap_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster gap zones by location, weighted by trip count, into five areas, one per new route."""
    return clustering.cluster_by_location(Study.of_tables(spark, data_dir).gap_zones)


def new_stop_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten new stop sites, each covering the most remaining unserved demand."""
    return planning.select_stop_sites(Study.of_tables(spark, data_dir).gap_zones)


def new_route_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design stop sequences for up to three new airport routes, each at most 75 minutes at scheduled bus speed."""
    study = Study.of_tables(spark, data_dir)
    stops_df = materialize(
        study.zone_index.join_points_zones(study.stop_points), "stops"
    )
    speed = route_design.estimate_scheduled_speed(
        schedule.parse_stop_times(study.inputs.gtfs("stop_times")), stops_df
    )

    is_origin = F.col("location_id") == study.origin_id
    origin_df = study.centroids.filter(is_origin).join(
        study.lookup.drop("borough"), "location_id", "left"
    )
    zones_df = study.gap_zones.filter(~is_origin).unionByName(
        origin_df, allowMissingColumns=True
    )
    return route_design.RouteDesigner(speed).design(
        route_design.snap_to_existing_stops(zones_df, stops_df), study.origin_id
    )


def direct_shuttle_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate 40-seat shuttles with a 30-minute maximum wait from taxi trips between the airport and each gap zone."""
    return shuttles.simulate_shuttle_loads(Study.of_tables(spark, data_dir).gap_trips)
