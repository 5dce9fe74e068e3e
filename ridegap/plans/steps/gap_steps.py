"""Intermediate steps that derive route candidates and map features from demand and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.jobs import candidates, maps
from ridegap.operators import gaps, layers, ranking
from ridegap.operators.keys import ROUTE_KEY
from ridegap.study import Study
from ridegap.workspace import materialize


def attach_bus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join airport bus coverage to airport trip destinations."""
    study = Study.of_tables(spark, data_dir)
    return gaps.attach_bus_coverage(
        study.demand.select(*gaps.DEMAND_COLUMNS), study.route_counts
    )


def attach_subway_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join subway station coverage to airport trip destinations."""
    study = Study.of_tables(spark, data_dir)
    return gaps.attach_subway_coverage(
        study.demand.select(*gaps.DEMAND_COLUMNS), study.station_coverage
    )


def label_bus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each airport trip destination with its bus coverage status."""
    return Study.of_tables(spark, data_dir).bus_status.select(
        *gaps.DEMAND_COLUMNS, "bus_coverage"
    )


def uncovered_by_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all destinations with no airport bus coverage."""
    study = Study.of_tables(spark, data_dir)
    return gaps.filter_uncovered_by_bus(study.demand, study.route_counts)


def filter_transit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all destinations with neither an airport bus nor a station, including pseudo-zones."""
    return gaps.filter_transit_gap(
        Study.of_tables(spark, data_dir).transit_status
    ).select(*gaps.DEMAND_COLUMNS)


def exclude_pseudo_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport trip destinations, excluding pseudo-zones."""
    return gaps.exclude_pseudo_zones(Study.of_tables(spark, data_dir).demand)


def demand_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all gap zones except pseudo-zones by demand to show those just below the candidate cutoff."""
    return ranking.demand_rank(
        gaps.exclude_pseudo_zones(filter_transit_gap(spark, data_dir))
    )


def describe_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary for each of the top three candidates."""
    return candidates.summarize_candidates(
        gaps.get_top_transit_gaps(Study.of_tables(spark, data_dir).transit_status)
    )


def attach_demand_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polygon with its centroid and its zone's airport trip count."""
    study = Study.of_tables(spark, data_dir)
    return layers.attach_demand_to_zones(
        layers.compute_polygon_centroids(study.polygons), study.demand
    )


def scale_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand bubble size for each polygon with trips."""
    zones_df = materialize(
        attach_demand_to_zones(spark, data_dir).filter("trip_count > 0"), "map-zones"
    )
    return zones_df.select(
        "objectid", "trip_count", layers.demand_bubble_size(zones_df).alias("weight")
    )


def station_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station marker size for each zone with stations."""
    station_counts_df = Study.of_tables(spark, data_dir).station_counts
    return station_counts_df.withColumn(
        "weight", layers.station_marker_size(F.col("station_count"))
    )


def select_layer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map's marker layers: demand bubbles, stations and the origin."""
    study = Study.of_tables(spark, data_dir)
    zones_df = maps.build_polygon_attributes(
        study.polygons, study.demand, study.route_counts, study.station_coverage
    )
    return layers.build_marker_layers(zones_df, study.origin_id)


def route_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each airport route to the polygon centroids of its zones."""
    study = Study.of_tables(spark, data_dir)
    route_polygons_df = layers.join_route_polygons(
        study.origin_routes, layers.compute_polygon_centroids(study.polygons)
    )
    return route_polygons_df.select(*ROUTE_KEY, "location_id", "objectid", "x", "y")


def route_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a schematic map line for each airport route."""
    study = Study.of_tables(spark, data_dir)
    return layers.build_schematic_route_lines(
        study.named_origin_routes, layers.compute_polygon_centroids(study.polygons)
    )
