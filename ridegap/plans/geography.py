"""Projected stop, line and zone geometries and their spatial relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap import defaults
from ridegap.jobs import boundaries, bus
from ridegap.jobs.reporting import report_rejects
from ridegap.operators import coverage, network, shapes, stops, walkshed, zones
from ridegap.operators.keys import STOP_KEY
from ridegap.sources.inputs import ParquetInputs
from ridegap.study import Study
from ridegap.workspace import create_scratch_folder


def zones_shapefile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and reproject polygons from every valid shapefile set in the boundary releases."""
    return boundaries.ingest_shapefiles(
        ParquetInputs(spark, data_dir).boundary_files(),
        create_scratch_folder(spark, "zones"),
    )


def zones_geojson_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and reproject polygons from every valid GeoJSON file in the boundary releases."""
    return boundaries.ingest_geojson(
        ParquetInputs(spark, data_dir).boundary_files(),
        create_scratch_folder(spark, "zones"),
    )


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each zone across all its polygons."""
    return zones.compute_zone_centroids(ParquetInputs(spark, data_dir).polygons())


def stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops as projected points and report those with invalid coordinates."""
    study = Study.of_tables(spark, data_dir)
    report_rejects(
        stops.get_stops_with_invalid_coordinates(study.inputs.gtfs("stops")),
        "stop rows without usable coordinates",
    )
    return study.stop_points


def shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape as a projected polyline with its route, and report malformed rows."""
    study = Study.of_tables(spark, data_dir)
    bus.validate_shapes(study)
    return study.shape_lines


def route_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each route's polylines across directions and variants, and compute their length and extent."""
    return shapes.dissolve_route(Study.of_tables(spark, data_dir).shape_lines)


def stop_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station, platform and bus stop to its containing zone."""
    return Study.of_tables(spark, data_dir).stop_zones


def route_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that each bus route crosses or touches."""
    return bus.publish_route_zones(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "route-zones")
    )


def route_zone_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's length within each zone to distinguish coverage from marginal overlap."""
    study = Study.of_tables(spark, data_dir)
    return coverage.route_zone_lengths(
        study.segments, study.shape_owners, study.zone_index
    )


def nearest_station_to_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone centroid's nearest station at any distance, and count stations within half a mile."""
    study = Study.of_tables(spark, data_dir)
    return network.compute_station_access(
        study.centroids,
        stops.filter_stations(study.stop_points),
        defaults.FEET_PER_MILE / 2,
    )


def bus_rail_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus stop with its nearest station within a quarter mile, if any."""
    study = Study.of_tables(spark, data_dir)
    bus_stops_df = stops.filter_bus_stops(
        study.stop_points, study.inputs.gtfs("stop_times")
    ).select(*STOP_KEY, "x", "y")
    stations_df = stops.filter_stations(study.stop_points)
    return network.attach_nearest_station(
        bus_stops_df, stations_df, defaults.WALK_FT
    ).drop("x", "y")


def station_walk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each zone's area within a quarter mile of a station."""
    study = Study.of_tables(spark, data_dir)
    return walkshed.covered_share(
        study.polygons, stops.filter_stations(study.stop_points), defaults.WALK_FT
    )
