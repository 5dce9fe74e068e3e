"""Intermediate steps that derive zone coverage from boundary files, stations and shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.operators import coverage, shapes, stops, zones
from ridegap.operators.keys import SHAPE_KEY, STOP_KEY
from ridegap.sources import boundaries, geojson, shapefile
from ridegap.sources.inputs import ParquetInputs
from ridegap.study import Study


def scan_zones_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read features from all GeoJSON releases in degrees, with a reason for each rejected file."""
    return geojson.decode_geojson(ParquetInputs(spark, data_dir).boundary_files())


def scan_zones_shapefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all shapefile releases in their source CRS, with a reason for each rejected set."""
    return shapefile.decode_shapefiles(ParquetInputs(spark, data_dir).boundary_files())


def resolve_zone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone ID property name and the parsed IDs for each GeoJSON release."""
    collections_df = geojson.parse_collections(
        ParquetInputs(spark, data_dir).boundary_files()
    )
    return geojson.resolve_zone_id(collections_df).select(
        "file_path", "id_property", "location_ids", "problem"
    )


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject features from all valid GeoJSON and shapefile releases to planar coordinates."""
    decoded_df = boundaries.decode_boundaries(
        ParquetInputs(spark, data_dir).boundary_files()
    )
    return boundaries.reproject(boundaries.accepted_features(decoded_df))


def dissolve_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve features into one geometry per release and zone."""
    features_df = reproject(spark, data_dir).withColumnRenamed("feature_no", "objectid")
    return zones.dissolve_zone(features_df, ["file_path", "location_id"])


def filter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter GTFS stops to stations."""
    return stops.filter_stations(ParquetInputs(spark, data_dir).gtfs("stops"))


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert station rows with valid coordinates to projected points."""
    return stops.make_points(filter_stations(spark, data_dir))


def join_points_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station row to the polygons that contain it."""
    zone_index = Study.of_tables(spark, data_dir).zone_index
    return zone_index.join_points_polygons(make_points(spark, data_dir)).select(
        *STOP_KEY, "location_id", "objectid"
    )


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per mapped zone, including zones missing from the lookup table."""
    return Study.of_tables(spark, data_dir).station_counts


def complete_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count for every zone in the lookup table, defaulting to 0."""
    study = Study.of_tables(spark, data_dir)
    return coverage.complete_zone_counts(study.lookup, study.station_counts)


def build_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a polyline for each shape, before route assignment."""
    return shapes.build_polylines(ParquetInputs(spark, data_dir).gtfs("shapes"))


def shape_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each shape to its route and direction."""
    return Study.of_tables(spark, data_dir).shape_owners


def join_lines_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shape to the polygons it intersects."""
    study = Study.of_tables(spark, data_dir)
    return study.zone_index.join_lines_zones(study.segments, SHAPE_KEY)


def nest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the zones covered by each route, including their names."""
    study = Study.of_tables(spark, data_dir)
    return coverage.nest_zones(study.route_polygons, study.polygons)


def routes_touching_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that intersect the airport zone, with all their zone IDs."""
    return Study.of_tables(spark, data_dir).origin_routes


def origin_route_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode airport routes into one row per route and zone."""
    return coverage.unnest_zones(routes_touching_zone(spark, data_dir)).drop(
        "location_ids"
    )


def routes_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airport routes per zone."""
    return Study.of_tables(spark, data_dir).route_counts
