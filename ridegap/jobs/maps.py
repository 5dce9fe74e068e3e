"""Map job: export GeoJSON layers for use in any map viewer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridegap import defaults
from ridegap.jobs.candidates import StoredResults
from ridegap.jobs.reporting import log, report_aggregates
from ridegap.operators import coverage, gaps, layers
from ridegap.sources.boundaries import scan_zone_map
from ridegap.sources.geojson import write_geojson_layers
from ridegap.study import Study
from ridegap.workspace import materialize


def build_polygon_attributes(
    polygons: DataFrame,
    demand: DataFrame,
    route_counts: DataFrame,
    stations: DataFrame | None,
) -> DataFrame:
    """Compute each polygon's centroid, trip count and ``status``, materialized for reuse across layers.

    The status depends only on coverage, so a covered zone without trips is not shown as a gap.
    """
    zones = layers.attach_demand_to_zones(
        layers.compute_polygon_centroids(polygons), demand
    )
    if stations is None:
        zones = gaps.classify_by_bus(zones, route_counts, "location_id")
    else:
        zones = gaps.classify_zones(zones, route_counts, stations, "location_id")
    return materialize(
        zones.withColumnsRenamed(
            {"bus_coverage": "status", "transit_status": "status"}
        ),
        "map-zones",
    )


def write_map_layers(
    polygons: DataFrame,
    demand: DataFrame,
    routes: DataFrame,
    stations: DataFrame | None,
    origin_id: int,
    output_dir: str,
) -> DataFrame:
    """Write and return the layers for a study's results. Without ``stations`` the map shows buses only."""
    zones = build_polygon_attributes(
        polygons, demand, coverage.count_routes_per_zone(routes), stations
    )
    metrics = report_aggregates(
        zones,
        "map",
        polygons="count(*)",
        polygons_with_demand="count_if(trip_count > 0)",
        origin_polygons=f"count_if(location_id = {origin_id:d})",
    )
    if not metrics["origin_polygons"]:
        log.warning(
            "the origin, zone %d, has no polygon and is missing from the map", origin_id
        )

    features = materialize(
        layers.build_map_layers(polygons, zones, routes, origin_id), "map-layers"
    )
    write_geojson_layers(features, output_dir)
    return features


def publish(study: Study, output_dir: str, with_subway: bool = True) -> DataFrame:
    """Run :func:`write_map_layers` directly on a study's inputs."""
    routes = materialize(study.named_origin_routes, "routes")
    stations = study.station_coverage if with_subway else None
    return write_map_layers(
        study.polygons, study.demand, routes, stations, study.origin_id, output_dir
    )


def run(
    results: StoredResults,
    zones_path: str,
    output_dir: str,
    origin_id: int = defaults.ORIGIN_ID,
    zones_srid: int | None = None,
) -> DataFrame:
    """Run :func:`write_map_layers` on stored results and a zone boundary file."""
    polygons = scan_zone_map(results.spark, zones_path, zones_srid)
    stations = None if results.stations_path is None else results.stations
    return write_map_layers(
        polygons, results.demand, results.routes, stations, origin_id, output_dir
    )
