"""Compose the operators into the study's tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap import defaults
from ridegap.operators import (
    coverage,
    demand,
    gaps,
    headways,
    schedule,
    shapes,
    stops,
    trips,
    zones,
)
from ridegap.operators.keys import ROUTE_KEY, SHAPE_KEY, STOP_KEY, TRIP_KEY
from ridegap.operators.spatial import ZoneIndex
from ridegap.session import run_concurrently
from ridegap.sources.inputs import Inputs, ParquetInputs
from ridegap.workspace import materialize


@dataclass(frozen=True)
class Study:
    """An analysis of one origin zone over one set of inputs.

    Each table is built lazily on first access and reads only the inputs it needs.

    :param weekday: the day of the week whose schedule represents a typical weekday.
    """

    inputs: Inputs
    origin_id: int = defaults.ORIGIN_ID
    peak_hours: Sequence[int] = defaults.PEAK_HOURS
    weekday: str = "monday"

    @classmethod
    def of_tables(
        cls, spark: SparkSession, folder: str, origin_id: int = defaults.ORIGIN_ID
    ) -> Study:
        """Create a study from a directory of Parquet tables."""
        return cls(ParquetInputs(spark, folder), origin_id)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def _side_by_side(self, *table_names: str) -> list:
        """Build independent tables concurrently, so the small jobs that validate and profile their inputs overlap."""
        return run_concurrently(
            self.spark, (partial(getattr, self, name) for name in table_names)
        )

    # Zones

    @cached_property
    def lookup(self) -> DataFrame:
        """The zone lookup table."""
        return self.inputs.lookup()

    @cached_property
    def polygons(self) -> DataFrame:
        """Zone boundary polygons in projected coordinates."""
        return self.inputs.polygons()

    @cached_property
    def zone_index(self) -> ZoneIndex:
        """An index of the zone polygons for spatial joins."""
        return ZoneIndex(self.polygons)

    @cached_property
    def centroids(self) -> DataFrame:
        """Centroids (``location_id, x, y``) of the zones with nonzero area."""
        return (
            zones.compute_zone_centroids(self.polygons)
            .filter("x IS NOT NULL")
            .select("location_id", "x", "y")
        )

    # Taxi demand

    @cached_property
    def all_trips(self) -> DataFrame:
        """The unfiltered union of trips from both services."""
        return trips.union_trips(self.inputs.raw_trips())

    @cached_property
    def valid_trips(self) -> DataFrame:
        """Trips that pass validation and count as demand."""
        return trips.valid_trips(self.all_trips)

    @cached_property
    def city_trips(self) -> DataFrame:
        """Valid trips with a non-null pickup zone."""
        return self.valid_trips.filter("pu_location_id IS NOT NULL")

    @cached_property
    def origin_trips(self) -> DataFrame:
        """Valid trips from the origin."""
        return trips.filter_origin(self.valid_trips, self.origin_id)

    @cached_property
    def demand(self) -> DataFrame:
        """Trip, distance and fare statistics for the origin's destinations, with zone names."""
        return demand.attach_zone_names(
            demand.compute_destination_stats(self.origin_trips), self.lookup
        )

    # Stops

    @cached_property
    def stop_points(self) -> DataFrame:
        """Deduplicated stops with valid coordinates."""
        return stops.make_points(self.inputs.gtfs("stops")).distinct()

    @cached_property
    def stop_zones(self) -> DataFrame:
        """Stops joined to the zones that contain them."""
        return self.zone_index.join_points_zones(self.stop_points).select(
            *STOP_KEY, "location_id", "location_type"
        )

    @cached_property
    def station_counts(self) -> DataFrame:
        """Station counts per zone in the boundary data. Station rows are not deduplicated."""
        stations = stops.make_points(stops.filter_stations(self.inputs.gtfs("stops")))
        return coverage.station_counts(self.zone_index.join_points_polygons(stations))

    @cached_property
    def station_coverage(self) -> DataFrame:
        """The station count and subway flag for every zone in the lookup table."""
        return coverage.flag_has_subway(
            coverage.complete_zone_counts(self.lookup, self.station_counts)
        )

    # Bus routes

    @cached_property
    def segments(self) -> DataFrame:
        """The line segments of all shapes."""
        return shapes.build_shape_segments(self.inputs.gtfs("shapes"))

    @cached_property
    def shape_owners(self) -> DataFrame:
        """The shape-to-route mapping."""
        return shapes.map_shapes_to_routes(self.inputs.gtfs("trips"))

    @cached_property
    def shape_lines(self) -> DataFrame:
        """One polyline per shape, with its route."""
        return shapes.attach_shape_route(
            shapes.build_polylines(self.inputs.gtfs("shapes")), self.shape_owners
        )

    @cached_property
    def route_polygons(self) -> DataFrame:
        """One row per route shape and intersecting polygon."""
        index, segments, shape_routes = self._side_by_side(
            "zone_index", "segments", "shape_owners"
        )
        return shapes.join_shapes_to_routes(
            index.join_lines_zones(segments, SHAPE_KEY), shape_routes
        )

    @cached_property
    def routes(self) -> DataFrame:
        """Routes that intersect at least one zone, with their ``location_ids``."""
        return coverage.collect_route_zone_ids(self.route_polygons)

    @cached_property
    def origin_routes(self) -> DataFrame:
        """Routes that intersect the origin zone."""
        return coverage.filter_routes_by_zone(self.routes, self.origin_id)

    @cached_property
    def named_origin_routes(self) -> DataFrame:
        """:attr:`origin_routes` joined with route names."""
        return coverage.attach_route_names(
            self.origin_routes, self.inputs.gtfs("routes")
        )

    @cached_property
    def route_counts(self) -> DataFrame:
        """The number of the origin's routes in each zone."""
        return coverage.count_routes_per_zone(self.origin_routes)

    @cached_property
    def route_visits(self) -> DataFrame:
        """The number of the origin's routes that pass through each zone, and the number that stop in it."""
        gtfs = self.inputs.gtfs
        return coverage.count_passing_and_stopping_routes(
            self.origin_routes, gtfs("trips"), gtfs("stop_times"), self.stop_zones
        )

    @cached_property
    def route_documents(self) -> DataFrame:
        """The origin's routes with their names, zones and headways."""
        route_zones = coverage.with_zone_ids(
            coverage.nest_zones(self.route_polygons, self.polygons)
        )
        routes = materialize(
            coverage.filter_routes_by_zone(route_zones, self.origin_id), "origin-routes"
        )
        route_headways = headways.nest_headway(
            self.headways_of(self.hourly_departures_of(routes))
        )
        return coverage.route_documents(
            routes,
            self.inputs.gtfs("routes"),
            self.inputs.gtfs("agency"),
            route_headways,
        )

    # Timetables

    def hourly_departures_of(self, routes: DataFrame) -> DataFrame:
        """Compute :attr:`hourly_departures` for ``routes``. Other routes' stop times are filtered out on read."""
        gtfs = self.inputs.gtfs
        route_trips = materialize(
            gtfs("trips").join(routes, ROUTE_KEY, "left_semi"), "route-trips"
        )
        first_departures = schedule.get_first_departures(
            gtfs("stop_times").join(route_trips, TRIP_KEY, "left_semi")
        )
        departures = headways.attach_departure(
            route_trips, first_departures, gtfs("trips")
        )
        return headways.count_hourly_departures(
            departures, gtfs("calendar"), self.weekday
        )

    def headways_of(self, hourly_departures: DataFrame) -> DataFrame:
        """Compute peak and off-peak headways per route and direction from hourly departures."""
        return headways.flag_representative_direction(
            headways.compute_period_headway(hourly_departures, self.peak_hours)
        )

    @cached_property
    def departures(self) -> DataFrame:
        """Scheduled trips with their route, direction and departure hour."""
        first_departures = schedule.get_first_departures(self.inputs.gtfs("stop_times"))
        return headways.attach_departure(self.inputs.gtfs("trips"), first_departures)

    @cached_property
    def hourly_departures(self) -> DataFrame:
        """Weekday departure counts per route, direction and hour."""
        return headways.count_hourly_departures(
            self.departures, self.inputs.gtfs("calendar"), self.weekday
        )

    @cached_property
    def direction_headways(self) -> DataFrame:
        """Headways for every route and direction."""
        return self.headways_of(self.hourly_departures)

    @cached_property
    def route_headways(self) -> DataFrame:
        """Headways for each route's representative direction."""
        return headways.nest_headway(self.direction_headways)

    @cached_property
    def weekday_calls(self) -> DataFrame:
        """Stop times of weekday trips, excluding untimed stops."""
        gtfs = self.inputs.gtfs
        return schedule.get_stop_times_for_weekday(
            gtfs("stop_times"), gtfs("trips"), gtfs("calendar"), self.weekday
        )

    # Transit gap analysis

    def real_gaps(
        self, totals: DataFrame, zone_id_col: str = "do_location_id"
    ) -> DataFrame:
        """Filter ``totals`` to transit gaps, excluding pseudo-zones, and add the zone name and borough."""
        named_totals = demand.attach_zone_names(totals, self.lookup, zone_id_col)
        classified_df = gaps.classify_zones(
            named_totals, self.route_counts, self.station_coverage, zone_id_col
        )
        return gaps.exclude_pseudo_zones(gaps.filter_transit_gap(classified_df)).select(
            *named_totals.columns
        )

    @cached_property
    def gap_trips(self) -> DataFrame:
        """Valid trips between the origin and a transit gap in either direction, excluding pseudo-zones."""
        unserved_zones = self.real_gaps(
            gaps.aggregate_two_way_demand(self.valid_trips, self.origin_id),
            "location_id",
        )
        other_zone_id = F.expr(
            f"if(pu_location_id = {self.origin_id}, do_location_id, pu_location_id)"
        )
        two_way_trips = self.city_trips.filter(
            f"pu_location_id = {self.origin_id} OR do_location_id = {self.origin_id}"
        )
        return two_way_trips.join(
            materialize(unserved_zones, "gaps"),
            other_zone_id == F.col("location_id"),
            "left_semi",
        )

    @cached_property
    def transit_status(self) -> DataFrame:
        """The origin's destinations with their demand, coverage and classification."""
        destinations, route_counts = self._side_by_side("demand", "route_counts")
        return gaps.classify_zones(
            destinations.select(*gaps.DEMAND_COLUMNS),
            route_counts,
            self.station_coverage,
        )

    @cached_property
    def bus_status(self) -> DataFrame:
        """The origin's destinations with their demand and bus coverage. Subway stations are ignored."""
        return gaps.classify_by_bus(self.demand, self.route_counts)

    @cached_property
    def gap_zones(self) -> DataFrame:
        """``location_id, zone, trip_count, x, y`` for the transit gaps that have demand and a centroid."""
        unserved_zones = gaps.filter_transit_gap(self.transit_status)
        return unserved_zones.selectExpr(
            "do_location_id AS location_id", "zone", "trip_count"
        ).join(self.centroids, "location_id")
