"""Bus and subway network coverage analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.jobs import bus, subway
from ridegap.operators import (
    alternatives,
    coverage,
    layers,
    network,
    schedule,
    sketches,
    stops,
    trips,
)
from ridegap.sources.route_json import scan_route_json, write_route_json
from ridegap.study import Study
from ridegap.workspace import materialize, create_scratch_folder

_DEPARTURE_TIME_SECONDS = 8 * 3600


def route_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per bus route intersecting the airport zone, with its names, zones and headways."""
    return bus.publish(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "routes")
    )


def station_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subway stations for every zone in the lookup table."""
    return subway.publish(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "stations")
    )


def zone_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the airport routes serving each zone from the stored route JSON documents."""
    routes_dir = create_scratch_folder(spark, "routes")
    write_route_json(Study.of_tables(spark, data_dir).route_documents, routes_dir)
    return coverage.summarize_zone_service(scan_route_json(spark, routes_dir))


def stop_based_bus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the airport routes that pass through each zone with those that stop there."""
    return Study.of_tables(spark, data_dir).route_visits


def approx_zone_bus_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the bus trips and stops serving each zone."""
    study = Study.of_tables(spark, data_dir)
    return sketches.estimate_zone_service(
        study.inputs.gtfs("stop_times"), study.stop_zones
    )


def direct_bus_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone pairs connected by a direct route, with the route count and shortest peak headway."""
    study = Study.of_tables(spark, data_dir)
    return network.summarize_link_service(study.routes, study.route_headways)


def route_parallel_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's potential ridership from the taxi trips that start and end along it."""
    study = Study.of_tables(spark, data_dir)
    return network.compute_route_corridor_demand(study.routes, study.valid_trips)


def hourly_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport taxi demand with airport bus service by zone and hour to find unserved hours."""
    study = Study.of_tables(spark, data_dir)
    routes_df = materialize(study.origin_routes, "origin-routes")
    departures_df = materialize(study.hourly_departures_of(routes_df), "hours")
    return network.compare_demand_and_supply(
        study.origin_trips, routes_df, departures_df, study.headways_of(departures_df)
    )


def taxi_bus_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare taxi and scheduled bus travel times, in minutes, from the airport to each destination."""
    study = Study.of_tables(spark, data_dir)
    stop_times_df = schedule.parse_stop_times(study.inputs.gtfs("stop_times"))
    bus_times_df = network.compute_bus_travel_times(
        stop_times_df, study.stop_zones, study.origin_id
    )
    return network.compare_travel_times(
        trips.filter_plausible_durations(study.origin_trips), bus_times_df
    )


def taxi_trip_bus_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxi trips per zone pair with a direct bus within 30 minutes, and those where the bus was faster."""
    study = Study.of_tables(spark, data_dir)
    gtfs = study.inputs.gtfs
    legs_df = alternatives.build_direct_legs(
        schedule.parse_stop_times(gtfs("stop_times")), study.stop_zones, gtfs("trips")
    )
    return alternatives.match_rides(
        trips.filter_plausible_durations(study.city_trips), legs_df, gtfs("calendar")
    )


def fewest_bus_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum bus ride count and the taxi trip count from the airport to each lookup zone."""
    study = Study.of_tables(spark, data_dir)
    zones_df = study.lookup.join(
        network.compute_min_ride_counts(study.routes, study.origin_id),
        "location_id",
        "left",
    )
    zone_demand_df = layers.attach_demand_to_zones(zones_df, study.demand)
    return zone_demand_df.selectExpr(
        "location_id", "zone", "ride_count", "trip_count AS taxi_trips"
    )


def earliest_bus_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest bus arrival in each zone when leaving the airport at 08:00 on a Monday."""
    study = Study.of_tables(spark, data_dir)
    return network.compute_earliest_arrivals(
        study.weekday_calls, study.stop_zones, study.origin_id, _DEPARTURE_TIME_SECONDS
    )


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bus stops into connected components to find services disconnected from the airport."""
    study = Study.of_tables(spark, data_dir)
    stop_times_df = study.inputs.gtfs("stop_times")
    origin_stops_df = study.stop_zones.filter(F.col("location_id") == study.origin_id)
    return network.find_stop_components(
        stops.filter_served_stops(study.stop_points, stop_times_df),
        stop_times_df,
        origin_stops_df,
    )
