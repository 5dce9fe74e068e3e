"""Bus network analysis: zone connectivity, travel times and comparisons with taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.clock import day_of_week
from ridegap.operators import proximity
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.coverage import unnest_zones
from ridegap.operators.demand import compute_destination_stats
from ridegap.operators.graph import attach_component, compute_shortest_path_costs
from ridegap.operators.keys import (
    DIRECTION_KEY,
    ROUTE_KEY,
    STOP_KEY,
    TRIP_KEY,
    ZONE_PAIR_KEY,
)
from ridegap.workspace import materialize

# Maximum distance in feet between stops that count as a single transfer point.
INTERCHANGE_FT = 150.0

# Connect each stop time to the 1st, 2nd, 4th and 8th after it. Longer rides chain these connections.
_RIDE_LENGTHS = (1, 2, 4, 8)


def filter_without_direct_route(zone_pairs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the rows with no direct route between their pickup and drop-off zones.

    Each route's zones are encoded as a bitmap of 64-bit words. The zones reachable from a zone are
    the bitwise OR of its routes' bitmaps, which avoids enumerating the zone pairs of each route.
    """
    bitmask_expr = "aggregate(filter(location_ids, id -> id >> 6 = word), 0L, (so_far, id) -> so_far | 1L << int(id & 63))"
    reachability = (
        routes.withColumn(
            "word",
            F.expr("explode(array_distinct(transform(location_ids, id -> id >> 6)))"),
        )
        .withColumn("bits", F.expr(bitmask_expr))
        .transform(unnest_zones)
        .groupBy("location_id", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    is_reachable = "location_id = pu_location_id AND word = do_location_id >> 6 AND getbit(bits, do_location_id & 63) = 1"
    return zone_pairs.join(reachability, F.expr(is_reachable), "left_anti")


def summarize_link_service(routes: DataFrame, headways: DataFrame) -> DataFrame:
    """Compute route count, feed count and best peak headway per ordered pair of directly connected zones.

    Self-pairs are included. Links per route are bounded by the number of zones, regardless of data
    volume. Routes with the same feed and zones are pre-aggregated, and links are computed in one
    direction and mirrored at the end.
    """
    agg_exprs = [F.sum("route_count").alias("route_count"), F.min("peak").alias("peak")]
    return (
        routes.join(headways, ROUTE_KEY, "left")
        .selectExpr(
            "gtfs_source", "location_ids", "1 AS route_count", "headway_min.peak"
        )
        .groupBy("gtfs_source", "location_ids")
        .agg(*agg_exprs)
        .selectExpr("*", "posexplode(location_ids) AS (place, low)")
        .selectExpr(
            "*", "explode(slice(location_ids, place + 1, size(location_ids))) AS high"
        )
        .groupBy("gtfs_source", "low", "high")
        .agg(*agg_exprs)
        .groupBy("low", "high")
        .agg(*agg_exprs, F.count("*").alias("feed_count"))
        .withColumn(
            "from_location_id", F.expr("explode(array_distinct(array(low, high)))")
        )
        .selectExpr(
            "from_location_id",
            "if(from_location_id = low, high, low) AS to_location_id",
            "route_count",
            "feed_count",
            "peak AS best_peak_headway_min",
        )
    )


def compute_route_corridor_demand(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate, per route, the taxi trips between any two different zones it covers.

    Trips are pre-aggregated by zone pair to avoid joining individual trips to routes.
    """
    flows = materialize(
        compute_destination_stats(
            trips.filter("pu_location_id != do_location_id"), ZONE_PAIR_KEY
        ),
        "flows",
    )
    join_condition = F.expr(
        "location_id = pu_location_id AND array_contains(location_ids, do_location_id)"
    )
    return (
        unnest_zones(routes)
        .join(flows, join_condition, "left")
        .groupBy(*ROUTE_KEY, F.size("location_ids").cast("bigint").alias("zone_count"))
        .agg(
            F.expr("coalesce(sum(trip_count), 0)").alias("trip_count"),
            F.expr("coalesce(sum(total_fare), 0)").alias("total_fare"),
            F.expr("sum(total_distance_mi) / sum(trip_count)").alias("avg_distance_mi"),
        )
    )


def compare_demand_and_supply(
    trips: DataFrame, routes: DataFrame, hourly_counts: DataFrame, directions: DataFrame
) -> DataFrame:
    """Compare weekday taxi trips with the routes' bus departures, per destination and hour of day."""
    taxi_demand = trips.filter(day_of_week("pickup_datetime") <= 5).selectExpr(
        "do_location_id AS location_id",
        "hour(pickup_datetime) AS hour_of_day",
        "1 AS taxis",
        "0 AS buses",
    )
    bus_supply = (
        hourly_counts.filter("departure_hour IS NOT NULL")
        .join(directions.filter("is_representative"), DIRECTION_KEY, "left_semi")
        .join(routes, ROUTE_KEY)
        .transform(unnest_zones)
        .selectExpr(
            "location_id",
            "departure_hour AS hour_of_day",
            "0 AS taxis",
            "departure_count AS buses",
        )
    )
    return (
        taxi_demand.unionByName(bus_supply)
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.sum("taxis").alias("taxi_trips"),
            F.sum("buses").alias("bus_departures"),
            F.expr("try_divide(60D, sum(buses))").alias("combined_headway_min"),
        )
    )


def compute_bus_travel_times(
    stop_times: DataFrame, stop_zones: DataFrame, origin_id: int
) -> DataFrame:
    """Count the bus trips from the origin to each zone and average their shortest ride times.

    Only trips that stop in the origin zone are included. Their stop times are deduplicated by zone
    and second, so rows per trip are bounded by the number of zones and distinct times.
    """
    zone_lookup = materialize(stop_zones.select(*STOP_KEY, "location_id"), "stop-zones")
    origin_stop_times = stop_times.join(
        zone_lookup.filter(F.col("location_id") == origin_id), STOP_KEY, "left_semi"
    )
    trip_stop_times = skew_safe_join(
        stop_times,
        materialize(origin_stop_times.select(*TRIP_KEY).distinct(), "trips"),
        TRIP_KEY,
        "left_semi",
    )
    zone_visits = (
        skew_safe_join(trip_stop_times, zone_lookup, STOP_KEY)
        .select(*TRIP_KEY, "location_id", "second")
        .distinct()
    )

    preceding_window = (
        Window.partitionBy(*TRIP_KEY)
        .orderBy("second")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_origin_departure = F.max(
        F.when(F.col("location_id") == origin_id, F.col("second"))
    ).over(preceding_window)
    return (
        zone_visits.withColumn("ride_seconds", F.col("second") - last_origin_departure)
        .filter("ride_seconds IS NOT NULL")
        .groupBy(*TRIP_KEY, "location_id")
        .agg(F.min("ride_seconds").alias("ride_seconds"))
        .groupBy(F.col("location_id").alias("do_location_id"))
        .agg(
            F.count("*").alias("bus_trips"),
            (F.avg("ride_seconds") / 60).alias("avg_bus_min"),
        )
    )


def compare_travel_times(taxi_trips: DataFrame, bus_times: DataFrame) -> DataFrame:
    """Compare mean taxi and bus travel minutes per taxi destination, excluding trips within a single zone."""
    taxi_times = (
        taxi_trips.filter("pu_location_id != do_location_id")
        .groupBy("do_location_id")
        .agg(
            F.count("*").alias("taxi_trips"),
            F.avg("duration_min").alias("avg_taxi_min"),
        )
    )
    travel_times = taxi_times.join(bus_times, "do_location_id", "left").fillna(
        {"bus_trips": 0}
    )
    return travel_times.withColumn("time_ratio", F.expr("avg_bus_min / avg_taxi_min"))


def compute_min_ride_counts(routes: DataFrame, origin_id: int) -> DataFrame:
    """Compute ``ride_count``, the minimum number of bus rides from the origin to each reachable zone.

    The search traverses the bipartite graph of zones and routes to avoid enumerating zone pairs.
    """
    zone_sets = materialize(routes.select("location_ids").distinct(), "zone-sets")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        reachable_routes = (
            unnest_zones(zone_sets)
            .join(frontier, "location_id")
            .groupBy("location_ids")
        )
        return unnest_zones(
            reachable_routes.agg((F.min("cost") + 1).alias("cost"))
        ).drop("location_ids")

    return compute_shortest_path_costs(
        routes.sparkSession, origin_id, 0, expand_frontier
    ).withColumnRenamed("cost", "ride_count")


def build_zone_connections(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Build the scheduled connections between zones: ``location_id, departs, to_location_id, arrives``.

    Transfer time is assumed to be zero, so staying on a bus is equivalent to reboarding and trip ids
    can be dropped. Output size is bounded by the number of zones and distinct times, regardless of
    the number of feeds.
    """
    zone_visits = skew_safe_join(
        stop_times,
        materialize(stop_zones.select(*STOP_KEY, "location_id"), "stop-zones"),
        STOP_KEY,
    )
    stop_events = zone_visits.groupBy(*TRIP_KEY, "second").agg(
        F.collect_set("location_id").alias("location_ids")
    )
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("second")
    stop_event = F.struct("second", "location_ids")
    return (
        stop_events.withColumn(
            "later_moments",
            F.array(*(F.lead(stop_event, n).over(trip_window) for n in _RIDE_LENGTHS)),
        )
        .withColumn("later", F.explode("later_moments"))
        .withColumn("to_location_id", F.explode("later.location_ids"))
        .transform(unnest_zones)
        .filter("location_id != to_location_id")
        .groupBy("location_id", F.col("second").alias("departs"), "to_location_id")
        .agg(F.min("later.second").alias("arrives"))
    )


def compute_earliest_arrivals(
    stop_times: DataFrame, stop_zones: DataFrame, origin_id: int, start_second: int
) -> DataFrame:
    """Compute the earliest arrival in each zone, leaving the origin at ``start_second`` with unlimited transfers."""
    upcoming_stop_times = stop_times.filter(F.col("second") >= start_second)
    connections = materialize(
        build_zone_connections(upcoming_stop_times, stop_zones), "connections"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        feasible_connections = connections.join(frontier, "location_id").filter(
            "departs >= cost"
        )
        return feasible_connections.selectExpr(
            "to_location_id AS location_id", "arrives AS cost"
        )

    return compute_shortest_path_costs(
        stop_times.sparkSession, origin_id, start_second, expand_frontier
    ).select(
        "location_id",
        F.col("cost").alias("arrival_second"),
        ((F.col("cost") - start_second) / 60).alias("travel_min"),
    )


def find_stop_components(
    points: DataFrame,
    stop_times: DataFrame,
    origin_stops: DataFrame,
    interchange_ft: float = INTERCHANGE_FT,
) -> DataFrame:
    """Find each stop's connected component, where shared trips and walking transfers link stops."""
    stops, walk_links = proximity.condense_proximity_graph(
        materialize(points.select(*STOP_KEY, "x", "y"), "stops"), interchange_ft
    )
    stops = materialize(stops.drop("x", "y"), "stop-nodes")

    trip_nodes = skew_safe_join(stop_times, stops, STOP_KEY).select(*TRIP_KEY, "node")
    hub_nodes = trip_nodes.groupBy(*TRIP_KEY).agg(F.min("node").alias("target"))
    trip_links = skew_safe_join(trip_nodes, hub_nodes, TRIP_KEY).selectExpr(
        "node AS source", "target"
    )

    members = attach_component(stops, "node", walk_links.unionByName(trip_links)).join(
        origin_stops.select(*STOP_KEY, F.lit(True).alias("at_origin")), STOP_KEY, "left"
    )
    members = materialize(
        members.select(*STOP_KEY, "component", "at_origin"), "members"
    )
    components = members.groupBy("component").agg(
        F.min(F.struct(*STOP_KEY)).alias("least"),
        F.count("*").alias("network_size"),
        (F.count("at_origin") > 0).alias("reaches_origin"),
    )
    return members.join(materialize(components, "networks"), "component").selectExpr(
        *STOP_KEY,
        "least.gtfs_source AS network_source",
        "least.stop_id AS network_stop_id",
        "network_size",
        "reaches_origin",
    )


def attach_nearest_station(
    points: DataFrame, stations: DataFrame, radius: float, **kwargs
) -> DataFrame:
    """Add ``station_source, station_id, distance_ft``. ``kwargs`` are passed to :func:`proximity.attach_nearest`."""
    sites = stations.select("x", "y", F.struct(*STOP_KEY).alias("site"))
    return proximity.attach_nearest(points, sites, radius, **kwargs).selectExpr(
        *points.columns,
        "site.gtfs_source AS station_source",
        "site.stop_id AS station_id",
        "distance_ft",
    )


def compute_station_access(
    centroids: DataFrame, stations: DataFrame, reach_ft: float
) -> DataFrame:
    """Find each zone centroid's nearest station at any distance, and count the stations within ``reach_ft``."""
    stations = materialize(stations.select(*STOP_KEY, "x", "y"), "stations")
    # With only one point per zone, scanning large cells is cheaper than subdividing them.
    nearest = attach_nearest_station(
        centroids, stations, 8 * reach_ft, widen=True, leaf_positions=10_000
    )
    return proximity.count_within(
        nearest, stations, reach_ft, "stations_in_reach"
    ).drop("x", "y")
