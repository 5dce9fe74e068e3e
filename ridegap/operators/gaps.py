"""Demand versus coverage analysis: transit classification, summaries and ranked candidates for new routes.

A *gap* is a zone that has neither a bus route from the origin nor a subway station.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap import defaults
from ridegap.functions import labels
from ridegap.functions.clock import day_of_week
from ridegap.operators.demand import (
    attach_zone_names,
    compute_destination_stats,
    with_pickup_month,
)
from ridegap.operators.keys import ZONE_PAIR_KEY
from ridegap.operators.network import filter_without_direct_route
from ridegap.operators.ranking import (
    get_top_destinations,
    get_top_destinations_per_group,
    demand_rank,
)

DEMAND_COLUMNS = (
    "do_location_id",
    "zone",
    "borough",
    "trip_count",
    "avg_distance_mi",
    "avg_fare",
)


def attach_bus_coverage(
    zones: DataFrame, route_counts: DataFrame, zone_id: str = "do_location_id"
) -> DataFrame:
    """Add non-null ``has_bus_route`` and ``bus_route_count`` columns."""
    return zones.join(
        route_counts.withColumnRenamed("location_id", zone_id), zone_id, "left"
    ).selectExpr(
        *zones.columns,
        "bus_route_count IS NOT NULL AS has_bus_route",
        "coalesce(bus_route_count, 0) AS bus_route_count",
    )


def attach_subway_coverage(
    zones: DataFrame, stations: DataFrame, zone_id: str = "do_location_id"
) -> DataFrame:
    """Add ``has_subway`` and ``station_count``, defaulting to false and 0 for zones missing from ``stations``."""
    subway = stations.selectExpr(
        f"location_id AS {zone_id}", "has_subway", "station_count"
    )
    return zones.join(subway, zone_id, "left").fillna(
        {"has_subway": False, "station_count": 0}
    )


def classify_zones(
    zones: DataFrame,
    route_counts: DataFrame,
    stations: DataFrame,
    zone_id: str = "do_location_id",
) -> DataFrame:
    """Add bus and subway coverage columns and the derived ``transit_status``."""
    coverage = attach_subway_coverage(
        attach_bus_coverage(zones, route_counts, zone_id), stations, zone_id
    )
    return coverage.withColumn(
        "transit_status",
        labels.classify_transit(F.col("has_bus_route"), F.col("has_subway")),
    )


def classify_by_bus(
    zones: DataFrame, route_counts: DataFrame, zone_id: str = "do_location_id"
) -> DataFrame:
    """Add bus coverage columns and the derived ``bus_coverage`` label."""
    coverage = attach_bus_coverage(zones, route_counts, zone_id)
    return coverage.withColumn(
        "bus_coverage", labels.label_bus_coverage(F.col("has_bus_route"))
    )


def filter_transit_gap(zones: DataFrame) -> DataFrame:
    """Return the zones classified as transit gaps."""
    return zones.filter(F.col("transit_status") == labels.GAP)


def filter_uncovered_by_bus(demand: DataFrame, route_counts: DataFrame) -> DataFrame:
    """Return the destinations with no bus coverage in ``route_counts``."""
    return demand.join(
        route_counts.selectExpr("location_id AS do_location_id"),
        "do_location_id",
        "left_anti",
    )


def exclude_pseudo_zones(
    zones: DataFrame, names: Sequence[str] = defaults.PSEUDO_ZONES
) -> DataFrame:
    """Drop placeholder zones that are not real locations. Zones with a null name are kept."""
    return zones.filter(F.isnull("zone") | ~F.col("zone").isin(*names))


def get_top_transit_gaps(
    zone_status: DataFrame, top_n: int = defaults.TOP_N
) -> DataFrame:
    """Rank the ``top_n`` gaps by trip count. Pseudo-zones are excluded before the limit is applied."""
    top_gaps = get_top_destinations(
        exclude_pseudo_zones(filter_transit_gap(zone_status)), top_n
    )
    return demand_rank(top_gaps).select(
        "demand_rank", *DEMAND_COLUMNS, "bus_route_count"
    )


def get_top_bus_gaps(uncovered: DataFrame, top_n: int = defaults.TOP_N) -> DataFrame:
    """Rank the ``top_n`` destinations by trip count.

    Pseudo-zones are excluded after the limit is applied, so fewer than ``top_n`` rows may be returned.
    """
    return demand_rank(
        exclude_pseudo_zones(get_top_destinations(uncovered, top_n))
    ).select("demand_rank", *DEMAND_COLUMNS)


def compare_candidate_lists(
    zone_status: DataFrame, top_n: int = defaults.TOP_N
) -> DataFrame:
    """Return the zones in the bus-only or final ranking, with both ranks and the ``change`` between them."""
    zones = zone_status.select("do_location_id", "zone", "trip_count", "station_count")
    rankings = {
        "bus_only_rank": get_top_bus_gaps(
            zone_status.filter("NOT has_bus_route"), top_n
        ),
        "final_rank": get_top_transit_gaps(zone_status, top_n),
    }
    for name, ranked in rankings.items():
        zones = zones.join(
            ranked.selectExpr("do_location_id", f"demand_rank AS {name}"),
            "do_location_id",
            "left",
        )
    change = (
        F.when(F.isnull("final_rank"), "dropped")
        .when(F.isnull("bus_only_rank"), "added")
        .otherwise("kept")
    )
    return zones.dropna(how="all", subset=list(rankings)).withColumn("change", change)


def find_hidden_gaps(
    demand: DataFrame, route_counts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Rank destinations that have no subway station and are covered only by buses that do not stop there.

    ``route_counts`` holds each zone's ``passing_routes`` and ``stopping_routes``.
    """
    nonstop_zones = route_counts.filter("stopping_routes = 0").selectExpr(
        "location_id AS do_location_id", "passing_routes AS bus_route_count"
    )
    hidden_gaps = attach_subway_coverage(
        demand.join(nonstop_zones, "do_location_id"), stations
    ).filter("NOT has_subway")
    return demand_rank(exclude_pseudo_zones(hidden_gaps)).select(
        "demand_rank", *DEMAND_COLUMNS, "bus_route_count"
    )


def summarize_by(zones: DataFrame, label_col: str) -> DataFrame:
    """Compute the named zone count, total trips and average fare per class, sorted by trips descending.

    ``avg_fare`` is the unweighted mean of the per-zone averages.
    """
    summary = zones.groupBy(label_col).agg(
        F.count("zone").alias("zone_count"),
        F.sum("trip_count").alias("total_trips"),
        F.avg("avg_fare").alias("avg_fare"),
    )
    return summary.orderBy(F.desc("total_trips"), label_col)


def pivot_by_borough(
    zones: DataFrame, label_col: str, classes: Sequence[str]
) -> DataFrame:
    """Pivot trip counts to one row per borough and one column per class, excluding null boroughs."""
    return (
        zones.filter("borough IS NOT NULL")
        .groupBy("borough")
        .agg(
            *(
                F.sum(
                    F.when(F.col(label_col) == name, F.col("trip_count")).otherwise(0)
                ).alias(name)
                for name in classes
            )
        )
    )


def rank_gaps_per_origin(
    trips: DataFrame,
    polygons: DataFrame,
    lookup: DataFrame,
    routes: DataFrame,
    stations: DataFrame,
    top_n: int = defaults.TOP_N,
) -> DataFrame:
    """Rank the gaps for each origin that has a polygon. ``routes`` holds all routes with their ``location_ids``."""
    origins = polygons.selectExpr("location_id AS pu_location_id").distinct()
    pairs = attach_subway_coverage(
        compute_destination_stats(trips, ZONE_PAIR_KEY).join(origins, "pu_location_id"),
        stations,
    )
    unserved = filter_without_direct_route(pairs.filter("NOT has_subway"), routes)
    ranked = get_top_destinations_per_group(
        exclude_pseudo_zones(attach_zone_names(unserved, lookup)),
        "pu_location_id",
        top_n,
    )
    return ranked.select(
        "pu_location_id",
        "demand_rank",
        "do_location_id",
        "zone",
        "borough",
        "trip_count",
        "avg_fare",
    )


def aggregate_monthly_demand(trips: DataFrame) -> DataFrame:
    """Count trips per destination and calendar month."""
    return (
        with_pickup_month(trips)
        .groupBy("pickup_month", "do_location_id")
        .agg(F.count("*").alias("trip_count"))
    )


def rank_by_month(monthly_gaps: DataFrame, top_n: int = defaults.TOP_N) -> DataFrame:
    """Rank each month's top gaps, with their previous month's rank and the number of months they are ranked in."""
    zone_window = Window.partitionBy("do_location_id").orderBy("pickup_month")
    ranked_last_month = F.lag("pickup_month").over(zone_window) == F.add_months(
        "pickup_month", -1
    )
    return get_top_destinations_per_group(monthly_gaps, "pickup_month", top_n).select(
        "pickup_month",
        "demand_rank",
        "do_location_id",
        "zone",
        "trip_count",
        F.when(ranked_last_month, F.lag("demand_rank").over(zone_window)).alias(
            "previous_rank"
        ),
        F.count("*").over(Window.partitionBy("do_location_id")).alias("months_listed"),
    )


def aggregate_two_way_demand(trips: DataFrame, origin_id: int) -> DataFrame:
    """Aggregate outbound and inbound trips between the origin and each other zone."""
    outbound = F.col("pu_location_id") == origin_id
    inbound = F.col("do_location_id") == origin_id
    other_zone = F.when(outbound, F.col("do_location_id")).otherwise(
        F.col("pu_location_id")
    )
    return (
        trips.filter((outbound & ~inbound) | (inbound & ~outbound))
        .groupBy(other_zone.alias("location_id"))
        .agg(
            F.count_if(outbound).alias("outbound_trips"),
            F.count_if(inbound).alias("inbound_trips"),
            F.count("*").alias("total_trips"),
            F.sum("fare_amount").alias("total_fare"),
        )
    )


def build_weekly_profile(trips: DataFrame, destinations: DataFrame) -> DataFrame:
    """Compute each destination's trip count and trip share for all 168 hours of the week."""
    join_keys = ["do_location_id", "day_of_week", "pickup_hour"]
    counts = trips.groupBy(
        "do_location_id",
        day_of_week("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(F.count("*").alias("trip_count"))
    time_spine = (
        destinations.select("do_location_id")
        .withColumn("day_of_week", F.expr("explode(sequence(1, 7))"))
        .withColumn("pickup_hour", F.expr("explode(sequence(0, 23))"))
    )
    share = F.try_divide(
        "trip_count", F.sum("trip_count").over(Window.partitionBy("do_location_id"))
    )
    return (
        time_spine.join(counts, join_keys, "left")
        .fillna({"trip_count": 0})
        .withColumn("trip_share", share)
    )


def compute_coverage_metrics(
    demand: DataFrame,
    routes: DataFrame,
    stations: DataFrame,
    polygons: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Return a single row of control totals for a study's results, with 0 for empty inputs."""
    destinations = demand.selectExpr(
        "do_location_id AS location_id", "true AS has_demand"
    )
    metric_dfs = [
        demand.selectExpr(
            "count(*) AS destination_count", "sum(trip_count) AS trip_count"
        ),
        routes.selectExpr("count(*) AS route_count"),
        routes.selectExpr("explode(location_ids) AS id").selectExpr(
            "count(DISTINCT id) AS bus_zone_count"
        ),
        stations.selectExpr(
            "count(*) AS listed_zone_count",
            "count_if(has_subway) AS subway_zone_count",
            "sum(station_count) AS station_count",
        ),
        polygons.join(destinations, "location_id", "left").selectExpr(
            "count(*) AS polygon_count", "count(has_demand) AS matched_polygon_count"
        ),
        candidates.selectExpr("count(*) AS candidate_count"),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )
