"""Service planning: find contiguous unserved regions and select sites for new stops.

``gap_zones`` has one row per unserved zone, with columns ``location_id, zone, trip_count, x, y``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.constants import array_literal
from ridegap.operators import proximity
from ridegap.operators.graph import attach_component
from ridegap.operators.zones import build_adjacency_links
from ridegap.workspace import materialize

# A new stop covers the zones whose centroid is within 1.5 miles.
STOP_REACH_FT = 7920.0


def find_contiguous_regions(gap_zones: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return one row per connected component of gap zones, where zones sharing a border are adjacent."""
    zones = materialize(gap_zones, "gap-zones")
    links = build_adjacency_links(polygons.join(zones, "location_id", "left_semi"))
    regions = (
        attach_component(zones, "location_id", links)
        .groupBy("component")
        .agg(
            F.min("location_id").alias("region_id"),
            F.sort_array(F.collect_list("location_id")).alias("location_ids"),
            F.count("*").alias("zone_count"),
            F.sum("trip_count").alias("total_trips"),
        )
    )
    return regions.drop("component")


def select_stop_sites(
    gap_zones: DataFrame, max_sites: int = 10, reach_ft: float = STOP_REACH_FT
) -> DataFrame:
    """Select gap zones as stop sites using greedy maximum coverage.

    Each iteration runs one aggregation to find the site that covers the most unserved trips, and
    collects only that row to the driver.
    """
    zones = materialize(gap_zones, "gap-zones")
    zone_site_pairs = proximity.join_within(
        zones.selectExpr("location_id AS served_id", "trip_count", "x", "y"),
        zones.selectExpr("location_id AS site", "x", "y"),
        reach_ft,
    )
    sites_by_zone = materialize(
        zone_site_pairs.groupBy("served_id", "trip_count").agg(
            F.collect_list("site").alias("sites")
        ),
        "sites",
    )

    selected_ids: list[int] = []
    while len(selected_ids) < max_sites:
        unserved = sites_by_zone.filter(
            ~F.arrays_overlap("sites", array_literal(selected_ids, "array<bigint>"))
        )
        gains = (
            unserved.withColumn("site", F.explode("sites"))
            .groupBy("site")
            .agg(F.sum("trip_count").alias("gain"))
        )
        best = gains.orderBy(F.desc("gain"), "site").first()
        if best is None:
            break
        selected_ids.append(best.site)

    selected_sites = array_literal(selected_ids, "array<bigint>")
    first_covering_site = F.get(
        F.filter(selected_sites, lambda site: F.array_contains("sites", site)), 0
    )
    totals = sites_by_zone.groupBy(first_covering_site.alias("location_id")).agg(
        F.count("*").alias("new_zone_count"), F.sum("trip_count").alias("new_trips")
    )
    cumulative_share_expr = (
        "sum(new_trips) OVER (ORDER BY pick_no NULLS LAST) / sum(new_trips) OVER ()"
    )
    return (
        totals.select(
            F.array_position(selected_sites, F.col("location_id")).alias("pick_no"), "*"
        )
        .withColumn("cumulative_share", F.expr(cumulative_share_expr))
        .filter("pick_no IS NOT NULL")
    )
