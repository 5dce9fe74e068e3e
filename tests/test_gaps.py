"""Tests for transit gap classification, rankings, summaries, maps and service proposals."""

from __future__ import annotations

import json
import math
import random
from datetime import date
from itertools import groupby, pairwise, permutations

import pytest

from ridegap.functions.labels import TRANSIT_STATUSES
from ridegap.jobs import candidates, maps
from ridegap.operators import gaps, planning, route_design
from ridegap.plans import proposals
from tests.builders import box, polygons, table, trips
from tests.comparison import assert_rows, fetch_sql_rows

DEMAND_SCHEMA = """
    do_location_id bigint, zone string, borough string, trip_count bigint, avg_fare double, avg_distance_mi double"""
STATIONS_SCHEMA = "location_id bigint, has_subway boolean, station_count bigint"
GAP_ZONES_SCHEMA = (
    "location_id bigint, trip_count bigint, x double, y double, zone string"
)


def run_classify_zones(spark, demand: list[tuple], bus=(), subway=()):
    route_counts_df = table(
        spark, "location_id bigint, bus_route_count bigint", [(zone, 2) for zone in bus]
    )
    stations_df = table(spark, STATIONS_SCHEMA, [(zone, True, 3) for zone in subway])
    return gaps.classify_zones(
        table(spark, DEMAND_SCHEMA, demand), route_counts_df, stations_df
    )


def test_transit_and_bus_gap_rankings_filter_pseudo_zones_at_different_steps(spark):
    names = ["Outside of NYC", None, "n/a", "N/A ", *map(str, range(16))]
    status_df = run_classify_zones(
        spark,
        [(zone, name, None, 100 - zone // 2, 1.0) for zone, name in enumerate(names)],
    )
    rank_cols = ["demand_rank", "do_location_id"]
    assert_rows(
        gaps.get_top_transit_gaps(status_df).select(*rank_cols),
        [(zone, zone) for zone in range(1, 16)],
    )
    assert_rows(
        gaps.get_top_bus_gaps(status_df).select(*rank_cols),
        [(zone, zone) for zone in range(1, 15)],
    )


def test_including_subway_coverage_drops_and_adds_candidates(spark):
    status_df = run_classify_zones(
        spark, [(zone, str(zone), None, 10 - zone) for zone in range(1, 5)], subway=[1]
    )
    assert_rows(
        gaps.compare_candidate_lists(status_df, top_n=2).drop("zone", "trip_count"),
        [(1, 3, 1, None, "dropped"), (2, 0, 2, 1, "kept"), (3, 0, None, 2, "added")],
    )


def test_hidden_gaps_are_zones_with_only_nonstopping_bus_routes(spark):
    demand_df = table(
        spark, DEMAND_SCHEMA, [(zone, str(zone), None, zone) for zone in range(1, 6)]
    )
    schema = "location_id bigint, passing_routes bigint, stopping_routes bigint"
    route_counts_df = table(spark, schema, [(1, 2, 0), (2, 2, 1), (3, 1, 0), (4, 1, 0)])
    hidden_gaps_df = gaps.find_hidden_gaps(
        demand_df, route_counts_df, table(spark, STATIONS_SCHEMA, [(3, True, 1)])
    )
    assert_rows(
        hidden_gaps_df.select("demand_rank", "do_location_id", "bus_route_count"),
        [(1, 4, 1), (2, 1, 2)],
    )


def test_summary_uses_unweighted_means_and_counts_only_named_zones(spark):
    demand = [
        (1, "N/A", None, 1, 10.0),
        (2, None, None, 9, 20.0),
        (3, "c", None, 50, 5.0),
        (4, "d", None, 2, 7.0),
    ]
    summary_df = gaps.summarize_by(
        run_classify_zones(spark, demand, bus=[3, 4], subway=[4]), "transit_status"
    )
    assert summary_df.collect() == [
        ("bus_only", 1, 50, 5.0),
        ("gap", 1, 10, 15.0),
        ("bus_and_subway", 1, 2, 7.0),
    ]


def test_pivot_includes_all_statuses_and_excludes_null_borough(spark):
    status_df = run_classify_zones(
        spark, [(1, "a", "N/A", 4), (2, "b", "N/A", 5), (3, "c", None, 6)], subway=[2]
    )
    assert_rows(
        gaps.pivot_by_borough(status_df, "transit_status", TRANSIT_STATUSES),
        [("N/A", 0, 0, 5, 4)],
    )


def test_candidate_summary_formatting(spark):
    status_df = run_classify_zones(
        spark, [(1, "Old Wharf", "Town", 24086, 50.996), (7, None, None, 12, 8.0)]
    )
    assert [
        row.summary
        for row in candidates.summarize_candidates(
            gaps.get_top_transit_gaps(status_df)
        ).collect()
    ] == [
        "Old Wharf (Town): 24,086 trips, mean fare $51.00, 0 bus routes",
        "zone 7 (no borough): 12 trips, mean fare $8.00, 0 bus routes",
    ]
    assert (
        candidates.summarize_candidates(gaps.get_top_bus_gaps(status_df))
        .first()
        .summary.endswith("$51.00")
    )


def test_previous_rank_uses_only_previous_calendar_month(spark):
    rows = [
        (date(2024, 12, 1), 1, 5),
        (date(2025, 1, 1), 1, 5),
        (date(2025, 1, 1), 2, 9),
        (date(2025, 3, 1), 1, 5),
    ]
    monthly_df = table(
        spark,
        "pickup_month date, do_location_id bigint, trip_count bigint, zone string",
        rows,
    )
    ranked_df = gaps.rank_by_month(monthly_df).select(
        "do_location_id", "demand_rank", "previous_rank", "months_listed"
    )
    assert_rows(
        ranked_df, [(1, 1, None, 3), (1, 2, 1, 3), (2, 1, None, 1), (1, 1, None, 3)]
    )


def test_weekly_profile_has_zero_counts_when_pickup_times_are_null(spark):
    trips_df = trips(spark, "pickup_datetime", [(None,)])
    assert_rows(
        gaps.build_weekly_profile(trips_df, trips_df).select(
            "trip_count", "trip_share"
        ),
        [(0, None)] * 168,
    )


def test_map_includes_zones_without_trips_and_warns_on_missing_origin(
    spark, tmp_path, caplog
):
    polygons_df = polygons(
        spark,
        [
            (zone, [[box(984250, zone * 1000, 985250, zone * 1000 + 1000)]])
            for zone in (1, 2, 3)
        ],
    )
    demand_df = table(
        spark,
        DEMAND_SCHEMA,
        [(2, "b", None, 5), (3, "c", None, 10), (99, "off the map", None, 1000)],
    )
    routes_df = table(
        spark,
        "gtfs_source string, route_id string, route_name string, location_ids array<bigint>",
        [("a", "r", "Ré", [2, 3]), ("a", "short", "S", [3])],
    )
    features_df = maps.write_map_layers(
        polygons_df,
        demand_df,
        routes_df,
        table(spark, STATIONS_SCHEMA, [(1, True, 2)]),
        132,
        str(tmp_path),
    )
    assert_rows(
        features_df.select("layer", "feature_id", "status", "weight"),
        [
            ("zone", "1", "subway_only", None),
            ("zone", "2", "bus_only", None),
            ("zone", "3", "bus_only", None),
        ]
        + [("demand", "2", "bus_only", 400.0), ("demand", "3", "bus_only", 800.0)]
        + [("station", "1", "subway_only", 50.0), ("route", "a::r", None, None)],
    )
    assert "zone 132, has no polygon" in caplog.text

    written_features = [
        json.loads(line)
        for part in tmp_path.glob("*/part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    geometries = {
        (feature["properties"]["layer"], feature["id"]): feature["geometry"]
        for feature in written_features
    }
    assert len(geometries) == 7
    assert geometries["route", "a::r"] == {
        "type": "LineString",
        "coordinates": [
            geometries["demand", "2"]["coordinates"],
            geometries["demand", "3"]["coordinates"],
        ],
    }
    assert geometries["zone", "1"]["coordinates"][0][0][0] == pytest.approx(
        [-74, 40.1694], abs=1e-4
    )


def test_contiguous_regions_require_shared_edge_between_gap_zones(spark):
    polygon_rows = [
        *[(1, [[box(0, 0, 1, 1)]]), (2, [[box(1, 0, 2, 1)]]), (3, [[box(2, 1, 3, 2)]])],
        *[(4, [[box(3, 1, 4, 2)]]), (5, [[box(4, 1, 5, 2)]])],
        *[(6, [[box(10, 0, 13, 3), box(11, 1, 12, 2)]]), (7, [[box(11, 1, 12, 2)]])],
    ]
    gap_zones_df = table(
        spark, GAP_ZONES_SCHEMA, [(zone, 10) for zone in (1, 2, 3, 5, 6, 7)]
    )
    regions_df = planning.find_contiguous_regions(
        gap_zones_df, polygons(spark, polygon_rows)
    )
    assert_rows(
        regions_df,
        [(1, [1, 2], 2, 20), (3, [3], 1, 10), (5, [5], 1, 10), (6, [6, 7], 2, 20)],
    )


def test_covered_zone_remains_eligible_as_stop_site(spark):
    zones_df = table(
        spark,
        GAP_ZONES_SCHEMA,
        [(1, 9, 0, 0), (2, 9, 10, 0), (3, 1, 20, 0), (4, 1, 30, 0)],
    )
    assert_rows(
        planning.select_stop_sites(zones_df, reach_ft=10),
        [(1, 2, 3, 19, 0.95), (2, 3, 1, 1, 1.0)],
    )


def test_stop_selection_matches_reference_greedy_search(spark, city_dir):
    zones = fetch_sql_rows(city_dir, "SELECT * FROM gap_zones ORDER BY location_id")

    def sum_trips(zone_rows):
        return sum(zone["trip_count"] for zone in zone_rows)

    def get_unserved_in_range(site):
        return [
            zone
            for zone in unserved
            if math.hypot(zone["x"] - site["x"], zone["y"] - site["y"]) <= 7920
        ]

    unserved, expected = zones, []
    while unserved and len(expected) < 10:
        site = max(zones, key=lambda site: sum_trips(get_unserved_in_range(site)))
        served = get_unserved_in_range(site)
        unserved = [zone for zone in unserved if zone not in served]
        served_share = 1 - sum_trips(unserved) / sum_trips(zones)
        expected.append(
            (
                len(expected) + 1,
                site["location_id"],
                len(served),
                sum_trips(served),
                served_share,
            )
        )
    assert_rows(proposals.new_stop_selection(spark, city_dir), expected)


def test_route_includes_intermediate_zones_and_defers_remaining_zones_to_next_route(
    spark,
):
    zones_df = table(
        spark,
        GAP_ZONES_SCHEMA,
        [
            (1, 100, 8, 0),
            (2, 1, 4, 0),
            (3, 50, -8, 0),
            (4, 999, 0, 50),
            (132, 77, 0, 0),
        ],
    )
    designer = route_design.RouteDesigner(feet_per_min=1, max_minutes=10)
    routes_df = designer.design(zones_df, 132)
    assert_rows(
        routes_df.select(
            "route_no", "stop_no", "location_id", "cumulative_trips", "elapsed_min"
        ),
        [
            (1, 0, 132, 0, 0.0),
            (1, 1, 2, 1, 5.0),
            (1, 2, 1, 101, 10.0),
            (2, 0, 132, 0, 0.0),
            (2, 1, 3, 50, 9.0),
        ],
    )
    assert designer.design(zones_df, origin_id=99).isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_first_route_is_within_ten_percent_of_brute_force_optimum(spark, seed):
    rng = random.Random(seed)
    origin = (132, 0, 0, 0)
    zones = [
        (zone, rng.randint(1, 100), rng.uniform(-20, 20), rng.uniform(-20, 20))
        for zone in range(8)
    ]
    optimal_trips = max(
        sum(stop[1] for stop in stops)
        for num_stops in range(len(zones) + 1)
        for stops in permutations(zones, num_stops)
        if sum(math.dist(a[2:], b[2:]) + 1 for a, b in pairwise([origin, *stops])) <= 50
    )
    designer = route_design.RouteDesigner(feet_per_min=1, max_routes=1, max_minutes=50)
    route = designer.design(
        table(spark, GAP_ZONES_SCHEMA, [origin, *zones]), 132
    ).collect()
    assert (
        0.9 * optimal_trips <= sum(stop.trip_count for stop in route) <= optimal_trips
    )


def test_snaps_to_nearest_stop_in_same_zone_when_available(spark):
    zones_df = table(spark, GAP_ZONES_SCHEMA, [(1, 5, 0, 0), (2, 5, 2, 0)])
    schema = (
        "location_id bigint, gtfs_source string, stop_id string, x double, y double"
    )
    stops_df = table(
        spark,
        schema,
        [(1, "a", "far", -9, 0), (1, "b", "near", 0, 3), (7, "a", "next door", 0, 1)],
    )
    sites_df = route_design.snap_to_existing_stops(zones_df, stops_df)
    assert_rows(
        sites_df.select("location_id", "stop_id", "x", "y"),
        [(1, "near", 0.0, 3.0), (2, None, 2.0, 0.0)],
    )


def test_designed_routes_respect_time_limit_and_do_not_repeat_gap_zones(
    spark, city_dir
):
    trips_by_zone = {
        row["location_id"]: row["trip_count"]
        for row in fetch_sql_rows(city_dir, "SELECT * FROM gap_zones")
    }
    rows = sorted(proposals.new_route_design(spark, city_dir).collect())
    served_zone_ids = [row.location_id for row in rows if row.stop_no > 0]
    assert len(served_zone_ids) == len(set(served_zone_ids)) > 3
    for _, (start, *stops) in groupby(rows, lambda row: row.route_no):
        assert (start.location_id, start.elapsed_min) == (132, 0)
        assert all(
            a.elapsed_min < b.elapsed_min <= 75 for a, b in pairwise([start, *stops])
        )
        assert stops[-1].cumulative_trips == sum(
            trips_by_zone[stop.location_id] for stop in stops
        )
        assert stops[-1].path == [(stop.x, stop.y) for stop in (start, *stops)]


def test_best_route_can_start_with_low_demand_zone(spark):
    high_demand = [
        (zone, 20, 18.9 * math.cos(zone / 3), 18.9 * math.sin(zone / 3))
        for zone in range(14)
    ]
    low_demand = [(zone, 9, 8, -13) for zone in range(20, 24)]
    zones_df = table(
        spark, GAP_ZONES_SCHEMA, [(132, 0, 0, 0), *high_demand, *low_demand]
    )
    route_df = route_design.RouteDesigner(
        feet_per_min=1, max_routes=1, max_minutes=20
    ).design(zones_df, 132)
    assert sorted(stop.location_id for stop in route_df.collect()) == [
        20,
        21,
        22,
        23,
        132,
    ]
