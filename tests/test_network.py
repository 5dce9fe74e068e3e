"""Tests for bus network reachability, travel times and corridor demand."""

from __future__ import annotations

import random

from ridegap.operators import network
from tests.builders import table, trips
from tests.comparison import assert_rows

ROUTES_SCHEMA = "gtfs_source string, route_id string, location_ids array<bigint>"


def make_timetable(spark, stop_times: list[tuple]):
    """Build stop-time and stop-zone DataFrames from ``(trip, zone, second)`` tuples, with one stop per zone."""
    stop_time_rows = [
        ("a", str(trip), str(zone), second) for trip, zone, second in stop_times
    ]
    stop_zone_rows = [
        ("a", str(zone), zone) for zone in {zone for _, zone, _ in stop_times}
    ]
    return (
        table(
            spark,
            "gtfs_source string, trip_id string, stop_id string, second bigint",
            stop_time_rows,
        ),
        table(
            spark,
            "gtfs_source string, stop_id string, location_id bigint",
            stop_zone_rows,
        ),
    )


def test_min_ride_counts_handle_long_transfer_chains(spark):
    chain = [("a", str(zone), [zone, zone + 1]) for zone in range(1, 8)]
    routes_df = table(
        spark,
        ROUTES_SCHEMA,
        [*chain, ("b", "express", [1, 3]), ("b", "island", [20, 21])],
    )
    assert_rows(
        network.compute_min_ride_counts(routes_df, 1),
        [(1, 0), (2, 1)] + [(zone, zone - 2) for zone in range(3, 9)],
    )
    assert_rows(network.compute_min_ride_counts(routes_df, 99), [(99, 0)])


def test_earliest_arrivals_match_brute_force_search(spark):
    rng = random.Random(3)
    stop_times = [
        (trip, rng.randrange(25), rng.randrange(trip, trip + 12))
        for trip in range(30)
        for _ in range(6)
    ]
    stop_times += [("slow", 30 + stop, 20 + stop) for stop in range(20)] + [
        ("slow", 0, 19)
    ]
    earliest_by_zone = {0: 5}
    for trip, zone, second in sorted(stop_times, key=lambda row: row[2]):
        if earliest_by_zone.get(zone, 10**9) <= second:
            for _, dest_zone, arrival in (
                row for row in stop_times if row[0] == trip and row[2] > second
            ):
                earliest_by_zone[dest_zone] = min(
                    earliest_by_zone.get(dest_zone, 10**9), arrival
                )
    arrivals_df = network.compute_earliest_arrivals(
        *make_timetable(spark, stop_times), origin_id=0, start_second=5
    )
    assert_rows(
        arrivals_df,
        [
            (zone, second, (second - 5) / 60)
            for zone, second in earliest_by_zone.items()
        ],
    )


def test_travel_times_use_shortest_ride_on_loops_and_exclude_zero_durations(spark):
    stop_times = [
        ("loop", 1, 0),
        ("loop", 2, 600),
        ("loop", 1, 900),
        ("loop", 2, 1020),
        ("loop", 3, 900),
    ]
    stop_times += [
        ("inbound", 4, 0),
        ("inbound", 1, 60),
        ("inbound", 5, 60),
        ("direct", 1, 0),
        ("direct", 2, 240),
    ]
    travel_times_df = network.compute_bus_travel_times(
        *make_timetable(spark, stop_times * 2), origin_id=1
    )
    assert_rows(travel_times_df, [(1, 1, 15.0), (2, 2, 3.0), (3, 1, 15.0)])


def test_corridor_demand_requires_two_distinct_zones_on_route(spark):
    routes_df = table(
        spark, ROUTES_SCHEMA, [("a", "long", [1, 2, 3]), ("a", "local", [1])]
    )
    trips_df = trips(
        spark,
        "pu_location_id do_location_id",
        [(1, 2), (3, 1), (1, 1), (1, 9), (None, 1)],
    )
    corridor_demand_df = network.compute_route_corridor_demand(routes_df, trips_df)
    assert_rows(
        corridor_demand_df,
        [("a", "long", 3, 2, 20.0, 2.0), ("a", "local", 1, 0, 0.0, None)],
    )


def test_direct_route_filter_handles_negative_and_large_zone_ids(spark):
    zone_sets = [[-65, -1, 0, 63], [63, 64, 2**40 + 63], [5]]
    zones = [-65, -64, -1, 0, 5, 63, 64, 127, 2**40 + 63]
    pairs = [(a, b) for a in zones for b in zones]
    routes_df = table(
        spark, ROUTES_SCHEMA, [("a", str(i), ids) for i, ids in enumerate(zone_sets)]
    )
    unserved_df = network.filter_without_direct_route(
        table(spark, "pu_location_id bigint, do_location_id bigint", pairs), routes_df
    )
    assert_rows(
        unserved_df,
        [
            (a, b)
            for a, b in pairs
            if not any(a in ids and b in ids for ids in zone_sets)
        ],
    )
