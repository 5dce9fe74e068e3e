"""Test distance joins, walksheds and graph operators against brute-force references."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from ridegap.operators import graph, proximity, walkshed
from ridegap.plans.geography import station_walk_coverage
from tests.builders import box, polygons, table
from tests.comparison import assert_rows, fetch_sql_rows

POINTS_SCHEMA = "id bigint, x double, y double"
SITES_SCHEMA = "site bigint, x double, y double"


def make_random_points(seed: int) -> list[tuple]:
    """Generate ``(id, x, y)`` rows with sparse points, a dense cluster, duplicates and one outlier."""
    rng = random.Random(seed)
    coords = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(90)]
    coords += (
        [(rng.gauss(10, 3), rng.gauss(10, 3)) for _ in range(150)]
        + [(5, 5)] * 20
        + [(seed * 1e9, -3e7)]
    )
    return [(point_id, *xy) for point_id, xy in enumerate(coords)]


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def collect_components(df) -> set[frozenset]:
    members = defaultdict(set)
    for row in df.collect():
        members[row.component].add(row.id)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize(
    ("leaf_positions", "widen"), [(64, False), (2, False), (64, True)]
)
def test_nearest_site_matches_brute_force(spark, leaf_positions, widen):
    points = make_random_points(1)
    sites = make_random_points(2)
    radius = 5.0
    expected = []
    for point_id, *xy in points:
        distance_ft, site = min(
            (math.dist(xy, site_xy), site) for site, *site_xy in sites
        )
        expected.append(
            (point_id, site, distance_ft)
            if widen or distance_ft <= radius
            else (point_id, None, None)
        )
    nearest_df = proximity.attach_nearest(
        table(spark, POINTS_SCHEMA, points),
        table(spark, SITES_SCHEMA, sites),
        radius,
        widen,
        leaf_positions,
    )
    assert_rows(nearest_df.select("id", "site", "distance_ft"), expected)


def test_nearest_site_is_null_without_sites(spark):
    nearest_df = proximity.attach_nearest(
        table(spark, POINTS_SCHEMA, [(1, 0, 0)]),
        table(spark, SITES_SCHEMA, []),
        5.0,
        widen=True,
    )
    assert_rows(nearest_df.select("id", "site"), [(1, None)])


def test_count_within_includes_boundary_and_duplicates(spark):
    points = make_random_points(1)
    sites = make_random_points(2)
    counts_df = proximity.count_within(
        table(spark, POINTS_SCHEMA, points),
        table(spark, SITES_SCHEMA, sites),
        5.0,
        "near",
    )
    expected = [
        (point_id, sum(math.dist(xy, site_xy) <= 5 for _, *site_xy in sites))
        for point_id, *xy in points
    ]
    assert_rows(counts_df.select("id", "near"), expected)


@pytest.mark.parametrize(
    ("radius", "leaf_positions"), [(10.0, 64), (10.0, 2), (1.0, 1)]
)
def test_condensed_graph_components_match_brute_force(spark, radius, leaf_positions):
    points = make_random_points(3)
    neighbor_pairs = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if math.dist(a[1:], b[1:]) <= radius
    ]
    nodes_df, edges_df = proximity.condense_proximity_graph(
        table(spark, POINTS_SCHEMA, points), radius, leaf_positions
    )
    assert collect_components(
        graph.attach_component(nodes_df, "node", edges_df)
    ) == reference_connected_components(range(len(points)), neighbor_pairs)


@pytest.mark.parametrize("links_per_task", [20, graph.EDGES_PER_TASK])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(5)
    edges = list(pairwise(range(200))) + [(200, leaf) for leaf in range(200, 300)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    nodes_df = table(spark, "id bigint", [(node,) for node in range(510)])
    components_df = graph.attach_component(
        nodes_df,
        "id",
        table(spark, "source bigint, target bigint", edges * 2),
        links_per_task,
    )
    assert collect_components(components_df) == reference_connected_components(
        range(510), edges
    )


def test_walk_coverage_of_simple_shapes(spark):
    features = [
        (1, [[box(-200, -200, 200, 200)]]),
        (2, [[box(-200, -200, 200, 200), box(-50, -50, 50, 50)]]),
        *[(3, [[box(0, 0, 100, 100)]]), (3, [[box(0, 0, 60, 100)]])],
        (4, [[box(1, 1, 1.01, 1.01)]]),
        (5, [[box(101, -500, 400, 500)]]),
        (6, [[[(0, 0), (9, 9), (0, 0)]]]),
        (7, [[box(0, 0, 1000, 0.5)]]),
        (8, [[[(0, 0), (300, 400), (300.000001, 400), (0.000001, 0), (0, 0)]]]),
    ]
    stations_df = table(spark, "x double, y double", [(0, 0), (0, 0), (0.001, 0)])
    shares = dict(
        walkshed.covered_share(polygons(spark, features), stations_df, 100.0).collect()
    )
    expected = {
        1: math.pi / 16,
        2: (math.pi - 1) / 15,
        3: math.pi / 4,
        4: 1,
        5: 0,
        7: 0.1,
        8: 0.2,
    }
    assert shares == pytest.approx(expected, abs=0.01)
    assert shares[5] == 0


def test_walk_coverage_matches_point_sampling(spark, city_dir):
    stations = np.array(
        [
            list(row.values())
            for row in fetch_sql_rows(city_dir, "SELECT x, y FROM make_points")
        ]
    )
    boundaries = fetch_sql_rows(
        city_dir,
        "SELECT location_id, list([x1, y1, x2, y2]) AS edges FROM polygon_edges GROUP BY ALL",
    )
    shares = dict(station_walk_coverage(spark, city_dir).collect())
    assert shares.keys() == {zone["location_id"] for zone in boundaries}
    for zone in boundaries:
        x1, y1, x2, y2 = np.array(zone["edges"]).T
        steps = np.arange(20_000)[:, None]
        x = x1.min() + np.ptp(x1) * (steps * 0.6180339887 % 1)
        y = y1.min() + np.ptp(y1) * steps / len(steps)
        east_of_point = ((x2 - x1) * (y - y1) > (y2 - y1) * (x - x1)) == (y2 > y1)
        inside = (((y1 > y) != (y2 > y)) & east_of_point).sum(axis=1) % 2 == 1
        nearby = stations[
            np.hypot(*(stations - [x1[0], y1[0]]).T) < np.ptp(x1) + np.ptp(y1) + 1320
        ]
        covered = (
            np.hypot(x[inside] - nearby[:, 0], y[inside] - nearby[:, 1]) <= 1320
        ).any(axis=1)
        assert shares[zone["location_id"]] == pytest.approx(covered.mean(), abs=0.01)


@pytest.mark.parametrize(
    "pieces",
    [
        [[box(-1000, 10, 1000, 12)], [box(50_000, 0, 50_000.04, 100_000)]],
        [
            [
                [
                    (-1000, 0),
                    (-1000, 2),
                    (999.96, 2),
                    (999.96, 100_002),
                    (1000, 100_002),
                    (1000, 0),
                    (-1000, 0),
                ]
            ]
        ],
    ],
    ids=["two pieces", "one bent piece"],
)
def test_walk_coverage_includes_thin_strip_in_tall_zone(spark, pieces):
    stations_df = table(spark, "x double, y double", [(0, 0)])
    share = (
        walkshed.covered_share(polygons(spark, [(1, pieces)]), stations_df, 1320.0)
        .first()
        .covered_share
    )
    assert share == pytest.approx(0.5, abs=0.01)
