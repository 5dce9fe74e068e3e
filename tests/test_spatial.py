"""Test lines, polygons and spatial joins against hand-computed cases and an exact-arithmetic reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from ridegap.operators import shapes, zones
from ridegap.operators.grid import Grid
from ridegap.operators.spatial import ZoneIndex
from tests.builders import box, gtfs, polygons, project, table
from tests.comparison import assert_rows

# A square with a hole and a notch in its north side, plus a disjoint polygon.
NOTCHED_RING = [
    (0, 0),
    (0, 10),
    (4, 10),
    (4, 7),
    (6, 7),
    (6, 10),
    (10, 10),
    (10, 0),
    (0, 0),
]
SAMPLE_MULTIPOLYGON = [[NOTCHED_RING, box(2, 2, 4, 4)], [box(20, 0, 22, 2)]]

INDEX_OPTIONS = {
    "default": {},
    "fine": {"cell_size": 0.5},
    "coarse": {"cell_size": 16},
    "one cell": {"cell_size": 1000},
    "shuffled": {"cell_size": 2, "max_broadcast_edges": 0},
}
parametrize_index_options = pytest.mark.parametrize(
    "options", INDEX_OPTIONS.values(), ids=INDEX_OPTIONS
)


def segments(spark, paths: dict):
    rows = [
        (name, *a, *b, i == 0)
        for name, path in paths.items()
        for i, (a, b) in enumerate(pairwise(path))
    ]
    return table(
        spark,
        "name string, x1 double, y1 double, x2 double, y2 double, is_start boolean",
        rows,
    )


def cross(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def get_edges(multipolygon):
    return [edge for rings in multipolygon for ring in rings for edge in pairwise(ring)]


def on_boundary(multipolygon, point):
    return any(
        cross(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
        for a, b in get_edges(multipolygon)
    )


def ring_contains(ring, point):
    upward_crossings = sum(
        a[1] <= point[1] < b[1] and cross(a, b, point) > 0 for a, b in pairwise(ring)
    )
    return upward_crossings != sum(
        b[1] <= point[1] < a[1] and cross(a, b, point) < 0 for a, b in pairwise(ring)
    )


def covers(multipolygon, point):
    inside = (
        ring_contains(shell, point) and not any(ring_contains(h, point) for h in holes)
        for shell, *holes in multipolygon
    )
    return on_boundary(multipolygon, point) or any(inside)


def find_split_points(multipolygon, a, b):
    """Return a segment's endpoints and the points where it crosses the line through any edge, ordered from a to b."""
    orientations = [
        (cross(p, q, a), cross(p, q, b)) for p, q in get_edges(multipolygon)
    ]
    fractions = {0, 1} | {
        Fraction(start, start - end) for start, end in orientations if start * end < 0
    }
    return [
        (a[0] + (b[0] - a[0]) * t, a[1] + (b[1] - a[1]) * t) for t in sorted(fractions)
    ]


@pytest.fixture(scope="module")
def scene():
    """Generate overlapping zones and random-walk paths on a small grid, so paths often touch zone boundaries."""
    rng = random.Random(7)

    def random_point():
        return rng.randint(-8, 12), rng.randint(-8, 12)

    triangles = [
        vertices
        for vertices in (
            [random_point(), random_point(), random_point()] for _ in range(10)
        )
        if cross(*vertices)
    ]
    features = [
        (1, SAMPLE_MULTIPOLYGON),
        (2, [[box(-6, 0, 0, 8)]]),
        (2, [[box(-6, -4, 2, 0)]]),
        (3, [[box(2, 2, 4, 4)]]),
    ]
    features += [
        (4 + i % 4, [[[*vertices, vertices[0]]]])
        for i, vertices in enumerate(triangles)
    ]
    paths = {}
    for i in range(120):
        path = [random_point()]
        for _ in range(rng.randint(1, 4)):
            path.append(
                tuple(
                    coord + rng.choice([0, 0, 1, -1, 2, -2, 9, -9])
                    for coord in path[-1]
                )
            )
        paths[str(i)] = path
    paths |= {f"along {i}": vertices for i, vertices in enumerate(triangles)}
    return features, paths


@pytest.mark.parametrize("reverse", [False, True])
def test_point_join_matches_only_interior_points(spark, reverse):
    multipolygon = [
        [ring[::-1] if reverse else ring for ring in rings]
        for rings in SAMPLE_MULTIPOLYGON
    ]
    points = {
        "inside": (1, 7),
        "edge": (0, 5),
        "vertex": (4, 7),
        "hole": (3, 3),
        "notch": (5, 9),
        "island": (21, 1),
    }
    points_df = table(
        spark,
        "name string, x double, y double",
        [(name, *point) for name, point in points.items()],
    )
    matched_df = ZoneIndex(polygons(spark, [(1, multipolygon)])).join_points_zones(
        points_df
    )
    assert_rows(matched_df.select("name"), [("inside",), ("island",)])


def test_line_join_matches_any_intersection(spark):
    intersecting = {
        "crosses": [(-5, 5), (15, 5)],
        "inside": [(7, 1), (8, 2)],
        "corner": [(9, 11), (11, 9)],
        "ends on edge": [(-3, 5), (0, 5)],
        "along edge": [(10, -5), (10, 15)],
        "single point": [(21, 1), (21, 1)],
        "from afar": [(-3e12, 5), (3e12, 6)],
    }
    disjoint = {
        "in hole": [(2.5, 3), (3.5, 3)],
        "in notch": [(5, 8), (5, 20)],
        "in line": [(0, 11), (0, 15)],
    }
    matched_df = ZoneIndex(
        polygons(spark, [(1, SAMPLE_MULTIPOLYGON)])
    ).join_lines_zones(segments(spark, intersecting | disjoint), ["name"])
    assert_rows(matched_df.select("name"), [(name,) for name in intersecting])


@parametrize_index_options
def test_points_agree_with_exact_arithmetic(spark, scene, options):
    features, _ = scene
    points = [(x / 2, y / 2) for x in range(-18, 26) for y in range(-18, 26)]
    expected = [
        (*point, zone_id, objectid)
        for point in points
        for objectid, (zone_id, multipolygon) in enumerate(features, start=1)
        if covers(multipolygon, point) and not on_boundary(multipolygon, point)
    ]
    index = ZoneIndex(polygons(spark, features), **options)
    points_df = table(spark, "x double, y double", points)
    assert_rows(index.join_points_polygons(points_df), expected)
    assert_rows(index.join_points_zones(points_df), list({row[:3] for row in expected}))


@parametrize_index_options
def test_lines_agree_with_exact_arithmetic(spark, scene, options):
    features, paths = scene
    expected = [
        (name, zone_id, objectid)
        for name, path in paths.items()
        for objectid, (zone_id, multipolygon) in enumerate(features, start=1)
        if any(
            covers(multipolygon, point)
            for a, b in pairwise(path)
            for point in find_split_points(multipolygon, a, b)
        )
    ]
    index = ZoneIndex(polygons(spark, features), **options)
    assert_rows(index.join_lines_zones(segments(spark, paths), ["name"]), expected)


@parametrize_index_options
def test_lengths_agree_with_exact_arithmetic(spark, scene, options):
    features, paths = scene
    expected = Counter()
    for zone_id in {zone_id for zone_id, _ in features}:
        multipolygon = [
            polygon
            for feature_zone_id, geometry in features
            if feature_zone_id == zone_id
            for polygon in geometry
        ]
        for name, path in paths.items():
            for p, q in (
                subsegment
                for a, b in pairwise(path)
                for subsegment in pairwise(find_split_points(multipolygon, a, b))
            ):
                if p != q and covers(
                    multipolygon, (Fraction(p[0] + q[0], 2), Fraction(p[1] + q[1], 2))
                ):
                    expected[name, zone_id] += math.dist(p, q)
    lengths_df = ZoneIndex(polygons(spark, features), **options).lengths_in_zones(
        segments(spark, paths), ["name"]
    )
    assert_rows(
        lengths_df.filter("length_ft > 1e-9"),
        [(*key, length_ft) for key, length_ft in expected.items()],
    )


def test_point_join_handles_grid_strips_split_into_columns(spark, scene, monkeypatch):
    monkeypatch.setattr(Grid, "strips_across", 7)
    test_points_agree_with_exact_arithmetic(spark, scene, {"cell_size": 1})


def test_empty_index_returns_no_matches(spark):
    index = ZoneIndex(polygons(spark, []))
    assert index.join_lines_zones(
        segments(spark, {"line": [(0, 0), (5, 5)]}), ["name"]
    ).isEmpty()


def test_centroids_subtract_holes_regardless_of_winding_order(spark):
    shell, hole = box(0, 0, 4, 4), box(1, 1, 2, 2)
    features = [
        (1, [[shell, hole]]),
        (2, [[shell[::-1], hole[:-1]]]),
        *[(3, [[box(0, 0, 1, 1)], [box(2, 0, 3, 1)]]), (3, [[box(4, 0, 5, 1)]])],
        (4, [[[(0, 0), (5, 5), (0, 0)]]]),
        (5, []),
    ]
    assert_rows(
        zones.compute_zone_centroids(polygons(spark, features)),
        [(zone_id, 1, 1, 15.0, 30.5 / 15, 30.5 / 15) for zone_id in (1, 2)]
        + [
            (3, 2, 3, 3.0, 2.5, 0.5),
            (4, 1, 1, 0.0, None, None),
            (5, 1, 0, 0.0, None, None),
        ],
    )


def test_dissolve_preserves_all_polygons_in_feature_order(spark):
    first, second, third = ([box(x, 0, x + 1, 1)] for x in (5, 3, 1))
    dissolved_df = zones.dissolve_zone(
        polygons(spark, [(1, [first, second]), (1, None), (1, [third])])
    )
    assert_rows(dissolved_df, [(1, [first, second, third])])


@pytest.fixture
def shape_rows(spark):
    """Return GTFS shapes with tied sequence numbers, duplicate vertices and synthetic malformed rows."""
    rows = [
        *[
            ("long", "10", "-73.7"),
            ("long", " 2", "-73.8"),
            ("long", "2", "-73.9"),
            ("long", "1", "-74"),
        ],
        *[
            ("long", "2", "-73.8"),
            ("long", "99999", "-73.5"),
            ("long", "3.0", "-70"),
            ("long", "4", "73W"),
        ],
        *[("still", "1", "-74"), ("still", "1", "-74")],
        *[("two blocks", "1", "-74"), ("two blocks", "50000", "-73")],
        *[("lone", "1", "-74"), ("lone", None, "-73")],
    ]
    return gtfs(
        spark,
        "shapes",
        "shape_id shape_pt_sequence shape_pt_lon shape_pt_lat",
        [(*r, "40.7") for r in rows],
    )


LINE_LONGITUDES = {
    "long": [-74, -73.9, -73.8, -73.8, -73.7, -73.5],
    "still": [-74, -74],
    "two blocks": [-74, -73],
}
LINES = {
    name: [project(lon, 40.7) for lon in longitudes]
    for name, longitudes in LINE_LONGITUDES.items()
}


def test_polylines_sort_vertices_by_numeric_sequence(shape_rows):
    expected = [
        ("a", name, len(line), sum(map(math.dist, line, line[1:])), line)
        for name, line in LINES.items()
    ]
    assert_rows(shapes.build_polylines(shape_rows), expected)
    assert shapes.get_malformed_shape_rows(shape_rows).count() == 3


@pytest.mark.parametrize("block_size", [1, 3, shapes.BLOCK_SIZE])
def test_segments_are_independent_of_block_size(shape_rows, block_size):
    segments_df = shapes.build_shape_segments(shape_rows, block_size).drop(
        "gtfs_source"
    )
    nonzero_segments = [
        (name, *a, *b, False)
        for name, line in LINES.items()
        for a, b in pairwise(line)
        if a != b
    ]
    assert_rows(
        segments_df,
        nonzero_segments
        + [(name, *line[0], *line[0], True) for name, line in LINES.items()],
    )


def test_shape_maps_to_route_of_lowest_trip_id_even_if_route_is_null(spark):
    trips = [
        ("9", "late", "shared"),
        ("10", "early", "shared"),
        ("1", None, "orphan"),
        ("2", "r", "orphan"),
    ]
    shape_routes_df = shapes.map_shapes_to_routes(
        gtfs(spark, "trips", "trip_id route_id shape_id", trips)
    )
    assert_rows(
        shape_routes_df.select("shape_id", "route_id"),
        [("shared", "early"), ("orphan", None)],
    )


SHAPE_COLUMNS = "shape_id shape_pt_sequence shape_pt_lon shape_pt_lat"


def test_arbitrarily_large_sequence_numbers_sort_numerically(spark):
    sequences = [
        "7",
        str(2**63 - 1),
        str(2**63),
        " 00" + "1" * 20,
        "2" * 20,
        "1" + "0" * 50,
    ]
    shapes_df = gtfs(
        spark,
        "shapes",
        SHAPE_COLUMNS,
        [("s", seq, f"-74.{i}", "40.5") for i, seq in enumerate(sequences)],
    )
    assert_rows(
        shapes.build_polylines(shapes_df).select("line"),
        [([project(-74 - i / 10, 40.5) for i in range(6)],)],
    )


@pytest.mark.parametrize("step", [0, 10**6])
def test_large_shape_splits_into_balanced_blocks_regardless_of_sequence_step(
    spark, step
):
    shapes_df = gtfs(
        spark,
        "shapes",
        SHAPE_COLUMNS,
        [("s", str(i * step), f"-73.{9999 - i}", "40.5") for i in range(2000)],
    )
    block_sizes = [
        len(block.vertices)
        for block in shapes._split_shapes_into_blocks(
            shapes._parse_vertices(shapes_df), 10
        ).collect()
    ]
    assert len(block_sizes) == 10 and max(block_sizes) <= 300
    assert_rows(
        shapes.build_shape_segments(shapes_df, block_size=200),
        shapes.build_shape_segments(shapes_df).collect(),
    )
