"""End-to-end analysis tests against hand-computed results for a synthetic town.

Five zones lie in a row: the airport, then 1 to 4. Zone 3 has a station. Route ``r`` of feed ``a``
runs from the airport through zone 1 to zone 2. Route ``r`` of feed ``b`` has a shape that ends in
zone 1, but a stop in zone 3. Route ``x`` of feed ``b`` connects zones 3 and 4.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from ridegap.plans import coverage, gaps
from ridegap.sources import schemas
from tests.builders import NOON, box, gtfs, polygons, project, table, write_trip_file
from tests.comparison import assert_rows

ZONE_LONGITUDES = {132: -73.95, 1: -73.85, 2: -73.75, 3: -73.65, 4: -73.55}
ZONE_NAMES = {
    132: "Airport",
    1: "One",
    2: "Two",
    3: "Three",
    4: "Four",
    265: "Outside of NYC",
}
ROUTE_ZONES = {("a", "r"): (132, 2), ("b", "r"): (132, 1), ("b", "x"): (3, 4)}
STOPS = [
    ("a", "air", 132, "40.65", None),
    ("a", "two", 2, "40.65", None),
    ("b", "air", 132, "40.6502", None),
    ("b", "far", 3, "40.69", None),
    ("b", "three", 3, "40.65", None),
    ("b", "four", 4, "40.65", None),
    ("rail", "station", 3, "40.65", "1"),
]
SCHEDULED_TRIPS = {
    ("a", "1", "r", "0"): {"air": "08:00:00", "two": "08:20:00"},
    ("a", "2", "r", "0"): {"air": "08:30:00", "two": "08:50:00"},
    ("a", "3", "r", "1"): {"two": "12:00:00", "air": "12:20:00"},
    ("b", "1", "r", "0"): {"air": "22:00:00", "far": "22:40:00"},
    ("b", "2", "x", "0"): {"three": "07:00:00", "four": "07:10:00"},
}
RIDES = [
    *[(NOON.replace(hour=8), 132, 1, 2.0, 10.0)] * 2,
    (NOON.replace(hour=7, minute=45), 132, 2, 2.0, 10.0),
    (NOON.replace(hour=7, minute=29), 132, 2, 2.0, 10.0),
    (datetime(2025, 3, 8, 12), 132, 4, 2.0, 20.0),
    *((NOON, 132, zone, 2.0, 10.0) for zone in (3, 4, 99, 265)),
    *(
        (NOON, origin, zone, 2.0, 30.0)
        for origin, zone in ((4, 132), (4, 3), (99, 4), (None, 132))
    ),
]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    def make_zone_geometry(lon: float) -> list:
        return [
            [[project(*corner) for corner in box(lon - 0.05, 40.6, lon + 0.05, 40.7)]]
        ]

    vertices = [
        (*key, str(n), str(ZONE_LONGITUDES[endpoints[n]]), "40.65")
        for key, endpoints in ROUTE_ZONES.items()
        for n in (0, 1)
    ]
    stop_times = [
        (*trip[:2], str(n), *stop_time)
        for trip, times in SCHEDULED_TRIPS.items()
        for n, stop_time in enumerate(times.items())
    ]
    stops = [
        (feed, stop, str(ZONE_LONGITUDES[zone]), *rest)
        for feed, stop, zone, *rest in STOPS
    ]
    gtfs_tables = {
        "routes": ("route_id route_short_name", [("a", "r", "Q3")]),
        "trips": (
            "trip_id route_id direction_id shape_id service_id",
            [(*trip, trip[2], "s") for trip in SCHEDULED_TRIPS],
        ),
        "shapes": ("shape_id shape_pt_sequence shape_pt_lon shape_pt_lat", vertices),
        "stop_times": ("trip_id stop_sequence stop_id departure_time", stop_times * 2),
        "stops": ("stop_id stop_lon stop_lat location_type", stops),
        "calendar": (
            "service_id monday start_date end_date",
            [("a", "s", "1", "20250101", "20251231")],
        ),
    }
    tables = {}
    for name, (columns, rows) in gtfs_tables.items():
        tables[f"gtfs_{name}"] = gtfs(spark, name, f"gtfs_source {columns}", rows)
    tables["zone_lookup"] = table(
        spark,
        schemas.ZONE_LOOKUP_SCHEMA,
        [(*entry, "Town") for entry in ZONE_NAMES.items()],
    )
    polygons_df = polygons(
        spark,
        [(zone, make_zone_geometry(lon)) for zone, lon in ZONE_LONGITUDES.items()],
    )
    tables["zone_polygons"] = polygons_df.withColumnRenamed("location_id", "locationid")

    data_dir = tmp_path_factory.mktemp("town")
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), data_dir / f"{name}.parquet")
    dropoffs = [ride[0] + timedelta(minutes=40) for ride in RIDES]
    write_trip_file(
        data_dir, "yellow_tripdata.parquet", RIDES, tpep_dropoff_datetime=dropoffs
    )
    return str(data_dir)


def test_direct_bus_links(spark, town):
    airport_links = [
        (*pair, *[1 if 2 in pair else 2] * 2, 30.0)
        for pair in product((132, 1, 2), repeat=2)
    ]
    non_airport_links = [(*pair, 1, 1, 60.0) for pair in product((3, 4), repeat=2)]
    assert_rows(
        coverage.direct_bus_links(spark, town), airport_links + non_airport_links
    )


def test_hourly_demand_and_supply(spark, town):
    served = [
        (132, 8, 0, 2, 30.0),
        (1, 8, 2, 2, 30.0),
        (2, 8, 0, 2, 30.0),
        (132, 22, 0, 1, 60.0),
        (1, 22, 0, 1, 60.0),
    ]
    unserved = [
        (2, 7, 2, 0, None),
        *((zone, 12, 1, 0, None) for zone in (3, 4, 99, 265)),
    ]
    assert_rows(coverage.hourly_demand_and_supply(spark, town), served + unserved)


def test_stop_based_bus_coverage(spark, town):
    expected = [(132, 2, 2, 0), (1, 2, 0, 2), (2, 1, 1, 0), (3, 0, 1, 0)]
    assert_rows(coverage.stop_based_bus_coverage(spark, town), expected)


def test_zone_route_counts(spark, town):
    expected = [
        (132, 2, ["Q3", "r"], 30.0, 2),
        (1, 2, ["Q3", "r"], 30.0, 2),
        (2, 1, ["Q3"], 30.0, 1),
    ]
    assert_rows(coverage.zone_route_counts(spark, town), expected)


def test_two_way_gap_demand(spark, town):
    assert_rows(
        gaps.two_way_gap_demand(spark, town),
        [(4, "Four", 2, 1, 3, 60.0, 1), (99, None, 1, 0, 1, 10.0, 2)],
    )


def test_all_origin_gap_candidates(spark, town):
    from_airport = [
        (132, 1, 4, "Four", "Town", 2, 15.0),
        (132, 2, 99, None, None, 1, 10.0),
    ]
    assert_rows(
        gaps.all_origin_gap_candidates(spark, town),
        [*from_airport, (4, 1, 132, "Airport", "Town", 1, 30.0)],
    )


def test_stop_network_components(spark, town):
    connected = [(*stop[:2], "a", "air", 4, True) for stop in STOPS[:4]]
    disconnected = [(*stop[:2], "b", "four", 2, False) for stop in STOPS[4:6]]
    assert_rows(coverage.stop_network_components(spark, town), connected + disconnected)


def test_taxi_trip_bus_alternatives(spark, town):
    matched_df = coverage.taxi_trip_bus_alternatives(spark, town).filter(
        "matched_trips > 0"
    )
    assert_rows(matched_df, [(132, 2, 2, 1, 1, 15.0, 20.0)])
