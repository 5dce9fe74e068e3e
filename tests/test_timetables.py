"""Test departures, route and stop headways, service dates and route names. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import functions as F

from ridegap.operators import coverage, headways, schedule
from tests.builders import gtfs, table
from tests.comparison import assert_rows


def build_hourly_departures(
    spark, trip_rows: list[tuple], monday_services: list[tuple] = ()
):
    """Count hourly departures from ``(feed, route, direction, service, time)`` and ``(feed, Monday service)`` tuples."""
    rows_with_ids = [(str(trip_id), *row) for trip_id, row in enumerate(trip_rows)]
    trips_df = gtfs(
        spark,
        "trips",
        "trip_id gtfs_source route_id direction_id service_id",
        rows_with_ids,
    )
    stop_times_df = gtfs(
        spark,
        "stop_times",
        "trip_id gtfs_source departure_time",
        [(*row[:2], row[-1]) for row in rows_with_ids],
    )
    calendar_df = gtfs(
        spark,
        "calendar",
        "gtfs_source service_id monday",
        [(*service, "1") for service in monday_services],
    )
    return headways.count_hourly_departures(
        headways.attach_departure(
            trips_df, schedule.get_first_departures(stop_times_df)
        ),
        calendar_df,
    )


def test_first_departure_skips_blanks_but_not_malformed_times(spark):
    stop_time_rows = [
        *[
            ("blank", "1", None),
            ("blank", "2", "08:00:00"),
            ("blank", "10", "09:00:00"),
            ("blank", "x", "05:00:00"),
        ],
        *[("malformed", "1", "TBD"), ("malformed", "2", "08:00:00")],
        *[("tied", "3", "9:00:00"), ("tied", " 3.0", "25:30:00"), ("tied", "1", "")],
        *[("unordered", None, "07:00:00"), ("unordered", "x", "06:00:00")],
        ("timeless", "1", None),
    ]
    first_departures_df = schedule.get_first_departures(
        gtfs(
            spark, "stop_times", "trip_id stop_sequence departure_time", stop_time_rows
        )
    )
    assert_rows(
        first_departures_df.drop("gtfs_source"),
        [
            ("blank", "08:00:00", 8),
            ("malformed", "TBD", None),
            ("tied", "25:30:00", 1),
            ("unordered", "06:00:00", 6),
            ("timeless", None, None),
        ],
    )


def test_monday_services_are_combined_per_feed(spark):
    trip_rows = [
        *[
            ("a", "pooled", "0", service, "08:00:00")
            for service in ("early", "late", "sunday")
        ],
        *[("a", "weekend only", "0", "sunday", "08:00:00")] * 2,
        *[
            ("b", "same ids", "0", service, "08:00:00")
            for service in ("early", "early", "sunday")
        ],
    ]
    counts_df = build_hourly_departures(
        spark,
        trip_rows,
        [("a", "early"), ("a", "early"), ("a", "late"), ("b", "sunday")],
    )
    assert_rows(
        counts_df.select("route_id", "departure_count"),
        [("pooled", 2), ("weekend only", 2), ("same ids", 1)],
    )


def test_monday_trip_with_null_hour_prevents_fallback_to_other_days(spark):
    counts_df = build_hourly_departures(
        spark,
        [("a", "r", "0", "monday", "TBD"), ("a", "r", "0", "sunday", "08:00:00")],
        [("a", "monday")],
    )
    assert headways.compute_hourly_headway(counts_df).isEmpty()
    assert headways.compute_period_headway(counts_df).isEmpty()


def test_unparseable_time_counts_as_offpeak_trip_but_not_service_hour(spark):
    counts_df = build_hourly_departures(
        spark, [("a", "r", "0", "s", time) for time in ("10:00:00", "10:30:00", "noon")]
    )
    assert_rows(
        headways.compute_period_headway(counts_df),
        [("a", "r", "0", 0, 0, None, 3, 1, 20.0, {"10": 30.0})],
    )


def test_directions_default_per_feed_and_zero_is_preferred(spark):
    trip_rows = [
        *[("a", "both", direction) for direction in ("-1", "0", None)],
        *[("a", "no zero", direction) for direction in ("2", "1")],
        ("undirected", "r", None),
    ]
    directions_df = headways.flag_representative_direction(
        headways.compute_period_headway(
            build_hourly_departures(spark, [(*r, "s", "8:00:00") for r in trip_rows])
        )
    )
    assert_rows(
        directions_df.select(
            "route_id", "direction_id", "peak_trips", "is_representative"
        ),
        [
            ("both", "-1", 1, False),
            ("both", "0", 1, True),
            ("no zero", "1", 1, True),
            ("no zero", "2", 1, False),
        ]
        + [("r", "0", 1, True)],
    )


def test_headways_round_half_to_even(spark):
    cases = [(trips, hours) for trips in range(1, 1300) for hours in (1, 3, 7, 17)]
    headway_col = headways.headway_minutes(F.col("trips"), F.col("hours"))
    actual = (
        table(spark, "trips bigint, hours bigint", cases).select(headway_col).collect()
    )
    assert [row[0] for row in actual] == [
        float(round(Fraction(60 * hours, trips), 1)) for trips, hours in cases
    ]


def test_stop_headways_drop_duplicates_and_keep_simultaneous_departures(spark):
    stop_time_rows = [
        *[
            ("1", "busy", "23:50:00"),
            ("1", "busy", " 23:50:00"),
            ("2", "busy", "23:50:00"),
            ("3", "busy", "24:20:00"),
        ],
        *[("1", "twins", "8:00:00"), ("2", "twins", "08:00:00")],
        *[("1", "quiet", "09:00:00"), ("2", "quiet", "9:30"), ("1", None, "09:10:00")],
    ]
    stop_times_df = gtfs(
        spark, "stop_times", "trip_id stop_id departure_time", stop_time_rows
    )
    assert_rows(
        schedule.compute_stop_headways(schedule.parse_stop_times(stop_times_df)).drop(
            "gtfs_source"
        ),
        [
            ("busy", 3, 85800, 87600, 15.0, 30.0),
            ("twins", 2, 28800, 28800, 0.0, 0.0),
            ("quiet", 1, 32400, 32400, None, None),
        ],
    )


def test_services_run_only_on_flagged_days_in_valid_date_range(spark):
    periods = [
        ("sound", "1", "true", "20250106", "20250113"),
        ("short", "1", "1", "20250113", "20250114"),
        ("reversed", "1", "1", "20250113", "20250106"),
        ("impossible", "1", "1", "20250101", "20250231"),
    ]
    calendar_df = gtfs(
        spark, "calendar", "service_id monday tuesday start_date end_date", periods * 2
    )
    trip_rows = [(service, "r", service) for service, *_ in periods] * 2 + [
        ("extra", "r", "sound"),
        ("lost", None, "sound"),
    ]
    daily_service_df = schedule.aggregate_daily_service(
        gtfs(spark, "trips", "trip_id route_id service_id", trip_rows), calendar_df
    )
    assert_rows(
        daily_service_df.drop("gtfs_source", "route_id"),
        [
            (date(2025, 1, 6), 2, 1),
            (date(2025, 1, 13), 3, 2),
            (date(2025, 1, 14), 1, 1),
        ],
    )


def test_route_names_and_agencies_fall_back_to_ids(spark):
    route_rows = [
        ("1", "x", "One", "Long"),
        ("2", None, "", None),
        ("3", "ghost", None, None),
    ]
    routes_df = gtfs(
        spark,
        "routes",
        "route_id agency_id route_short_name route_long_name",
        route_rows * 2,
    )
    agency_rows = [
        ("x", "Alpha"),
        ("x", "Beta"),
        ("x", None),
        (None, "Only One"),
        ("ghost", "Elsewhere", "b"),
    ]
    agencies_df = gtfs(
        spark, "agency", "agency_id agency_name gtfs_source", agency_rows
    )
    covered_zones_df = table(
        spark,
        "gtfs_source string, route_id string, covered_zones string",
        [("a", route_id) for route_id in "1234"],
    )
    empty_headways_df = table(
        spark, "gtfs_source string, route_id string, headway_min string", []
    )
    documents_df = coverage.route_documents(
        covered_zones_df, routes_df, agencies_df, empty_headways_df
    )
    assert_rows(
        documents_df.select("route_name", "route_long_name", "agency"),
        [
            ("One", "Long", "Beta"),
            ("2", "", "Only One"),
            ("3", "", "ghost"),
            ("4", "", ""),
        ],
    )


def test_default_direction_is_not_applied_when_other_routes_have_directions(spark):
    trip_rows = [("a", "1", "r", None), ("a", "2", "other", "1"), ("b", "1", "r", None)]
    trips_df = gtfs(
        spark, "trips", "gtfs_source trip_id route_id direction_id", trip_rows
    )
    first_departures_df = table(
        spark,
        "gtfs_source string, trip_id string, departure_hour int",
        [(*row[:2], 8) for row in trip_rows],
    )
    departures_df = headways.attach_departure(
        trips_df.filter("route_id = 'r'"), first_departures_df, all_trips=trips_df
    )
    assert_rows(departures_df.select("gtfs_source", "direction_id"), [("b", "0")])
