"""Tests for matching taxi rides to direct buses: correctness against brute force, and shuffle volume."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import mean

from ridegap.operators import alternatives
from ridegap.session import overridden
from ridegap.sources.schemas import GTFS_COLUMNS
from tests.builders import NOON, gtfs, table, trips
from tests.comparison import assert_rows
from tests.metrics import measure_query


def match_rides_to_transit(
    spark, services: dict, bus_trips: list[tuple], rides: list[tuple]
):
    """Match taxi rides to direct buses in a test network with one stop per zone.

    ``services`` maps each service ID to ``(weekdays, start, end)``. Each entry in ``bus_trips``
    is ``(service_id, [(zone, second)])``.
    """
    visits = [
        ("a", str(n), str(zone), second)
        for n, (_, stop_times) in enumerate(bus_trips)
        for zone, second in stop_times
    ]
    stops = [("a", str(zone), zone) for zone in range(5)]
    legs_df = alternatives.build_direct_legs(
        table(
            spark,
            "gtfs_source string, trip_id string, stop_id string, second bigint",
            visits,
        ),
        table(spark, "gtfs_source string, stop_id string, location_id bigint", stops),
        gtfs(
            spark,
            "trips",
            "trip_id service_id",
            [(str(n), service_id) for n, (service_id, _) in enumerate(bus_trips)],
        ),
    )
    calendar_rows = [
        (service_id, *weekdays, start, end)
        for service_id, (weekdays, start, end) in services.items()
    ]
    rides_df = trips(
        spark, "pu_location_id do_location_id pickup_datetime dropoff_datetime", rides
    )
    return alternatives.match_rides(
        rides_df,
        legs_df,
        gtfs(spark, "calendar", " ".join(GTFS_COLUMNS["calendar"]), calendar_rows),
    )


def test_ride_matching_agrees_with_brute_force(spark):
    rng = random.Random(1)
    days = [datetime(1969, 12, 26) + timedelta(days=n) for n in range(14)]
    services = {
        "work": ("1111100", "19691229", "19700106"),
        "rest": ("0000011", "19691226", "19700103"),
        "once": ("1111111", "19700101", "19700101"),
    }
    start_times = [3600 * hour for hour in (0, 1, 7, 23, 24, 47, 97)]
    bus_trips = [
        (
            rng.choice([*services]),
            [(rng.randrange(4), start + 600 * rng.randrange(12)) for _ in range(6)],
        )
        for start in start_times * 12
    ]
    rides = []
    for _ in range(3000):
        second = rng.choice(start_times) + 300 * rng.randrange(-8, 24)
        pickup = rng.choice(days) + timedelta(
            seconds=second, microseconds=rng.choice([-1, 0, 0, 1])
        )
        rides.append(
            (
                *rng.sample(range(5), 2),
                pickup,
                pickup + timedelta(minutes=5 * rng.randrange(1, 12)),
            )
        )

    buses = defaultdict(list)
    outcomes = defaultdict(list)
    for (service_id, stop_times), day in product(bus_trips, days):
        weekdays, start, end = services[service_id]
        if weekdays[day.weekday()] == "1" and start <= f"{day:%Y%m%d}" <= end:
            for (origin, departure), (destination, arrival) in product(
                stop_times, stop_times
            ):
                if arrival > departure:
                    buses[origin, destination].append(
                        [day + timedelta(seconds=time) for time in (arrival, departure)]
                    )
    minute = timedelta(minutes=1)
    for origin, destination, pickup, dropoff in rides:
        if candidates := [
            bus
            for bus in buses[origin, destination]
            if 0 <= (bus[1] - pickup) / minute <= 30
        ]:
            arrival, departure = min(candidates)
            outcome = (
                arrival < dropoff,
                (departure - pickup) / minute,
                (arrival - departure) / minute,
            )
        outcomes[origin, destination].append(outcome if candidates else None)
    expected = []
    for pair, pair_outcomes in outcomes.items():
        matched = list(filter(None, pair_outcomes))
        means = [
            mean(outcome[n] for outcome in matched) if matched else None for n in (1, 2)
        ]
        expected.append(
            (
                *pair,
                len(pair_outcomes),
                len(matched),
                sum(outcome[0] for outcome in matched),
                *means,
            )
        )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(match_rides_to_transit(spark, services, bus_trips, rides), expected)


def test_bus_trips_are_not_reshuffled_per_ride_date(spark):
    bus_trips = [
        ("daily", [(1, 43_200 + 10 * n), (2, 43_800 + 10 * n)]) for n in range(100)
    ]
    rides = [
        (1, 2, NOON + timedelta(days=n), NOON + timedelta(days=n, minutes=11))
        for n in range(300)
    ]
    matched_df = match_rides_to_transit(
        spark,
        {"daily": ("1111111", "20250101", "20251231")},
        bus_trips,
        [*rides, (1, 2, None, None)],
    )
    assert measure_query(matched_df, "shuffleRecordsWritten") < 5 * (
        len(bus_trips) + len(rides)
    )
    assert_rows(matched_df, [(1, 2, 301, 300, 300, 0.0, 10.0)])
