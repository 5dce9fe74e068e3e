"""Test the week-partitioned shuttle simulation against a sequential reference implementation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from ridegap.operators.shuttles import ShuttleRules, simulate_shuttle_loads
from tests.builders import trips
from tests.comparison import assert_rows


def assign_seats_sequentially(riders: list[tuple], rules: ShuttleRules) -> list[tuple]:
    max_wait = timedelta(minutes=rules.max_wait_min)
    buses = []
    for rider in sorted(riders):
        if (
            not buses
            or len(buses[-1]) == rules.seats
            or rider[0] > buses[-1][0][0] + max_wait
        ):
            buses.append([])
        buses[-1].append(rider)
    rows = []
    for bus_number, bus in enumerate(buses, start=1):
        departure_time = bus[-1][0] if len(bus) == rules.seats else bus[0][0] + max_wait
        avg_wait_min = sum(
            (departure_time - time).total_seconds() / 60 for time, _ in bus
        ) / len(bus)
        rows.append(
            (
                132,
                1,
                bus_number,
                departure_time,
                len(bus),
                avg_wait_min,
                sum(fare for _, fare in bus),
            )
        )
    return rows


@pytest.mark.parametrize(
    "rules",
    [
        ShuttleRules(),
        ShuttleRules(3, 10),
        ShuttleRules(1, 0),
        ShuttleRules(500, 30_000),
    ],
)
def test_shuttle_loads_match_reference_across_week_boundaries(spark, rules):
    rng = random.Random(1)
    midnights = [
        datetime(2025, 3, 6) + timedelta(days=days) for days in (0, 3, 7, 14, 21, 28)
    ]
    pickup_times = [
        rng.choice(midnights) + timedelta(minutes=rng.randint(-150, 150))
        for _ in range(700)
    ]
    riders = [
        (time, float(rng.randint(5, 8))) for time in pickup_times + [midnights[2]] * 200
    ]
    trips_df = trips(spark, "pickup_datetime fare_amount", [*riders, (None, 5.0)])
    assert_rows(
        simulate_shuttle_loads(trips_df, rules),
        assign_seats_sequentially(riders, rules),
    )
