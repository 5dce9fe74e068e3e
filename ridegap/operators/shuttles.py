"""Simulate direct shuttle buses from taxi trips to estimate their occupancy.

Bus assignment depends on all earlier riders of a zone pair. To avoid processing a whole pair in one
task, riders are partitioned by week. A bus carried over from earlier weeks takes fewer than ``seats``
of a week's first riders, so each week is first summarized for every possible carryover count. A
sequential scan of the summaries resolves each week's initial state, and all weeks are then simulated
in parallel.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.clock import epoch_micros
from ridegap.operators.balance import repartition_for_parallelism
from ridegap.operators.keys import ZONE_PAIR_KEY
from ridegap.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_WEEK = 7 * 24 * 60 * _MICROS_PER_MINUTE
_BLOCK_KEY = [*ZONE_PAIR_KEY, "week"]
_BLOCK_KEY_SCHEMA = "pu_location_id long, do_location_id long, week long"
_OUTCOME_SCHEMA = "taken long, time long, buses long, opened long, riders long"
_START_STATE_SCHEMA = "taken long, bus_no long"
_SEATED_RIDERS_SCHEMA = "bus_no long, time long, fare double, count long"


def _build_rider_queue(block: pa.Table) -> tuple[list[int], list[float], list[int]]:
    """Return the times, fares and cumulative counts of a week's rider groups, in boarding order."""
    times, fares, counts = zip(
        *sorted(zip(*(block[name].to_pylist() for name in ("time", "fare", "count"))))
    )
    return list(times), list(fares), list(accumulate(counts))


@dataclass(frozen=True)
class ShuttleRules:
    """Shuttle dispatch rules.

    A bus starts boarding with the first unassigned rider, and departs when all ``seats`` are filled
    or after ``max_wait_min`` minutes.
    """

    seats: int = 40
    max_wait_min: int = 30

    def _buses(
        self, times: list[int], cumulative_counts: list[int], offset: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each bus's boarding start time and rider count, beginning with the rider at ``offset``."""
        while offset < cumulative_counts[-1]:
            start_time = times[bisect_right(cumulative_counts, offset)]
            rider_count = min(
                self.seats,
                cumulative_counts[
                    bisect_right(
                        times, start_time + self.max_wait_min * _MICROS_PER_MINUTE
                    )
                    - 1
                ]
                - offset,
            )
            yield start_time, rider_count
            offset += rider_count

    def summarize(self, block: pa.Table) -> pa.Table:
        """Summarize a week for each possible number of riders ``taken`` by a carried-over bus.

        Each row holds the next rider's time, the bus count, and the last bus's start time and rider count.
        """
        times, _, cumulative_counts = _build_rider_queue(block)
        key = block.select(_BLOCK_KEY)[:1].to_pylist()[0]
        rows = []
        for carryover_count in range(min(self.seats, cumulative_counts[-1])):
            buses = list(self._buses(times, cumulative_counts, carryover_count))
            outcome = (carryover_count, buses[0][0], len(buses), *buses[-1])
            rows.append(
                key | dict(zip(("taken", "time", "buses", "opened", "riders"), outcome))
            )
        return pa.Table.from_pylist(rows)

    def chain(self, summaries: pa.Table) -> pa.Table:
        """Resolve a zone pair's initial state for each week: the carried-over ``bus_no`` and the riders ``taken`` by it."""
        start_states, resolved_week = {}, None
        bus_no = free_seats = deadline = 0
        for row in summaries.sort_by(
            [("week", "ascending"), ("taken", "ascending")]
        ).to_pylist():
            state = start_states.setdefault(
                row["week"],
                {name: row[name] for name in _BLOCK_KEY}
                | {"taken": 0, "bus_no": bus_no},
            )
            if row["week"] == resolved_week:
                continue
            if free_seats and row["time"] <= deadline:
                state["taken"] += 1
                free_seats -= 1
            else:
                resolved_week = row["week"]
                bus_no = bus_no + row["buses"]
                free_seats = self.seats - row["riders"]
                deadline = row["opened"] + self.max_wait_min * _MICROS_PER_MINUTE
        return pa.Table.from_pylist(list(start_states.values()))

    def board(self, block: pa.Table) -> pa.Table:
        """Assign a week's riders to buses and return the rider count per bus, time and fare."""
        times, fares, cumulative_counts = _build_rider_queue(block)
        start_state = block.select([*_BLOCK_KEY, "taken", "bus_no"])[:1].to_pylist()[0]
        carryover_count = start_state.pop("taken")
        seated_count = 0
        rows = []
        loads = [
            carryover_count,
            *(
                rider_count
                for _, rider_count in self._buses(
                    times, cumulative_counts, carryover_count
                )
            ),
        ]
        for bus_no, cumulative_load in enumerate(
            accumulate(loads), start_state["bus_no"]
        ):
            while seated_count < cumulative_load:
                group_index = bisect_right(cumulative_counts, seated_count)
                count = (
                    min(cumulative_counts[group_index], cumulative_load) - seated_count
                )
                rows.append(
                    start_state
                    | {
                        "bus_no": bus_no,
                        "time": times[group_index],
                        "fare": fares[group_index],
                        "count": count,
                    }
                )
                seated_count += count
        return pa.Table.from_pylist(rows)


def simulate_shuttle_loads(
    trips: DataFrame, rules: ShuttleRules = ShuttleRules()
) -> DataFrame:
    """Simulate shuttle boarding and return one row per zone pair and bus.

    Each trip with a pickup time counts as one rider. For equal pickup times, the lower fare boards first.
    """
    if rules.seats < 1 or rules.max_wait_min < 0:
        raise ValueError(f"a bus needs a seat, and a wait cannot be negative: {rules}")
    with_time = trips.filter("pickup_datetime IS NOT NULL").withColumn(
        "time", epoch_micros("pickup_datetime")
    )
    with_week = with_time.withColumns(
        {"week": F.expr(f"time DIV {_MICROS_PER_WEEK}"), "fare": F.col("fare_amount")}
    )
    riders = materialize(
        with_week.groupBy(*_BLOCK_KEY, "time", "fare").count(), "riders"
    )

    def apply_per_group(
        df: DataFrame,
        keys: list[str],
        func: Callable[[pa.Table], pa.Table],
        value_schema: str,
    ) -> DataFrame:
        return (
            repartition_for_parallelism(df, *keys)
            .groupBy(keys)
            .applyInArrow(
                lambda group: func(group), f"{_BLOCK_KEY_SCHEMA}, {value_schema}"
            )
        )

    start_states = apply_per_group(
        apply_per_group(riders, _BLOCK_KEY, rules.summarize, _OUTCOME_SCHEMA),
        ZONE_PAIR_KEY,
        rules.chain,
        _START_STATE_SCHEMA,
    )
    seated_riders = apply_per_group(
        riders.join(start_states, _BLOCK_KEY),
        _BLOCK_KEY,
        rules.board,
        _SEATED_RIDERS_SCHEMA,
    )

    departure_expr = f"if(sum(count) = {rules.seats}, max(time), min(time) + {rules.max_wait_min * _MICROS_PER_MINUTE})"
    total_wait_expr = f"CAST({departure_expr} AS DECIMAL(20)) * sum(count) - sum(CAST(time AS DECIMAL(20)) * count)"
    return seated_riders.groupBy(*ZONE_PAIR_KEY, "bus_no").agg(
        F.expr(
            f"TIMESTAMP_NTZ'1970-01-01' + {departure_expr} * INTERVAL '0.000001' SECOND AS departure_time"
        ),
        F.sum("count").alias("rider_count"),
        F.expr(
            f"double({total_wait_expr}) / sum(count) / {_MICROS_PER_MINUTE} AS avg_wait_min"
        ),
        F.expr("sum(fare * count) AS total_fare"),
    )
