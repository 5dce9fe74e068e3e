"""Match each taxi ride to the direct scheduled bus that the rider could have taken.

Taxi rides and bus trips both grow with the input, so they are never joined, and bus trips are not
exploded by service date. Both are shuffled once, by origin and time band, and sorted within partitions.
Each task buffers the buses for one origin and band, then streams the rides and matches them by binary search.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.clock import epoch_micros
from ridegap.operators.balance import (
    repartition_by_row_count,
    skew_safe_join,
    repartition_for_parallelism,
)
from ridegap.operators.keys import SERVICE_KEY, STOP_KEY, TRIP_KEY, ZONE_PAIR_KEY
from ridegap.operators.schedule import parse_service_periods
from ridegap.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WAIT_SECONDS = 1800

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
_BANDS_PER_DAY = 12
_BAND_KEY = ["pu_location_id", "band"]
_RIDE_COLUMNS = [*ZONE_PAIR_KEY, "pickup", "dropoff"]
_BATCHES_PER_CHUNK = 32

# Fields that determine the days on which a leg can be boarded, each with a bound on its value range.
_PERIOD_FIELD_SIZES = {
    "first_day": 1 << 22,
    "last_day": 1 << 22,
    "weekdays": 1 << 7,
    "days_late": 1 << 3,
}
# Exceeds any timetable time in seconds, so ``value * _KEY_STRIDE + second`` is a composite sort key.
_KEY_STRIDE = 1 << 20
_NO_BUS = -1


def build_direct_legs(
    stop_times: DataFrame, stop_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return each service's legs: origin zone, ``boards`` time, downstream ``destinations`` and earliest ``arrivals``.

    Each trip's stop times are deduplicated by zone and second, so array sizes are bounded by the
    number of zones and timetable seconds.
    """
    zoned_stop_times = skew_safe_join(
        stop_times,
        materialize(stop_zones.select(*STOP_KEY, "location_id"), "stop-zones"),
        STOP_KEY,
    )
    itineraries = zoned_stop_times.groupBy(*TRIP_KEY).agg(
        F.expr("sort_array(collect_set(struct(second, location_id))) AS visits")
    )
    return (
        repartition_for_parallelism(
            itineraries.join(
                trips.select(*TRIP_KEY, "service_id").distinct(), TRIP_KEY
            ),
            *TRIP_KEY,
        )
        .selectExpr(
            *SERVICE_KEY,
            "visits",
            "visits.location_id AS zones",
            "CAST(visits.second AS array<int>) AS seconds",
        )
        .selectExpr(
            *SERVICE_KEY,
            "zones",
            "seconds",
            "inline(visits) AS (boards, pu_location_id)",
        )
        .filter("boards < element_at(seconds, -1)")
        .withColumn(
            "passed",
            F.expr(
                "size(seconds) + 1 - int(array_position(reverse(seconds), int(boards)))"
            ),
        )
        .withColumn("ahead", F.expr("slice(zones, passed + 1, size(zones) - passed)"))
        .withColumn(
            "destinations",
            F.expr("array_remove(array_distinct(ahead), pu_location_id)"),
        )
        .withColumn(
            "arrivals",
            F.expr(
                "transform(destinations, z -> seconds[passed + array_position(ahead, z) - 1])"
            ),
        )
        .select(*SERVICE_KEY, "pu_location_id", "boards", "destinations", "arrivals")
    )


def _explode_legs_by_band(legs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each ``leg`` into the one or two time bands whose riders can catch it.

    ``days_late`` is the band's offset in days from the leg's service date.
    """
    periods = parse_service_periods(calendar).selectExpr(
        *SERVICE_KEY,
        "unix_date(first_day) AS first_day",
        "unix_date(last_day) AS last_day",
        "aggregate(reverse(runs), 0, (bits, running) -> 2 * bits + if(running, 1, 0)) AS weekdays",
    )
    band_seconds = _SECONDS_PER_DAY // _BANDS_PER_DAY
    bands_sql = f"explode(sequence(floor((boards - {MAX_WAIT_SECONDS}) / {band_seconds}), boards DIV {band_seconds}))"
    return (
        skew_safe_join(legs, materialize(periods, "periods"), SERVICE_KEY)
        .withColumn("service_band", F.expr(bands_sql))
        .withColumn("days_late", F.floor(F.col("service_band") / _BANDS_PER_DAY))
        .withColumn("band", F.pmod("service_band", F.lit(_BANDS_PER_DAY)))
        .select(
            *_BAND_KEY,
            F.struct(*_PERIOD_FIELD_SIZES, "boards", "destinations", "arrivals").alias(
                "leg"
            ),
        )
    )


def _iter_timetables(
    legs: pa.RecordBatch, ride_days: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group days with the same active legs, yielding each group's leg mask and its indices in ``ride_days``."""
    periods = np.stack([legs[name].to_numpy() for name in _PERIOD_FIELD_SIZES])
    period_keys = np.ravel_multi_index(
        periods, tuple(_PERIOD_FIELD_SIZES.values()), mode="wrap"
    )
    _, unique_indices, leg_to_period = np.unique(
        period_keys, return_index=True, return_inverse=True
    )
    first_day, last_day, weekdays, days_late = periods[:, unique_indices]
    unique_days, ride_to_day = np.unique(ride_days, return_inverse=True)
    service_dates = unique_days[:, None] - days_late
    # Epoch day 0 was a Thursday, and the lowest bit of the weekday bitmask is Monday.
    is_active = (
        (first_day <= service_dates)
        & (service_dates <= last_day)
        & ((weekdays >> ((service_dates + 3) % 7)) % 2 == 1)
    )
    timetables, day_to_timetable = np.unique(is_active, axis=0, return_inverse=True)
    for index, period_mask in enumerate(timetables):
        yield period_mask[leg_to_period], np.flatnonzero(
            (day_to_timetable == index)[ride_to_day]
        )


def _range_min(
    keys: np.ndarray,
    values: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Return the minimum value in each inclusive key range, or ``_NO_BUS``. Keys and lower bounds must be sorted."""
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[group_starts]
    min_values = np.append(np.minimum.reduceat(values, group_starts), _NO_BUS)
    starts = keys.searchsorted(lower_bounds)
    ends = keys.searchsorted(upper_bounds, "right")
    return np.where(
        starts < ends,
        np.minimum.reduceat(min_values, np.column_stack([starts, ends]).ravel())[::2],
        _NO_BUS,
    )


def _find_earliest_buses(legs: pa.RecordBatch, rides: pa.RecordBatch) -> list[pa.Array]:
    """Return the arrival and boarding times of each ride's bus in epoch microseconds, or null if none matches."""
    destinations = legs["destinations"].flatten()
    leg_indices = legs["destinations"].value_parent_indices()
    zones = pa.concat_arrays(
        [destinations.cast(pa.int64()), rides["do_location_id"].cast(pa.int64())]
    )
    leg_zone_keys, ride_zone_keys = np.split(
        zones.dictionary_encode().indices.to_numpy().astype(int) * _KEY_STRIDE,
        [len(leg_indices)],
    )
    leg_indices = leg_indices.to_numpy()
    day_offset_seconds = legs["days_late"].to_numpy()[leg_indices] * _SECONDS_PER_DAY
    boarding_times = legs["boards"].to_numpy()[leg_indices] - day_offset_seconds
    arrival_times = legs["arrivals"].flatten().to_numpy() - day_offset_seconds
    bus_order = np.argsort(leg_zone_keys + boarding_times)
    keys = (leg_zone_keys + boarding_times)[bus_order]
    packed_times = (arrival_times * _KEY_STRIDE + boarding_times)[bus_order]
    leg_indices = leg_indices[bus_order]

    pickup_days, pickup_micros = np.divmod(
        rides["pickup"].to_numpy(), _SECONDS_PER_DAY * _MICROS_PER_SECOND
    )
    lower_bounds = (
        ride_zone_keys + (pickup_micros + _MICROS_PER_SECOND - 1) // _MICROS_PER_SECOND
    )
    upper_bounds = (
        ride_zone_keys + pickup_micros // _MICROS_PER_SECOND + MAX_WAIT_SECONDS
    )
    ride_order = np.argsort(lower_bounds)
    matches = np.empty(len(rides), int)
    for is_active, positions in _iter_timetables(legs, pickup_days[ride_order]):
        bus_indices = np.flatnonzero(is_active[leg_indices])
        ride_indices = ride_order[positions]
        matches[ride_indices] = _range_min(
            keys[bus_indices],
            packed_times[bus_indices],
            lower_bounds[ride_indices],
            upper_bounds[ride_indices],
        )
    return [
        pa.array(
            (pickup_days * _SECONDS_PER_DAY + seconds) * _MICROS_PER_SECOND,
            mask=matches == _NO_BUS,
        )
        for seconds in np.divmod(matches, _KEY_STRIDE)
    ]


def _stretches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(key, slice)`` for each run of rows in a batch with the same origin, band and row type (leg or ride)."""
    for batch in batches:
        keys = np.column_stack(
            [*(batch[name] for name in _BAND_KEY), batch["boards"].is_null()]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _match_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``arrives`` and ``boards`` to each ride. Each band's legs must directly precede its rides in the input."""
    legs, legs_band_key = None, None
    for (*band_key, is_ride), group in groupby(_stretches(batches), itemgetter(0)):
        if not is_ride:
            legs = pa.concat_batches([batch for _, batch in group])
            legs_band_key = band_key
            continue
        for chunk in batched(
            (batch.select(_RIDE_COLUMNS) for _, batch in group), _BATCHES_PER_CHUNK
        ):
            rides = pa.concat_batches(chunk)
            bus_times = (
                _find_earliest_buses(legs, rides)
                if band_key == legs_band_key
                else [pa.nulls(len(rides), pa.int64())] * 2
            )
            yield pa.record_batch(
                [*rides.columns, *bus_times], [*_RIDE_COLUMNS, "arrives", "boards"]
            )


def match_rides(rides: DataFrame, legs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Match taxi rides to direct buses and aggregate the results per pair of distinct zones.

    Return the counts of all rides, matched rides and rides where the bus arrives before the taxi, plus
    the mean wait and bus travel times. Each ride is matched to the earliest-arriving bus that boards
    within 30 minutes of pickup, with ties broken by earliest boarding time.
    """
    ride_times = rides.filter("pu_location_id != do_location_id").select(
        *ZONE_PAIR_KEY,
        epoch_micros("pickup_datetime").alias("pickup"),
        epoch_micros("dropoff_datetime").alias("dropoff"),
    )
    micros_per_day = _SECONDS_PER_DAY * _MICROS_PER_SECOND
    # Rides with a null pickup time get the sentinel band -1, which matches no bus.
    banded_rides = ride_times.withColumn(
        "band",
        F.expr(
            f"coalesce(pmod(pickup, {micros_per_day}) DIV {micros_per_day // _BANDS_PER_DAY}, -1)"
        ),
    )
    rides_and_legs = banded_rides.unionByName(
        _explode_legs_by_band(legs, calendar), allowMissingColumns=True
    )
    sorted_rows = repartition_by_row_count(
        rides_and_legs, ride_times.count(), *_BAND_KEY
    ).sortWithinPartitions(*_BAND_KEY, F.asc_nulls_first("pickup"))
    # Spark is very slow to convert long runs of null arrays to Arrow, so use empty arrays for ride rows.
    array_cols = {
        name: F.coalesce(name, F.array()) for name in ("destinations", "arrivals")
    }
    flattened_rows = sorted_rows.select(*_RIDE_COLUMNS, "band", "leg.*").withColumns(
        array_cols
    )
    schema = ride_times.selectExpr(
        "*", "bigint(NULL) AS arrives", "bigint(NULL) AS boards"
    ).schema
    return (
        flattened_rows.mapInArrow(_match_sorted_batches, schema)
        .groupBy(*ZONE_PAIR_KEY)
        .agg(
            F.count("*").alias("taxi_trips"),
            F.count("boards").alias("matched_trips"),
            F.expr("count_if(arrives < dropoff) AS faster_trips"),
            F.expr("avg(boards - pickup) / 6e7 AS avg_wait_min"),
            F.expr("avg(arrives - boards) / 6e7 AS avg_bus_min"),
        )
    )
