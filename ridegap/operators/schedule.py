"""Schedule operators: first departures, stop times, headways and service dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.parsing import (
    cast_lenient,
    gtfs_hour,
    is_service_time,
    service_date,
    service_second,
)
from ridegap.operators.balance import skew_safe_join, repartition_for_parallelism
from ridegap.operators.keys import ROUTE_KEY, SERVICE_KEY, STOP_KEY, TRIP_KEY
from ridegap.sources.schemas import WEEKDAYS

_BLOCK_DAYS = 128


def get_first_departures(stop_times: DataFrame) -> DataFrame:
    """Return each trip's raw ``first_departure`` and its parsed ``departure_hour``.

    Stop times are ordered numerically by sequence, with unparseable sequences last. Blank times
    are skipped; malformed times are not, and produce a null hour.
    """
    sequence = F.coalesce(cast_lenient(F.col("stop_sequence")), F.lit(float("inf")))
    departure = F.when(
        F.col("departure_time") != "", F.struct(sequence, "departure_time")
    )
    first_departures = stop_times.groupBy(*TRIP_KEY).agg(
        F.min(departure)["departure_time"].alias("first_departure")
    )
    return first_departures.withColumn(
        "departure_hour", gtfs_hour(F.col("first_departure"))
    )


def filter_services_by_weekday(calendar: DataFrame, weekday: str) -> DataFrame:
    """Return the keys of services that run on ``weekday``, ignoring their date ranges."""
    if weekday not in WEEKDAYS:
        raise ValueError(
            f"the weekday must be one of {', '.join(WEEKDAYS)}, not {weekday!r}"
        )
    return calendar.filter(F.col(weekday) == "1").select(*SERVICE_KEY).distinct()


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse departures into ``second`` after midnight, dropping rows without a stop ID or a valid time."""
    departure_time = F.col("departure_time")
    valid_stop_times = stop_times.filter(
        F.col("stop_id").isNotNull() & is_service_time(departure_time)
    )
    return valid_stop_times.select(
        *TRIP_KEY, "stop_id", service_second(departure_time).alias("second")
    )


def get_stop_times_for_weekday(
    stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, weekday: str
) -> DataFrame:
    """Return the :func:`parse_stop_times` rows for trips that run on ``weekday``."""
    active_trips = (
        skew_safe_join(
            trips,
            filter_services_by_weekday(calendar, weekday),
            SERVICE_KEY,
            "left_semi",
        )
        .select(*TRIP_KEY)
        .distinct()
    )
    return skew_safe_join(
        parse_stop_times(stop_times), active_trips, TRIP_KEY, "left_semi"
    )


def compute_stop_headways(stop_times: DataFrame) -> DataFrame:
    """Compute the mean and maximum headway at each stop across all routes, from parsed stop times.

    Only distinct departure seconds are collected, so the array stays bounded even for busy stops.
    """
    stop_departures = (
        stop_times.distinct()
        .groupBy(*STOP_KEY)
        .agg(
            F.count("*").alias("call_count"),
            F.sort_array(F.collect_set("second")).alias("seconds"),
        )
    )
    headways_expr = "zip_with(slice(seconds, 2, size(seconds)), seconds, (next, this) -> coalesce(next - this, 0))"
    return stop_departures.selectExpr(
        *STOP_KEY,
        "call_count",
        "seconds[0] AS first_second",
        "element_at(seconds, -1) AS last_second",
        "try_divide(element_at(seconds, -1) - seconds[0], call_count - 1) / 60 AS avg_gap_min",
        f"if(call_count > 1, array_max({headways_expr}) / 60, NULL) AS max_gap_min",
    )


def parse_service_periods(calendar: DataFrame) -> DataFrame:
    """Return ``first_day``, ``last_day`` and per-weekday ``runs`` flags for services with a valid date range."""
    periods = calendar.distinct().select(
        *SERVICE_KEY,
        F.array(*(F.col(day) == "1" for day in WEEKDAYS)).alias("runs"),
        service_date(F.col("start_date")).alias("first_day"),
        service_date(F.col("end_date")).alias("last_day"),
    )
    return periods.filter("first_day <= last_day")


def aggregate_daily_service(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count trips and services per route and date.

    Trips are pre-aggregated per service and repartitioned by blocks of days to avoid shuffling per-date rows.
    """
    trip_counts = (
        trips.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY, "service_id")
        .agg(F.count_distinct("trip_id").alias("trip_count"))
    )
    first_day = "unix_date(first_day)"
    last_day = "unix_date(last_day)"
    blocks = trip_counts.join(parse_service_periods(calendar), SERVICE_KEY).withColumn(
        "block",
        F.expr(
            f"explode(sequence(floor({first_day} / {_BLOCK_DAYS}), floor({last_day} / {_BLOCK_DAYS})))"
        ),
    )
    days_expr = f"sequence(greatest({first_day}, block * {_BLOCK_DAYS}), least({last_day}, (block + 1) * {_BLOCK_DAYS} - 1))"
    return (
        repartition_for_parallelism(blocks, *ROUTE_KEY, "block")
        .withColumn("day", F.expr(f"explode({days_expr})"))
        .withColumn("service_date", F.expr("date_from_unix_date(CAST(day AS INT))"))
        .filter("runs[weekday(service_date)]")
        .groupBy(*ROUTE_KEY, "block", "service_date")
        .agg(
            F.sum("trip_count").alias("trip_count"), F.count("*").alias("service_count")
        )
        .drop("block")
    )
