"""Bus headways (minutes between departures) by hour and by service period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap import defaults
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.keys import DIRECTION_KEY, ROUTE_KEY, SERVICE_KEY, TRIP_KEY
from ridegap.operators.schedule import filter_services_by_weekday


def headway_minutes(trip_count: Column, service_hours: Column) -> Column:
    """Return the headway in minutes, rounded half to even to one decimal, or null if there are no service hours.

    Computing in tenths of a minute keeps halves exact in floating point, so ties round correctly.
    """
    return F.when(service_hours > 0, F.rint(service_hours * 600 / trip_count) / 10)


def attach_departure(
    trips: DataFrame, first_departures: DataFrame, all_trips: DataFrame | None = None
) -> DataFrame:
    """Add ``departure_hour`` to trips, dropping those without a route, a direction or stop times.

    The direction defaults to ``0`` if ``direction_id`` is null throughout a feed. When ``trips`` is
    a subset, pass ``all_trips`` so that this check covers the whole feed.
    """
    default_direction = F.expr(
        "if(count(direction_id) = 0, '0', NULL) AS default_direction"
    )
    feed_defaults = (
        (trips if all_trips is None else all_trips)
        .groupBy("gtfs_source")
        .agg(default_direction)
    )
    trips_with_direction = skew_safe_join(
        trips, feed_defaults, ["gtfs_source"]
    ).selectExpr(
        *TRIP_KEY,
        "route_id",
        "service_id",
        "coalesce(direction_id, default_direction) AS direction_id",
    )
    valid_trips = trips_with_direction.filter(
        "route_id IS NOT NULL AND direction_id IS NOT NULL"
    )
    return skew_safe_join(
        valid_trips, first_departures.select(*TRIP_KEY, "departure_hour"), TRIP_KEY
    )


def count_hourly_departures(
    departures: DataFrame, calendar: DataFrame, weekday: str = "monday"
) -> DataFrame:
    """Compute ``departure_count`` per route, direction and hour. Unparseable times have a null hour.

    All services active on ``weekday`` are combined. A direction with none falls back to all its trips.
    The fallback is applied after aggregation, when there are at most 25 rows per direction.
    """
    active_services = filter_services_by_weekday(calendar, weekday).withColumn(
        "runs", F.lit(True)
    )
    hourly_counts = (
        skew_safe_join(departures, active_services, SERVICE_KEY, "left")
        .groupBy(*DIRECTION_KEY, "departure_hour")
        .agg(F.count("runs").alias("on_weekday"), F.count("*").alias("on_any_day"))
    )
    has_weekday_service = (
        F.max("on_weekday").over(Window.partitionBy(*DIRECTION_KEY)) > 0
    )
    departure_count = F.when(has_weekday_service, F.col("on_weekday")).otherwise(
        F.col("on_any_day")
    )
    return hourly_counts.select(
        *DIRECTION_KEY, "departure_hour", departure_count.alias("departure_count")
    ).filter("departure_count > 0")


def compute_hourly_headway(hourly_counts: DataFrame) -> DataFrame:
    """Add ``headway_min`` to the output of :func:`count_hourly_departures`, dropping null hours."""
    valid_hours = hourly_counts.filter("departure_hour IS NOT NULL")
    return valid_hours.withColumn(
        "headway_min", headway_minutes(F.col("departure_count"), F.lit(1))
    )


def with_service_period(
    hourly_counts: DataFrame, peak_hours: Sequence[int] = defaults.PEAK_HOURS
) -> DataFrame:
    """Add ``period``, either ``peak`` or ``offpeak``. Null hours are treated as off-peak."""
    return hourly_counts.withColumn(
        "period",
        F.when(F.col("departure_hour").isin(*peak_hours), "peak").otherwise("offpeak"),
    )


def compute_period_headway(
    hourly_counts: DataFrame, peak_hours: Sequence[int] = defaults.PEAK_HOURS
) -> DataFrame:
    """Compute each period's trip count, service hours and headway per route and direction.

    Also adds ``by_hour``, a map of hourly headways. Only hours with a departure count as service
    hours. Trips with a null hour add to the trip count but not to the service hours.
    """
    agg_exprs = []
    for period in ("peak", "offpeak"):
        trip_count = F.expr(f"sum(if(period = '{period}', departure_count, 0))")
        service_hours = F.expr(
            f"count(departure_hour) FILTER (WHERE period = '{period}')"
        )
        headway = headway_minutes(trip_count, service_hours)
        agg_exprs += [
            trip_count.alias(f"{period}_trips"),
            service_hours.alias(f"{period}_hours"),
            headway.alias(period),
        ]
    entry = F.struct(
        "departure_hour", headway_minutes(F.col("departure_count"), F.lit(1))
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.col("departure_hour").isNotNull(), entry))
    )
    return (
        with_service_period(hourly_counts, peak_hours)
        .groupBy(*DIRECTION_KEY)
        .agg(
            *agg_exprs,
            F.map_from_entries(entries).cast("map<string,double>").alias("by_hour"),
        )
        .filter("peak_hours + offpeak_hours > 0")
    )


def flag_representative_direction(period_headways: DataFrame) -> DataFrame:
    """Add ``is_representative``, true for each route's direction ``0`` or, if absent, its lowest direction id."""
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        F.col("direction_id") != "0", "direction_id"
    )
    return period_headways.withColumn(
        "is_representative", F.row_number().over(route_window) == 1
    )


def nest_headway(directions: DataFrame) -> DataFrame:
    """Build each route's ``headway_min`` struct from its representative direction."""
    representative = directions.filter("is_representative")
    return representative.select(
        *ROUTE_KEY, F.struct("peak", "offpeak", "by_hour").alias("headway_min")
    )
