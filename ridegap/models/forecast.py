"""Forecast daily trips per destination for the coming weeks.

Most destinations have too few daily trips to model individually, so the forecast is top-down: it
estimates the overall level from the last few weeks, then allocates it by weekday and destination
using recency-weighted historical shares. One-day spikes, such as those caused by storms, are
smoothed first because they do not predict future demand.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The level blends last week with the mean of this many weeks.
LEVEL_WEEKS = 4

# Trip count at which last week gets half the weight in the level. Higher counts are less noisy and get more.
SHRINKAGE_PRIOR_TRIPS = 10_000

# Age in weeks at which data gets half of last week's weight when estimating shares.
HALF_WEIGHT_WEEKS = 17

# A spike exceeds the weekday's rolling median by 25% plus a margin for random noise.
_IS_SPIKE = "trips > 1.25 * usual + 4 * sqrt(usual + 1)"

# Maximum relative deviation of the level from the unsmoothed mean of recent weeks.
_MAX_ADJUSTMENT = 0.25

# Integer weights make sums independent of aggregation order.
_RECENCY_WEIGHT = f"ceil(1000 / (1 + pow((weeks_ago - 1) / {HALF_WEIGHT_WEEKS}, 2)))"


def aggregate_daily_demand(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` per destination and wall-clock ``pickup_date``."""
    dated_trips = trips.filter("pickup_datetime IS NOT NULL").withColumn(
        "pickup_date", F.col("pickup_datetime").cast("date")
    )
    return dated_trips.groupBy("do_location_id", "pickup_date").agg(
        F.count("*").alias("trip_count")
    )


def _estimate_weekday_totals(history: DataFrame) -> DataFrame:
    """Estimate ``expected_trips`` per weekday, summed over all destinations."""
    rolling_window = (
        Window.partitionBy("weekday_no").orderBy("weeks_ago").rowsBetween(-3, 3)
    )
    weekday_stats = (
        history.groupBy("weekday_no", "weeks_ago")
        .agg(F.sum("trip_count").alias("trips"))
        .withColumn("usual", F.percentile("trips", 0.5).over(rolling_window))
        .withColumn("levelled", F.expr(f"if({_IS_SPIKE}, ceil(usual), trips)"))
        .groupBy("weekday_no")
        .agg(
            F.expr(f"sum(levelled * {_RECENCY_WEIGHT}) AS weight"),
            F.expr("sum(if(weeks_ago = 1, levelled, 0)) AS last"),
            F.expr(
                f"sum(if(weeks_ago <= {LEVEL_WEEKS}, levelled, 0)) / {LEVEL_WEEKS} AS recent"
            ),
            F.expr(
                f"sum(if(weeks_ago <= {LEVEL_WEEKS}, trips, 0)) / {LEVEL_WEEKS} AS observed"
            ),
        )
    )
    weekly_totals = (
        f"sum({name}) OVER () AS {name}" for name in ("last", "recent", "observed")
    )
    blended_level = (
        f"recent + (last - recent) * last / (last + {SHRINKAGE_PRIOR_TRIPS})"
    )
    clipped_level = f"least(greatest({blended_level}, {1 - _MAX_ADJUSTMENT}D * observed), {1 + _MAX_ADJUSTMENT}D * observed)"
    shares = weekday_stats.selectExpr(
        "weekday_no", "weight / sum(weight) OVER () AS share", *weekly_totals
    )
    return shares.selectExpr("weekday_no", f"share * {clipped_level} AS expected_trips")


def _estimate_destination_shares(history: DataFrame) -> DataFrame:
    weights = history.groupBy("do_location_id").agg(
        F.expr(f"sum(trip_count * {_RECENCY_WEIGHT}) AS weight")
    )
    return weights.selectExpr("do_location_id", "weight / sum(weight) OVER () AS share")


def forecast_demand(
    daily_demand: DataFrame, start_date: datetime.date, horizon_days: int
) -> DataFrame:
    """Return daily ``forecast_trips`` for ``horizon_days`` days from ``start_date``, for each destination with history.

    The result also includes ``actual_trips`` and ``baseline_trips``, a seasonal naive forecast that repeats the
    last week of history. Rows of ``daily_demand`` on or after ``start_date`` are only used for ``actual_trips``.
    """
    day_offset = F.datediff("pickup_date", F.lit(start_date))
    history = daily_demand.filter(day_offset < 0).withColumns(
        {"weeks_ago": -F.floor(day_offset / 7), "weekday_no": F.pmod(day_offset, 7)}
    )
    last_week = history.filter("weeks_ago = 1").selectExpr(
        "do_location_id", "weekday_no", "trip_count AS baseline_trips"
    )
    actuals = daily_demand.selectExpr(
        "do_location_id", "pickup_date AS forecast_date", "trip_count AS actual_trips"
    )
    return (
        _estimate_destination_shares(history)
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .withColumns(
            {
                "forecast_date": F.date_add(F.lit(start_date), "day_no"),
                "weekday_no": F.col("day_no") % 7,
            }
        )
        .join(_estimate_weekday_totals(history), "weekday_no", "left")
        .join(last_week, ["do_location_id", "weekday_no"], "left")
        .join(actuals, ["do_location_id", "forecast_date"], "left")
        .withColumn("forecast_trips", F.expr("expected_trips * share"))
        .select(
            "do_location_id",
            "forecast_date",
            "actual_trips",
            "forecast_trips",
            "baseline_trips",
        )
        .fillna(0)
    )
