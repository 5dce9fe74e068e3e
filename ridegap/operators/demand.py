"""Demand statistics over valid trips. Zone names are joined after aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.clock import hour_start, month_start
from ridegap.operators.keys import ZONE_PAIR_KEY
from ridegap.operators.quantiles import Quantile, exact_quantiles
from ridegap.operators.ranking import demand_rank
from ridegap.operators.sketches import FINE_ACCURACY

DESTINATION_KEY = ("do_location_id",)

_MEDIAN_FARE_QUANTILE = {"fare_median": Quantile("fare_amount", Fraction(1, 2))}
_SUM_COLUMNS = ("trip_count", "total_distance_mi", "total_fare")


def _trip_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance_mi"),
        F.sum("trip_distance").alias("total_distance_mi"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("fare_amount").alias("total_fare"),
    ]


def compute_destination_stats(
    trips: DataFrame, keys: Sequence[str] = DESTINATION_KEY
) -> DataFrame:
    """Compute the trip count and the average and total distance and fare per group."""
    return trips.groupBy(*keys).agg(*_trip_agg_exprs())


def compute_median_fare(
    trips: DataFrame, keys: Sequence[str] = DESTINATION_KEY
) -> DataFrame:
    """Compute the exact ``fare_median`` per group. Even-sized groups use the lower middle fare, not the midpoint."""
    return exact_quantiles(trips, keys, _MEDIAN_FARE_QUANTILE)


def compute_stats_with_median(
    trips: DataFrame, keys: Sequence[str] = DESTINATION_KEY, exact: bool = False
) -> DataFrame:
    """Return the metrics of :func:`compute_destination_stats` plus ``fare_median``.

    By default the median is approximated in the same pass. An ``exact`` median takes an extra pass.
    """
    if exact:
        measures = dict(
            zip(_SUM_COLUMNS, (F.lit(1), F.col("trip_distance"), F.col("fare_amount")))
        )
        return exact_quantiles(
            trips.withColumns(measures), keys, _MEDIAN_FARE_QUANTILE, _SUM_COLUMNS
        ).selectExpr(
            *keys,
            "trip_count",
            "total_distance_mi / trip_count AS avg_distance_mi",
            "total_distance_mi",
            "total_fare / trip_count AS avg_fare",
            "total_fare",
            "fare_median",
        )
    median = F.percentile_approx("fare_amount", 0.5, FINE_ACCURACY)
    return trips.groupBy(*keys).agg(*_trip_agg_exprs(), median.alias("fare_median"))


def attach_zone_names(
    stats: DataFrame, lookup: DataFrame, zone_id: str = "do_location_id"
) -> DataFrame:
    """Insert ``zone`` and ``borough`` after the id column. Ids missing from the lookup get nulls."""
    zone_names = lookup.selectExpr(f"location_id AS {zone_id}", "zone", "borough")
    columns = stats.columns
    insert_at = columns.index(zone_id) + 1
    return stats.join(zone_names, zone_id, "left").select(
        *columns[:insert_at], "zone", "borough", *columns[insert_at:]
    )


def rank_origins(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rank pickup zones by demand, with each zone's share of all trips and its top destination."""
    origins = (
        compute_destination_stats(trips, ZONE_PAIR_KEY)
        .groupBy("pu_location_id")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count("*").alias("destination_count"),
            F.expr("min_by(do_location_id, struct(-trip_count, do_location_id))").alias(
                "top_destination_id"
            ),
            F.sum("total_fare").alias("total_fare"),
        )
    )
    ranked = demand_rank(
        attach_zone_names(origins, lookup, "pu_location_id"), zone_id="pu_location_id"
    )
    return ranked.selectExpr(
        "pu_location_id",
        "zone",
        "demand_rank",
        "trip_count",
        "trip_count / sum(trip_count) OVER () AS trip_share",
        "destination_count",
        "top_destination_id",
        "total_fare",
    )


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month`` (the first day of the month), dropping trips with a null pickup time."""
    return trips.filter("pickup_datetime IS NOT NULL").withColumn(
        "pickup_month", month_start("pickup_datetime")
    )


def compute_operator_shares(trips: DataFrame) -> DataFrame:
    """Compute each operator's trip share, average fare and fare per mile by calendar month."""
    keys = ["pickup_month", "service_type", "operator"]
    month_total = F.sum("trip_count").over(Window.partitionBy("pickup_month"))
    return compute_destination_stats(with_pickup_month(trips), keys).select(
        *keys,
        "trip_count",
        (F.col("trip_count") / month_total).alias("trip_share"),
        "avg_fare",
        F.expr("total_fare / total_distance_mi").alias("fare_per_mile"),
    )


def aggregate_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Aggregate trips and fares by pickup zone and wall-clock hour. All measures are additive across batches."""
    return (
        trips.filter("pu_location_id IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("pu_location_id", hour_start("pickup_datetime").alias("window_start"))
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count_if(service_type = 'yellow')").alias("yellow_trips"),
            F.sum("fare_amount").alias("total_fare"),
        )
    )


def compute_file_contributions(trips: DataFrame) -> DataFrame:
    """Compute trip, distance and fare totals per source file and zone pair."""
    file_stats = compute_destination_stats(
        trips.filter("pu_location_id IS NOT NULL"), ["source_file", *ZONE_PAIR_KEY]
    )
    return file_stats.drop("avg_distance_mi", "avg_fare")


def to_signed_totals(contributions: DataFrame, sign: int = 1) -> DataFrame:
    """Convert contributions to signed deltas for :func:`sum_totals`. A ``sign`` of -1 retracts them."""
    signed_measures = (f"{sign} * {name} AS {name}" for name in _SUM_COLUMNS)
    return contributions.selectExpr(
        *ZONE_PAIR_KEY, *signed_measures, f"{sign}L AS file_count"
    )


def sum_totals(totals: DataFrame) -> DataFrame:
    """Sum signed totals per zone pair, dropping pairs with no remaining source files.

    ``is_precise`` is false if a retraction is so large relative to the remaining total that precision may be lost.
    """
    is_precise = " AND ".join(
        f"coalesce(nanvl(sum({name}), NULL) > -1e-4 * min({name}), false)"
        for name in _SUM_COLUMNS
    )
    sums = (F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "file_count"))
    return (
        totals.groupBy(*ZONE_PAIR_KEY)
        .agg(*sums, F.expr(is_precise).alias("is_precise"))
        .filter("file_count > 0")
    )
