"""Single-pass approximate aggregations using mergeable sketches whose size is independent of group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.clock import epoch_day, epoch_hour
from ridegap.operators.keys import ORIGIN_SERVICE_KEY, STOP_KEY, TRIP_KEY, ZONE_PAIR_KEY
from ridegap.operators.trips import get_trim_fraction

# A quantile sketch of n values has a rank error of at most n / accuracy.
FINE_ACCURACY = 20_000
COARSE_ACCURACY = 1_000

# HyperLogLog sketches use 2**12 registers, for a standard error of about 1.6 percent.
_REGISTER_BITS = 12


def _approx_count_distinct(column: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _REGISTER_BITS))


def estimate_outlier_bounds(trips: DataFrame, outlier_pct: float) -> DataFrame:
    """Estimate distance and fare outlier bounds per origin and service. Each bound is an observed value."""
    trim_fraction = get_trim_fraction(outlier_pct)
    probabilities = [float(trim_fraction), float(1 - trim_fraction)]
    quantiles = trips.groupBy(*ORIGIN_SERVICE_KEY).agg(
        F.count("*").alias("trip_count"),
        F.percentile_approx("trip_distance", probabilities, COARSE_ACCURACY).alias(
            "distance"
        ),
        F.percentile_approx("fare_amount", probabilities, COARSE_ACCURACY).alias(
            "fare"
        ),
    )
    return quantiles.selectExpr(
        *ORIGIN_SERVICE_KEY,
        "trip_count",
        "distance[0] AS distance_low",
        "distance[1] AS distance_high",
        "fare[0] AS fare_low",
        "fare[1] AS fare_high",
    )


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p10, median and p90 fare per zone pair. Each quantile is an observed fare."""
    quantiles = trips.groupBy(*ZONE_PAIR_KEY).agg(
        F.count("*").alias("trip_count"),
        F.percentile_approx("fare_amount", [0.1, 0.5, 0.9], FINE_ACCURACY).alias(
            "fare"
        ),
    )
    return quantiles.selectExpr(
        *ZONE_PAIR_KEY,
        "trip_count",
        "fare[0] AS fare_p10",
        "fare[1] AS fare_median",
        "fare[2] AS fare_p90",
    )


def estimate_active_hours(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct hours and days with a pickup for each zone pair."""
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(*ZONE_PAIR_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            _approx_count_distinct(epoch_hour("pickup_datetime")).alias("active_hours"),
            _approx_count_distinct(epoch_day("pickup_datetime")).alias("active_days"),
        )
    )


def estimate_zone_service(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Count stop times and served stops per zone, and estimate its distinct bus trips.

    Stop times are pre-aggregated, so only one row per stop is joined and the stop count is exact.
    """
    stop_sketches = stop_times.groupBy(*STOP_KEY).agg(
        F.count("*").alias("call_count"),
        F.hll_sketch_agg(F.xxhash64(*TRIP_KEY), _REGISTER_BITS).alias("trips"),
    )
    return (
        stop_sketches.join(stop_zones, STOP_KEY)
        .groupBy("location_id")
        .agg(
            F.sum("call_count").alias("call_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("bus_trips"),
            F.count("*").alias("served_stops"),
        )
    )


def estimate_medians(df: DataFrame, **expressions: str) -> DataFrame:
    """Return one row with the median of each SQL expression, accurate to about three digits.

    Values must be non-negative. Medians come from a log-scale histogram, which, unlike a quantile
    sketch, is independent of row order.
    """
    bins_per_log_unit = 1024
    melted = df.selectExpr(
        f"posexplode(array({', '.join(expressions.values())})) AS (measure, value)"
    )
    histogram = melted.groupBy(
        "measure", F.expr(f"rint(log1p(value) * {bins_per_log_unit}) AS step")
    ).count()
    return histogram.selectExpr(
        *(
            f"expm1(percentile(step, 0.5, count) FILTER (WHERE measure = {index}) / {bins_per_log_unit}) AS {name}"
            for index, name in enumerate(expressions)
        )
    )
