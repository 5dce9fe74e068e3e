"""Taxi trip operators: schema normalization across both services, cleaning and outlier trimming."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.clock import minutes_between
from ridegap.functions.labels import decode_operator
from ridegap.operators.keys import ORIGIN_SERVICE_KEY, ZONE_PAIR_KEY
from ridegap.operators.quantiles import Quantile, exact_quantiles

# The columns that both services share.
TRIP_COLUMNS = (
    "service_type",
    "operator",
    "pickup_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "fare_amount",
)

# Durations outside this range indicate a clock error or a meter left running.
PLAUSIBLE_MINUTES = (1, 180)

_ZONE_COLUMNS = {"pulocationid": "pu_location_id", "dolocationid": "do_location_id"}

_IS_COMPLETE = """
    do_location_id IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)"""
_IS_POSITIVE = "trip_distance > 0 AND fare_amount > 0"


def _cast_zone_ids(raw: DataFrame) -> DataFrame:
    """Rename the zone ID columns and cast them to BIGINT, regardless of their source type."""
    renamed = raw.withColumnsRenamed(_ZONE_COLUMNS)
    columns_to_cast = [
        name
        for name, dtype in renamed.dtypes
        if name in ZONE_PAIR_KEY and dtype != "bigint"
    ]
    return (
        renamed.withColumns(
            {name: F.col(name).try_cast("bigint") for name in columns_to_cast}
        )
        if columns_to_cast
        else renamed
    )


def normalize_yellow(raw: DataFrame) -> DataFrame:
    """Normalize yellow taxi trips to the common schema."""
    column_mapping = {
        "tpep_pickup_datetime": "pickup_datetime",
        "tpep_dropoff_datetime": "dropoff_datetime",
    }
    return (
        _cast_zone_ids(raw)
        .withColumnsRenamed(column_mapping)
        .selectExpr("'yellow' AS service_type", "'yellow' AS operator", "*")
    )


def normalize_hvfhv(raw: DataFrame) -> DataFrame:
    """Normalize ride-hail trips to the common schema. The fare excludes tips and tolls."""
    column_mapping = {
        "trip_miles": "trip_distance",
        "base_passenger_fare": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
    }
    return (
        _cast_zone_ids(raw)
        .withColumnsRenamed(column_mapping)
        .select(
            F.lit("hvfhv").alias("service_type"),
            decode_operator("hvfhs_license_num").alias("operator"),
            "*",
        )
    )


def union_trips(raw_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize and union batch or streaming trips from the given services, without filtering.

    All raw columns are kept alongside :data:`TRIP_COLUMNS`, and are null for services that lack them.
    Column pruning ensures that unused columns are never read.
    """
    normalizers = {"yellow": normalize_yellow, "hvfhv": normalize_hvfhv}
    normalized_dfs = [
        normalizers[service](raw) for service, raw in raw_by_service.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), normalized_dfs
    )


def filter_origin(trips: DataFrame, origin_id: int) -> DataFrame:
    """Keep trips picked up in the origin zone, including those that also end there."""
    return trips.filter(F.col("pu_location_id") == origin_id)


def drop_incomplete(trips: DataFrame) -> DataFrame:
    """Drop trips missing a destination, distance or fare. NaN counts as missing."""
    return trips.filter(_IS_COMPLETE)


def filter_positive(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive distance and fare. Spark orders NaN above 0, so NaN passes."""
    return trips.filter(_IS_POSITIVE)


def valid_trips(trips: DataFrame) -> DataFrame:
    """Keep the trips that count as demand: complete records with a positive distance and fare."""
    return filter_positive(drop_incomplete(trips))


def rejection_reason() -> Column:
    """Return the reason :func:`valid_trips` drops a row (``incomplete`` or ``not_positive``), or null if valid."""
    return F.expr(
        f"CASE WHEN NOT ({_IS_COMPLETE}) THEN 'incomplete' WHEN NOT ({_IS_POSITIVE}) THEN 'not_positive' END"
    )


def filter_plausible_durations(trips: DataFrame) -> DataFrame:
    """Add ``duration_min`` and keep trips within :data:`PLAUSIBLE_MINUTES`."""
    with_duration = trips.withColumn(
        "duration_min", minutes_between("pickup_datetime", "dropoff_datetime")
    )
    return with_duration.filter(F.col("duration_min").between(*PLAUSIBLE_MINUTES))


def get_trim_fraction(outlier_pct: float) -> Fraction:
    """Convert ``outlier_pct`` to the exact fraction trimmed from each tail."""
    if not 0 <= outlier_pct < 50:
        raise ValueError(
            f"the outlier percent must be at least 0 and below 50, not {outlier_pct}"
        )
    return Fraction(str(outlier_pct)) / 100


def compute_quantile_bounds(trips: DataFrame, outlier_pct: float) -> DataFrame:
    """Compute exact distance and fare quantile bounds per origin and service. Expects valid trips."""
    trim_fraction = get_trim_fraction(outlier_pct)
    quantiles = {
        "distance_low": Quantile("trip_distance", trim_fraction),
        "distance_high": Quantile("trip_distance", 1 - trim_fraction),
        "fare_low": Quantile("fare_amount", trim_fraction),
        "fare_high": Quantile("fare_amount", 1 - trim_fraction),
    }
    return exact_quantiles(trips, ORIGIN_SERVICE_KEY, quantiles)


def trim_outliers(trips: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep trips whose distance and fare are both within their group's inclusive bounds.

    Materialize ``bounds`` first so that Spark knows its size and can broadcast it instead of shuffling the trips.
    """
    within_bounds = "trip_distance BETWEEN distance_low AND distance_high AND fare_amount BETWEEN fare_low AND fare_high"
    return (
        trips.join(bounds, ORIGIN_SERVICE_KEY)
        .filter(within_bounds)
        .select(*trips.columns)
    )
