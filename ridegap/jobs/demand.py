"""Demand job: aggregate trip count, distance and fare by destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap import defaults
from ridegap.operators import demand, trips
from ridegap.operators.balance import repartition_for_parallelism
from ridegap.operators.keys import ZONE_PAIR_KEY
from ridegap.sources.delimited import write_csv
from ridegap.sources.inputs import RawFileInputs
from ridegap.sources.parquet import write_table
from ridegap.study import Study
from ridegap.workspace import materialize

# File name of the zone lookup table in the trip data directory.
LOOKUP_FILE = "taxi_zone_lookup.csv"


def publish(
    study: Study, output_dir: str, outlier_pct: float = 0.0, exact_median: bool = False
) -> DataFrame:
    """Write per-destination statistics for the origin to a single CSV file, sorted by descending trip count.

    :param outlier_pct: percentage of trips to trim from each tail of distance and fare, per service type.
    :param exact_median: compute the exact median fare instead of an approximation, at the cost of an extra pass.
    """
    should_trim = trips.get_trim_fraction(outlier_pct) > 0
    df = study.origin_trips.select(
        "service_type", *ZONE_PAIR_KEY, "trip_distance", "fare_amount"
    )
    lookup = study.lookup
    if should_trim or exact_median:
        df = materialize(df, "origin-trips")
    if should_trim:
        df = trips.trim_outliers(
            df, materialize(trips.compute_quantile_bounds(df, outlier_pct), "bounds")
        )
    stats = demand.attach_zone_names(
        demand.compute_stats_with_median(df, exact=exact_median), lookup
    )
    return write_csv(stats, output_dir, [F.desc("trip_count"), "do_location_id"])


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    origin_id: int = defaults.ORIGIN_ID,
    outlier_pct: float = 0.0,
    exact_median: bool = False,
) -> DataFrame:
    """Run :func:`publish` on a directory containing the trip files and the zone lookup."""
    inputs = RawFileInputs(
        spark, trip_dir=data_dir, lookup_path=f"{data_dir}/{LOOKUP_FILE}"
    )
    return publish(Study(inputs, origin_id), output_dir, outlier_pct, exact_median)


def publish_all_origins(study: Study, output_dir: str) -> DataFrame:
    """Write demand statistics for every origin-destination pair, partitioned by origin."""
    stats = demand.compute_stats_with_median(
        study.city_trips, ZONE_PAIR_KEY, exact=True
    )
    stats_by_origin = repartition_for_parallelism(
        demand.attach_zone_names(stats, study.lookup), "pu_location_id"
    )
    return write_table(stats_by_origin, output_dir, partition_by="pu_location_id")
