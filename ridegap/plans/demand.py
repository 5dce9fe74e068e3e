"""Taxi demand analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.jobs import demand as demand_job
from ridegap.jobs import trips as trip_jobs
from ridegap.operators import audits, demand, sketches
from ridegap.study import Study
from ridegap.workspace import create_scratch_folder


def origin_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport trip counts, distances and fares by destination, with an approximate median fare."""
    return demand_job.publish(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "demand")
    )


def origin_zone_stats_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport trips by destination after a 1% outlier trim per service, with an exact median fare."""
    study = Study.of_tables(spark, data_dir)
    return demand_job.publish(
        study, create_scratch_folder(spark, "demand"), outlier_pct=1, exact_median=True
    )


def od_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citywide trip counts, distances and fares by origin and destination, with an exact median fare."""
    return demand_job.publish_all_origins(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "zone-pairs")
    )


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unfiltered trips of both taxi services in a common schema, with operator names."""
    return trip_jobs.ingest(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "trips")
    )


def trimmed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips from all origins, trimming the top and bottom 1% of each service's distances and fares."""
    return trip_jobs.trim_outliers(
        Study.of_tables(spark, data_dir),
        create_scratch_folder(spark, "trimmed"),
        outlier_pct=1,
    )


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each trip file for rejected rows by reason, misfiled rows and duplicates."""
    return trip_jobs.audit(
        Study.of_tables(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def trip_refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and refunded trips inflate cleaned demand per zone pair."""
    return trip_jobs.reconcile_refunds(
        Study.of_tables(spark, data_dir),
        create_scratch_folder(spark, "unmatched-refunds"),
    )


def zone_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile zone IDs across trips, the lookup table and polygons to find demand with no zone name or geometry."""
    study = Study.of_tables(spark, data_dir)
    return audits.audit_zone_ids(study.all_trips, study.lookup, study.polygons)


def origin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup zones by trip count to identify origins worth studying."""
    study = Study.of_tables(spark, data_dir)
    return demand.rank_origins(study.city_trips, study.lookup)


def operator_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly shares of airport trips for street-hail taxis and ride-hail operators."""
    return demand.compute_operator_shares(Study.of_tables(spark, data_dir).origin_trips)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounds for a 2% outlier trim per origin and service in a single pass."""
    return sketches.estimate_outlier_bounds(
        Study.of_tables(spark, data_dir).city_trips, outlier_pct=2
    )


def approx_od_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per zone pair in a single pass to inform ticket pricing."""
    return sketches.estimate_fare_quantiles(Study.of_tables(spark, data_dir).city_trips)


def approx_od_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active hours and days per zone pair to distinguish steady demand from one-off spikes."""
    return sketches.estimate_active_hours(Study.of_tables(spark, data_dir).city_trips)
