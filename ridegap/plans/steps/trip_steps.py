"""Intermediate steps that derive demand per destination from raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.functions import labels
from ridegap.operators import demand, trips
from ridegap.sources.inputs import ParquetInputs
from ridegap.study import Study
from ridegap.workspace import materialize


def summarize_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and pickup time range for each trip file."""
    return (
        Study.of_tables(spark, data_dir)
        .all_trips.groupBy("service_type", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def normalize_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize yellow taxi trips to the common trip schema."""
    return trips.normalize_yellow(
        ParquetInputs(spark, data_dir).raw_trips()["yellow"]
    ).select(*trips.TRIP_COLUMNS)


def normalize_hvfhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ride-hail (HVFHV) trips to the common trip schema."""
    return trips.normalize_hvfhv(
        ParquetInputs(spark, data_dir).raw_trips()["hvfhv"]
    ).select(*trips.TRIP_COLUMNS)


def decode_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per license code and map each code to its operator."""
    hvfhv_df = ParquetInputs(spark, data_dir).raw_trips()["hvfhv"]
    license_counts_df = hvfhv_df.groupBy("hvfhs_license_num").agg(
        F.count("*").alias("trip_count")
    )
    return license_counts_df.withColumn(
        "operator", labels.decode_operator("hvfhs_license_num")
    )


def filter_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with an airport pickup, including invalid rows."""
    study = Study.of_tables(spark, data_dir)
    return trips.filter_origin(study.all_trips, study.origin_id).select(
        *trips.TRIP_COLUMNS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a missing destination, distance or fare, across all origins."""
    return trips.drop_incomplete(Study.of_tables(spark, data_dir).all_trips).select(
        *trips.TRIP_COLUMNS
    )


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips: complete rows with a positive distance and fare."""
    return trips.filter_positive(drop_incomplete(spark, data_dir))


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantile bounds for a 1% outlier trim per origin and service."""
    return trips.compute_quantile_bounds(
        Study.of_tables(spark, data_dir).city_trips, outlier_pct=1
    )


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid airport trips after a 1% outlier trim."""
    valid_df = Study.of_tables(spark, data_dir).origin_trips.select(*trips.TRIP_COLUMNS)
    return trips.trim_outliers(
        valid_df,
        materialize(trips.compute_quantile_bounds(valid_df, outlier_pct=1), "bounds"),
    )


def destination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport trip counts, distances and fares by destination ID."""
    return demand.compute_destination_stats(
        Study.of_tables(spark, data_dir).origin_trips
    )


def median_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median fare from the airport to each destination."""
    return demand.compute_median_fare(Study.of_tables(spark, data_dir).origin_trips)


def join_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport trip statistics per destination, joined with zone name and borough."""
    return Study.of_tables(spark, data_dir).demand
