"""Models trained on taxi trips and evaluated on an end-of-year holdout period."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ridegap.jobs import models
from ridegap.models import clustering, rides
from ridegap.study import Study
from ridegap.workspace import create_scratch_folder

TEST_FROM = datetime.date(2025, 11, 1)
FORECAST_FROM = datetime.date(2025, 12, 4)


def fare_model(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train on earlier trips and predict fares for later ones to estimate the price a new route competes with."""
    task = rides.build_fare_task(Study.of_tables(spark, data_dir).valid_trips)
    return models.train_and_score(
        task, test_from, create_scratch_folder(spark, "fare-model")
    ).rows


def trip_duration_model(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train on earlier trips and predict later trip durations in minutes to estimate a new route's running time."""
    study = Study.of_tables(spark, data_dir)
    task = rides.build_duration_task(study.valid_trips, study.centroids)
    return models.train_and_score(
        task, test_from, create_scratch_folder(spark, "duration-model")
    ).rows


def destination_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: datetime.date = FORECAST_FROM
) -> DataFrame:
    """Return four weeks of forecast and actual daily airport trip counts per destination."""
    return models.forecast_destinations(
        Study.of_tables(spark, data_dir), first_day
    ).rows


def gravity_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips between zones with a gravity model of zone size and distance to find anomalous demand."""
    return models.fit_flow_model(Study.of_tables(spark, data_dir)).rows


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly profile to identify commuter, evening or all-day demand."""
    return clustering.cluster_by_hourly_profile(
        Study.of_tables(spark, data_dir).city_trips
    )
