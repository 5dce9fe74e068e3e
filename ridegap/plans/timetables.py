"""Bus timetable analyses. Monday is used as the representative weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.jobs import feeds
from ridegap.operators import headways, schedule
from ridegap.sources.inputs import ParquetInputs
from ridegap.study import Study
from ridegap.workspace import create_scratch_folder


def gtfs_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with foreign key violations or malformed numbers, by feed and error type."""
    return feeds.validate(
        ParquetInputs(spark, data_dir), create_scratch_folder(spark, "feed-problems")
    )


def trip_first_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first departure time and its hour of day for each scheduled trip."""
    return schedule.get_first_departures(
        ParquetInputs(spark, data_dir).gtfs("stop_times")
    )


def route_hourly_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday departure counts and headways per route, direction and hour."""
    return headways.compute_hourly_headway(
        Study.of_tables(spark, data_dir).hourly_departures
    )


def route_period_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak and off-peak headways per route and direction, flagging the representative direction."""
    return Study.of_tables(spark, data_dir).direction_headways.drop("by_hour")


def stop_departure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive buses at each stop, which hourly counts do not capture."""
    return schedule.compute_stop_headways(
        Study.of_tables(spark, data_dir).weekday_calls
    )


def route_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips per route and service date."""
    inputs = ParquetInputs(spark, data_dir)
    return schedule.aggregate_daily_service(
        inputs.gtfs("trips"), inputs.gtfs("calendar")
    )
