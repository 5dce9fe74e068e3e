"""Intermediate steps that derive route names and headways from raw GTFS tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.errors import MalformedInputError
from ridegap.functions import parsing
from ridegap.jobs.reporting import validate_numeric_columns
from ridegap.operators import coverage, feeds, headways, schedule, shapes, stops
from ridegap.operators.keys import ROUTE_KEY, SHAPE_KEY, TRIP_KEY
from ridegap.sources.inputs import ParquetInputs
from ridegap.study import Study


def namespace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled trips with IDs namespaced to be unique across feeds."""
    return feeds.namespace_ids(ParquetInputs(spark, data_dir).gtfs("trips"))


def split_namespaced_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each namespaced trip ID into its feed and original ID."""
    feed, bare_id = parsing.split_namespaced_id(F.col("trip_id"))
    return namespace_ids(spark, data_dir).select(
        "trip_id", feed.alias("gtfs_source"), bare_id.alias("bare_id")
    )


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop time's raw ``stop_sequence`` and its numeric value, which is null if malformed."""
    sequence = parsing.cast_lenient(F.col("stop_sequence"))
    return (
        ParquetInputs(spark, data_dir)
        .gtfs("stop_times")
        .select(*TRIP_KEY, "stop_sequence", sequence.alias("sequence"))
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count and strict validation result for each numeric shape and station column."""
    inputs = ParquetInputs(spark, data_dir)

    def check_column(df: DataFrame, name: str) -> DataFrame:
        try:
            validate_numeric_columns(df, [name], "malformed rows")
            is_valid = True
        except MalformedInputError:
            is_valid = False
        return df.selectExpr(
            f"'{name}' AS column_name",
            f"count({name}) AS value_count",
            f"{is_valid} AS passes",
        )

    stations_df = stops.filter_stations(inputs.gtfs("stops"))
    shape_results = [
        check_column(inputs.gtfs("shapes"), name) for name in shapes.NUMERIC_COLUMNS
    ]
    return reduce(
        DataFrame.union,
        shape_results
        + [check_column(stations_df, name) for name in stops.NUMBER_COLUMNS],
    )


def gtfs_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop time's raw ``departure_time`` and its parsed hour of day."""
    hour = parsing.gtfs_hour(F.col("departure_time")).alias("departure_hour")
    return (
        ParquetInputs(spark, data_dir)
        .gtfs("stop_times")
        .select(*TRIP_KEY, "departure_time", hour)
    )


def get_weekday_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct services that run on Monday, the representative weekday."""
    return schedule.filter_services_by_weekday(
        ParquetInputs(spark, data_dir).gtfs("calendar"), "monday"
    )


def add_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips eligible for headway calculations, with their departure hour."""
    return Study.of_tables(spark, data_dir).departures


def count_weekday_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday departures per route, direction and hour, including those with an unparseable hour."""
    return Study.of_tables(spark, data_dir).hourly_departures


def label_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label hourly departure counts as peak or off-peak."""
    return headways.with_service_period(count_weekday_departures(spark, data_dir))


def select_representative_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative direction for each route."""
    directions_df = Study.of_tables(spark, data_dir).direction_headways
    return directions_df.filter("is_representative").select(*ROUTE_KEY, "direction_id")


def build_headway_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a struct of peak, off-peak and hourly headways for each route."""
    return Study.of_tables(spark, data_dir).route_headways


def join_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each route in the GTFS routes table to its operating agency."""
    inputs = ParquetInputs(spark, data_dir)
    return coverage.attach_agency(
        inputs.gtfs("routes").distinct(), inputs.gtfs("agency")
    )


def join_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display names for every route with a trip, including routes missing from the routes table."""
    inputs = ParquetInputs(spark, data_dir)
    scheduled_routes_df = (
        inputs.gtfs("trips")
        .filter("route_id IS NOT NULL")
        .select(*ROUTE_KEY)
        .distinct()
    )
    return coverage.attach_route_names(
        scheduled_routes_df, inputs.gtfs("routes")
    ).select(*ROUTE_KEY, "route_name", "route_long_name")
