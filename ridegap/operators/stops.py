"""Filter stations and bus stops and project them to planar coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.projection import is_valid_position, to_plane
from ridegap.operators.keys import STOP_KEY
from ridegap.sources.schemas import STATION_LOCATION_TYPE

NUMBER_COLUMNS = ("stop_lon", "stop_lat")


def has_valid_coordinates() -> Column:
    """Return whether a stop's coordinates can be projected."""
    return is_valid_position(F.col("stop_lon"), F.col("stop_lat"))


def filter_stations(stops: DataFrame) -> DataFrame:
    """Keep stations, excluding platforms and entrances. ``location_type`` must match exactly."""
    return stops.filter(F.col("location_type") == STATION_LOCATION_TYPE)


def get_stops_with_invalid_coordinates(stops: DataFrame) -> DataFrame:
    """Return the rows that :func:`make_points` drops for missing or invalid coordinates."""
    return stops.filter(~has_valid_coordinates().eqNullSafe(True))


def make_points(stops: DataFrame) -> DataFrame:
    """Project stops with valid coordinates to planar ``x`` and ``y``. Duplicates are preserved."""
    projected = stops.filter(has_valid_coordinates()).withColumns(
        to_plane("try_cast(stop_lon AS DOUBLE)", "try_cast(stop_lat AS DOUBLE)")
    )
    return projected.select(*STOP_KEY, "stop_name", "location_type", "x", "y")


def filter_served_stops(points: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Keep stops served by at least one trip in the same feed."""
    return points.join(stop_times.select(*STOP_KEY).distinct(), STOP_KEY, "left_semi")


def filter_bus_stops(points: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Keep served stops that are not stations. See :func:`filter_served_stops`."""
    return filter_served_stops(
        points.filter(~F.col("location_type").eqNullSafe(STATION_LOCATION_TYPE)),
        stop_times,
    )
