"""Schemas for input tables and stored results."""

from __future__ import annotations

from collections.abc import Iterable

from ridegap.errors import MissingColumnError
from ridegap.functions.geometry import GEOMETRY_TYPE

YELLOW_TRIPS_SCHEMA = """
    source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, pulocationid bigint, dolocationid bigint,
    payment_type bigint, fare_amount double, tip_amount double, tolls_amount double"""

HVFHV_TRIPS_SCHEMA = """
    source_file string, hvfhs_license_num string, request_datetime timestamp_ntz,
    pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid bigint,
    dolocationid bigint, trip_miles double, base_passenger_fare double, tolls double, tips double,
    shared_request_flag string"""

ZONE_LOOKUP_SCHEMA = "locationid bigint, zone string, borough string"

ZONE_POLYGONS_SCHEMA = f"objectid bigint, locationid bigint, zone string, borough string, geometry {GEOMETRY_TYPE}"

BOUNDARY_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"

# GTFS location_type for a station, as opposed to a platform or entrance.
STATION_LOCATION_TYPE = "1"

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Columns read from each GTFS table, all as strings.
GTFS_COLUMNS = {
    "agency": ("agency_id", "agency_name", "agency_url", "agency_lang"),
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
    "trips": (
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
    ),
    "stop_times": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
    ),
    "shapes": ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ),
}

DEMAND_RESULT_SCHEMA = """
    do_location_id bigint, zone string, borough string, trip_count bigint, avg_distance_mi double,
    total_distance_mi double, avg_fare double, total_fare double, fare_median double"""

ROUTE_RESULT_SCHEMA = """
    route_id string, route_name string, route_long_name string, agency string, gtfs_source string,
    covered_zones array<struct<location_id:bigint,zone:string,borough:string>>,
    headway_min struct<peak:double,offpeak:double,by_hour:map<string,double>>"""

STATION_RESULT_SCHEMA = "location_id bigint, zone string, borough string, has_subway boolean, station_count bigint"


def gtfs_schema(table: str) -> str:
    """Return the DDL schema for a GTFS table that combines multiple feeds."""
    return ", ".join(f"{name} string" for name in ("gtfs_source", *GTFS_COLUMNS[table]))


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise an error naming the source and any missing required columns. Matching is case-insensitive."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")
