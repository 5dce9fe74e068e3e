"""Builders for small test DataFrames and files. All names and values are synthetic."""

from __future__ import annotations

import json
import math
import struct
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegap.sources import schemas

NOON = datetime(2025, 3, 3, 12)

TRIPS_SCHEMA = """
    service_type string, operator string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    pu_location_id bigint, do_location_id bigint, trip_distance double, fare_amount double"""

PROJECTED_PRJ = (
    b'PROJCS["Plane",GEOGCS["NAD83",AUTHORITY["EPSG","4269"]],AUTHORITY["EPSG","2263"]]'
)
GEOGRAPHIC_PRJ = (
    b'GEOGCS["WGS 84",UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]'
)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Omitted columns are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def gtfs(spark: SparkSession, name: str, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a GTFS table from values for the space-separated ``columns``. The feed defaults to ``a``."""
    return table(
        spark,
        schemas.gtfs_schema(name),
        [{"gtfs_source": "a"} | dict(zip(columns.split(), r)) for r in rows],
    )


def trips(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of taxi trips. Omitted columns default to a valid yellow trip from zone 132 to zone 1."""
    defaults = dict(
        zip(
            StructType.fromDDL(TRIPS_SCHEMA).names,
            ("yellow", "yellow", NOON, None, 132, 1, 2.0, 10.0),
        )
    )
    return table(
        spark,
        TRIPS_SCHEMA,
        [defaults | dict(zip(columns.split(), row)) for row in rows],
    )


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    """Return a bounding box as a closed, clockwise ring."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def polygons(spark: SparkSession, zones: list[tuple[int, list]]) -> DataFrame:
    """Build a DataFrame of zone polygons from ``(location_id, parts)`` pairs. Features are numbered from 1."""
    rows = [
        (feature_id, zone_id, f"Zone {zone_id}", "Town", parts)
        for feature_id, (zone_id, parts) in enumerate(zones, start=1)
    ]
    return table(
        spark, schemas.ZONE_POLYGONS_SCHEMA.replace("locationid", "location_id"), rows
    )


def project(lon: float, lat: float) -> tuple[float, float]:
    """Project to EPSG:2263 via the isometric latitude, a formulation that the library does not use."""
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)

    def isometric_lat(degrees: float) -> float:
        sine = math.sin(math.radians(degrees))
        return math.atanh(sine) - e * math.atanh(e * sine)

    def parallel_radius_ft(degrees: float) -> float:
        angle = math.radians(degrees)
        return (
            6378137
            / (1200 / 3937)
            * math.cos(angle)
            / math.sqrt(1 - (e * math.sin(angle)) ** 2)
        )

    north, south = 41 + 2 / 60, 40 + 40 / 60
    cone_constant = math.log(parallel_radius_ft(south) / parallel_radius_ft(north)) / (
        isometric_lat(north) - isometric_lat(south)
    )
    radius, origin_radius = (
        parallel_radius_ft(south)
        / cone_constant
        * math.exp(cone_constant * (isometric_lat(south) - isometric_lat(phi)))
        for phi in (lat, 40 + 10 / 60)
    )
    theta = cone_constant * math.radians(lon + 74)
    return 984250 + radius * math.sin(theta), origin_radius - radius * math.cos(theta)


def shp_bytes(shapes: list[list[list[tuple]] | None]) -> bytes:
    """Serialize a ``.shp`` file with one record per list of rings, or a null record for ``None``."""
    body = b""
    for record_number, rings in enumerate(shapes, start=1):
        record = struct.pack("<i", 0)
        if rings is not None:
            offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            coords = [value for ring in rings for vertex in ring for value in vertex]
            record_format = f"<i32xii{len(offsets)}i{len(coords)}d"
            record = struct.pack(
                record_format, 5, len(rings), len(coords) // 2, *offsets, *coords
            )
        body += struct.pack(">ii", record_number, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def dbf_bytes(field_names: list[str], records: list[tuple]) -> bytes:
    """Serialize a ``.dbf`` file in which every field is 30 bytes of text."""
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_names),
        1 + 30 * len(field_names),
    )
    fields = b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"C", 30) for name in field_names
    )
    rows = b"".join(
        b" " + b"".join(str(value).encode().ljust(30) for value in record)
        for record in records
    )
    return header + fields + b"\r" + rows + b"\x1a"


def geojson_bytes(features: list[tuple[dict | None, dict | None]]) -> bytes:
    """Serialize ``(properties, geometry)`` pairs as a GeoJSON FeatureCollection."""
    feature_dicts = [
        {"type": "Feature", "properties": properties, "geometry": geometry}
        for properties, geometry in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": feature_dicts}, ensure_ascii=False
    ).encode()


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_trip_file(
    folder: Path,
    name: str,
    rows: list[tuple],
    id_type: pa.DataType = pa.int64(),
    **extra_columns,
) -> None:
    """Write ``(pickup, origin, destination, miles, fare)`` rows to a monthly trip file in its family's raw schema."""
    pickups, origins, destinations, miles, fares = (
        [row[index] for row in rows] for index in range(5)
    )
    is_yellow = name.startswith("yellow")
    columns = {
        "tpep_pickup_datetime" if is_yellow else "pickup_datetime": pa.array(
            pickups, pa.timestamp("us")
        ),
        "PULocationID": pa.array(origins, id_type),
        "DOLocationID": pa.array(destinations, id_type),
        "trip_distance" if is_yellow else "trip_miles": pa.array(miles, pa.float64()),
        "fare_amount" if is_yellow else "base_passenger_fare": pa.array(
            fares, pa.float64()
        ),
        "store_and_fwd_flag" if is_yellow else "hvfhs_license_num": pa.array(
            ["HV0003"] * len(rows), pa.string()
        ),
    }
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns | extra_columns), folder / name)
