"""Tests for CRS detection from a ``.prj`` without an EPSG code, which requires all WKT parameters to match."""

from __future__ import annotations

import pytest

from ridegap.jobs import bus, subway
from tests.builders import box, dbf_bytes, shp_bytes, write_files

GEOGRAPHIC_WKT = """GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],
    PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]"""
PROJECTED_WKT = f"""PROJCS["Any [title] (feet)",{GEOGRAPHIC_WKT.replace("223563", "222101")},PROJECTION["Lambert_Conformal_Conic"],
    PARAMETER["False_Easting",984250.0],PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-74.0],
    PARAMETER["Standard_Parallel_1",40.66666666666666],PARAMETER["Standard_Parallel_2",41.03333333333333],
    parameter [ "Latitude_Of_Origin" , 40.16666666666666 ],UNIT["Foot_US",0.3048006096012192]]"""


def make_shapefile_set(stem: str, prj: str, rings: list) -> dict:
    dbf = dbf_bytes(["LocationID"], [(132,)] * len(rings))
    return {
        f"{stem}.shp": shp_bytes([ring and [ring] for ring in rings]),
        f"{stem}.dbf": dbf,
        f"{stem}.prj": prj,
    }


def test_bus_and_subway_jobs_infer_crs_from_wkt(spark, tmp_path):
    files = make_shapefile_set(
        "zones", PROJECTED_WKT, [box(900_000, 0, 1_100_000, 400_000)]
    ) | {
        "lookup.csv": "LocationID,Borough,Zone\n132,West,Airport\n",
        "feed/stops.txt": "stop_id,stop_lat,stop_lon,location_type\na,40.6,-74,1\n",
        "feed/routes.txt": "route_id\nr\n",
        "feed/trips.txt": "route_id,trip_id,shape_id,service_id\nr,1,s,daily\n",
        "feed/stop_times.txt": "trip_id,stop_sequence,departure_time\n",
        "feed/shapes.txt": "shape_id,shape_pt_lon,shape_pt_lat,shape_pt_sequence\ns,-74,40.6,1\ns,-74,40.7,2\n",
    }
    data_dir = write_files(tmp_path, files)
    zones_path = f"{data_dir}/zones.shp"
    assert (
        bus.run(spark, [f"{data_dir}/feed"], zones_path, f"{data_dir}/routes")
        .first()
        .route_id
        == "r"
    )
    stations_df = subway.run(
        spark,
        f"{data_dir}/feed/stops.txt",
        zones_path,
        f"{data_dir}/lookup.csv",
        f"{data_dir}/stations",
    )
    assert stations_df.first().station_count == 1
