"""Tests for boundary release ingestion. All files built here, valid or corrupt, are synthetic."""

from __future__ import annotations

import json
import struct
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from ridegap.plans import geography
from ridegap.plans.steps import spatial_steps
from ridegap.sources import geojson, schemas
from tests.builders import (
    NOON,
    PROJECTED_PRJ,
    box,
    dbf_bytes,
    polygons,
    project,
    shp_bytes,
    table,
)
from tests.comparison import assert_rows

SHELL = box(-74.0, 40.6, -73.9, 40.7)
HOLE = box(-73.98, 40.62, -73.96, 40.64)[::-1]
POLYGON = {"type": "Polygon", "coordinates": [SHELL, HOLE]}


def project_polygons(parts):
    return [
        [[project(*vertex) for vertex in ring] for ring in rings] for rings in parts
    ]


def make_boundary_files_df(
    spark, files: dict[str, bytes], modified_at: datetime = NOON
):
    return table(
        spark,
        schemas.BOUNDARY_FILES_SCHEMA,
        [(path, modified_at, content) for path, content in files.items()],
    )


def make_shapefile_set(
    stem: str, shapes: list, zone_ids: list, prj: bytes = PROJECTED_PRJ
) -> dict[str, bytes]:
    attributes = dbf_bytes(
        ["borough", "LocationID", "zone"],
        [("", zone_id, " Peñarrú") for zone_id in zone_ids],
    )
    return {
        f"{stem}.shp": shp_bytes(shapes),
        f"{stem}.dbf": attributes,
        f"{stem}.prj": prj,
    }


@pytest.fixture(scope="module")
def sample_files(city_dir) -> dict[str, bytes]:
    return {
        row["file_path"]: row["content"]
        for row in pq.read_table(f"{city_dir}/boundary_files.parquet").to_pylist()
    }


def test_sample_geojson_matches_stdlib_json_parsing(spark, city_dir, sample_files):
    expected, expected_id_properties = [], []
    for path in (path for path in sample_files if path.endswith(".geojson")):
        try:
            features = json.loads(sample_files[path])["features"]
            id_property = [
                name
                for name in geojson.ID_PROPERTIES
                if any(name in f["properties"] for f in features)
            ][0]
            zone_ids = [int(feature["properties"][id_property]) for feature in features]
        except (ValueError, LookupError):
            continue
        expected_id_properties.append((path, id_property, zone_ids, None))
        for feature_no, (feature, zone_id) in enumerate(
            zip(features, zone_ids), start=1
        ):
            geometry = feature["geometry"]
            properties = feature["properties"]
            parts = geometry and (
                [geometry["coordinates"]]
                if geometry["type"] == "Polygon"
                else geometry["coordinates"]
            )
            expected.append(
                (
                    path,
                    feature_no,
                    zone_id,
                    properties.get("zone"),
                    properties.get("borough"),
                    parts,
                )
            )

    resolved_df = spatial_steps.resolve_zone_id(spark, city_dir)
    assert_rows(
        resolved_df.filter("problem IS NULL AND id_property != ''"),
        expected_id_properties,
    )
    geographic_df = spatial_steps.scan_zones_geojson(spark, city_dir).filter(
        "problem IS NULL"
    )
    assert_rows(geographic_df.drop("modified_at", "problem", "srid"), expected)
    expected_projected = [
        (*attributes, parts and project_polygons(parts))
        for *attributes, parts in expected
    ]
    assert_rows(geography.zones_geojson_ingest(spark, city_dir), expected_projected)


def test_sample_shapefiles_round_trip_to_original_bytes(spark, city_dir, sample_files):
    decoded = (
        spatial_steps.scan_zones_shapefile(spark, city_dir)
        .filter("problem IS NULL")
        .collect()
    )
    assert len({row.file_path for row in decoded}) > 10
    for row in decoded:
        index = sample_files[row.file_path.replace(".shp", ".shx")]
        offset_words, length_words = struct.unpack_from(
            ">ii", index, 92 + 8 * row.feature_no
        )
        record = sample_files[row.file_path][2 * offset_words + 8 :][: 2 * length_words]
        rings = row.geometry and [ring for part in row.geometry for ring in part]
        assert shp_bytes([rings])[108 + 36 :] == record[36:]
        for part in row.geometry or ():
            clockwise = [
                sum((b.x - a.x) * (b.y + a.y) for a, b in pairwise(ring)) > 0
                for ring in part
            ]
            assert clockwise == [True] + [False] * (len(part) - 1)

    expected_projected = [
        (
            row.file_path,
            row.feature_no,
            (
                project_polygons(row.geometry)
                if row.geometry and row.srid == 4326
                else row.geometry
            ),
        )
        for row in decoded
    ]
    ingested_df = geography.zones_shapefile_ingest(spark, city_dir)
    assert_rows(
        ingested_df.select("file_path", "feature_no", "geometry"), expected_projected
    )


def test_dissolving_sample_releases_preserves_all_polygon_parts(spark, city_dir):
    parts_by_zone = {}
    for row in spatial_steps.reproject(spark, city_dir).orderBy("feature_no").collect():
        parts_by_zone.setdefault((row.file_path, row.location_id), []).extend(
            row.geometry or ()
        )
    assert all(
        900_000 < part[0][0].x < 1_100_000
        for parts in parts_by_zone.values()
        for part in parts
    )
    assert_rows(
        spatial_steps.dissolve_zone(spark, city_dir),
        [(*key, parts) for key, parts in parts_by_zone.items()],
    )
