"""Bus job: compute the zones, names and headways of each route that intersects the origin zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridegap import defaults
from ridegap.jobs.reporting import (
    report_rejects,
    report_aggregates,
    validate_numeric_columns,
)
from ridegap.operators import coverage, shapes
from ridegap.sources.inputs import BUS_TABLES, RawFileInputs
from ridegap.sources.parquet import write_table
from ridegap.sources.route_json import write_route_json
from ridegap.study import Study


def validate_shapes(
    study: Study, rejects_dir: str | None = None, strict: bool = False
) -> int:
    """Report malformed shape rows. In strict mode without ``rejects_dir``, fail on the first invalid number."""
    shape_rows = study.inputs.gtfs("shapes")
    description = "malformed shape rows"
    if strict and rejects_dir is None:
        validate_numeric_columns(shape_rows, shapes.NUMERIC_COLUMNS, description)
    return report_rejects(
        shapes.get_malformed_shape_rows(shape_rows), description, rejects_dir, strict
    )


def publish(
    study: Study, output_dir: str, strict: bool = False, rejects_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per route that intersects the origin zone."""
    study.inputs.check_gtfs(BUS_TABLES)
    documents = study.route_documents
    validate_shapes(study, rejects_dir, strict)
    routes = write_route_json(documents, output_dir)
    report_aggregates(
        routes, f"bus routes that touch zone {study.origin_id}", routes="count(*)"
    )
    return routes


def run(
    spark: SparkSession,
    feed_dirs: Sequence[str],
    zones_path: str,
    output_dir: str,
    origin_id: int = defaults.ORIGIN_ID,
    zones_srid: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`publish` on GTFS feed directories and a boundary file. Agency and calendar files are optional."""
    inputs = RawFileInputs(
        spark, feed_dirs=feed_dirs, zones_path=zones_path, zones_srid=zones_srid
    )
    return publish(Study(inputs, origin_id), output_dir, strict)


def publish_route_zones(study: Study, output_dir: str) -> DataFrame:
    """Write the route-to-zone mapping for all routes, regardless of origin, for reuse by downstream jobs."""
    study.inputs.check_gtfs(["trips", "shapes"])
    return write_table(
        coverage.build_route_zone_pairs(study.route_polygons), output_dir
    )
