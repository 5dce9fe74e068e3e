"""Subway job: count the stations in each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.jobs.reporting import (
    report_rejects,
    report_aggregates,
    validate_numeric_columns,
)
from ridegap.operators import stops
from ridegap.sources.delimited import write_csv
from ridegap.sources.inputs import RawFileInputs
from ridegap.study import Study


def publish(
    study: Study, output_dir: str, strict: bool = False, rejects_dir: str | None = None
) -> DataFrame:
    """Write station coverage for every zone in the lookup table to a single CSV, sorted by zone ID."""
    study.inputs.check_gtfs(["stops"])
    stations = stops.filter_stations(study.inputs.gtfs("stops"))
    description = "stations with malformed coordinates"
    if strict and rejects_dir is None:
        validate_numeric_columns(stations, stops.NUMBER_COLUMNS, description)
    report_rejects(
        stops.get_stops_with_invalid_coordinates(stations),
        description,
        rejects_dir,
        strict,
    )
    zones = write_csv(study.station_coverage, output_dir, ["location_id"])
    report_aggregates(
        zones,
        "subway coverage",
        stations="coalesce(sum(station_count), 0)",
        zones="count(*)",
        covered_zones="count_if(has_subway)",
    )
    return zones


def run(
    spark: SparkSession,
    stops_path: str,
    zones_path: str,
    lookup_path: str,
    output_dir: str,
    zones_srid: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`publish` on a stops file, a zone boundary file and the zone lookup table."""
    inputs = RawFileInputs(
        spark,
        stops_path=stops_path,
        zones_path=zones_path,
        zones_srid=zones_srid,
        lookup_path=lookup_path,
    )
    return publish(Study(inputs), output_dir, strict)
