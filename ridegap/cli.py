"""Command-line interface: ``python -m ridegap COMMAND --help``.

Each subcommand maps to a function below. Its parameters become options; those without a default are required.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridegap import defaults
from ridegap.errors import MalformedInputError, MissingColumnError
from ridegap.jobs import (
    boundaries,
    bus,
    candidates,
    demand,
    feeds,
    full_study,
    maps,
    subway,
    trips,
)
from ridegap.jobs.tables import build_tables
from ridegap.operators.shuttles import ShuttleRules, simulate_shuttle_loads
from ridegap.operators.spatial import ZoneIndex
from ridegap.operators.trips import get_trim_fraction
from ridegap.plans.catalog import PLANS
from ridegap.session import build_session
from ridegap.sources.boundaries import scan_boundary_files, scan_zone_map
from ridegap.sources.inputs import RawFileInputs
from ridegap.sources.parquet import write_table
from ridegap.streaming import demand as running_demand
from ridegap.streaming.ingest import follow_trips
from ridegap.streaming.trip_stream import TripStream
from ridegap.study import Study

_PREVIEW_ROWS = 15


def _parse_outlier_percent(text: str) -> float:
    try:
        get_trim_fraction(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return float(text)


_OPTIONS = {
    "data_dir": {"help": "folder of monthly trip files"},
    "lookup": {"help": "the zone list, as CSV"},
    "zones": {
        "help": "zone boundaries: a shapefile, a GeoJSON file or a folder of them"
    },
    "zones_srid": {
        "type": int,
        "help": "EPSG code, 2263 or 4326, of shapefiles whose .prj does not tell it",
    },
    "gtfs": {"nargs": "+", "help": "folders of GTFS feeds, or glob patterns for them"},
    "stops": {"help": "the subway's stops.txt"},
    "releases": {"help": "folder of boundary releases"},
    "tables": {"help": "folder with one Parquet table per input"},
    "demand_csv": {"help": "the demand job's result"},
    "routes_json": {"help": "the bus job's result"},
    "stations_csv": {
        "help": "the subway job's result; leave it out to study buses only"
    },
    "null_value": {
        "help": "text in the stored results that stands for a missing name, such as N/A"
    },
    "output": {"help": "folder for the result; an earlier result there is replaced"},
    "store": {"help": "folder in which the job keeps its table from run to run"},
    "origin_id": {"type": int, "help": "the zone to study (default %(default)s)"},
    "outlier_pct": {
        "type": _parse_outlier_percent,
        "help": "percent to cut from each end (default %(default)s)",
    },
    "exact_median": {
        "action": "store_true",
        "help": "compute the median fare exactly, in one more pass",
    },
    "top_n": {
        "type": int,
        "help": "length of the candidate list (default %(default)s)",
    },
    "seats": {"type": int, "help": "riders per bus (default %(default)s)"},
    "max_wait_min": {
        "type": int,
        "help": "longest wait of a bus's first rider (default %(default)s)",
    },
    "strict": {
        "action": "store_true",
        "help": "stop on malformed input instead of leaving it out",
    },
    "redo": {
        "action": "store_true",
        "help": "also run the stages that an earlier run finished",
    },
    "file_format": {
        "choices": ("shapefile", "geojson"),
        "help": "which of the releases to read",
    },
    "keep": {
        "choices": ("destinations", "candidates", "hours", "trips"),
        "help": "the table to keep current",
    },
    "files_per_batch": {"type": int, "help": "most files of each family in one batch"},
    "poll_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
    "name": {
        "choices": sorted(PLANS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _run_demand(
    spark,
    data_dir,
    output,
    origin_id=defaults.ORIGIN_ID,
    outlier_pct=0.0,
    exact_median=False,
):
    """Aggregate trip count, distance and fare by destination. The zone lookup must be in the trip directory."""
    return demand.run(spark, data_dir, output, origin_id, outlier_pct, exact_median)


def _run_bus(
    spark,
    gtfs,
    zones,
    output,
    origin_id=defaults.ORIGIN_ID,
    zones_srid=None,
    strict=False,
):
    """Compute the zones and headways of each bus route that intersects the origin zone."""
    return bus.run(spark, gtfs, zones, output, origin_id, zones_srid, strict)


def _run_subway(spark, stops, zones, lookup, output, zones_srid=None, strict=False):
    """Aggregate subway stations by zone."""
    return subway.run(spark, stops, zones, lookup, output, zones_srid, strict)


def _run_gaps(
    spark,
    demand_csv,
    routes_json,
    output,
    stations_csv=None,
    top_n=defaults.TOP_N,
    null_value=None,
):
    """Rank new-route candidates and summarize coverage from the demand, bus and subway job outputs."""
    results = candidates.StoredResults(
        spark, demand_csv, routes_json, stations_csv, null_value
    )
    return candidates.run(results, output, top_n)


def _run_map(
    spark,
    demand_csv,
    routes_json,
    zones,
    output,
    stations_csv=None,
    origin_id=defaults.ORIGIN_ID,
    zones_srid=None,
):
    """Build GeoJSON map layers from the stored job outputs."""
    results = candidates.StoredResults(spark, demand_csv, routes_json, stations_csv)
    return maps.run(results, zones, output, origin_id, zones_srid)


def _run_study(
    spark,
    data_dir,
    lookup,
    gtfs,
    stops,
    zones,
    output,
    origin_id=defaults.ORIGIN_ID,
    outlier_pct=0.0,
    top_n=defaults.TOP_N,
    zones_srid=None,
    strict=False,
    redo=False,
):
    """Run the demand, bus, subway and candidate jobs as one resumable pipeline."""
    inputs = RawFileInputs(spark, data_dir, lookup, zones, zones_srid, gtfs, stops)
    return full_study.run(
        Study(inputs, origin_id), output, outlier_pct, top_n, strict, resume=not redo
    )


def _ingest_trips(spark, data_dir, output):
    """Ingest both trip datasets into a single table."""
    return trips.ingest(Study(RawFileInputs(spark, data_dir)), output)


def _store_raw_trips(spark, data_dir, output):
    """Write each trip dataset with all source columns, and report schema differences between files."""
    return write_table(trips.store_raw(spark, data_dir, output), f"{output}/report")


def _reconcile_refunds(spark, data_dir, output):
    """Write demand per zone pair net of duplicate and refunded trips, and the refunds with no matching charge."""
    net_demand = trips.reconcile_refunds(
        Study(RawFileInputs(spark, data_dir)), f"{output}/unmatched"
    )
    return write_table(net_demand, f"{output}/demand")


def _audit_trips(spark, data_dir, output):
    """Report data quality for each trip file and quarantine invalid rows."""
    return write_table(
        trips.audit(Study(RawFileInputs(spark, data_dir)), f"{output}/quarantine"),
        f"{output}/report",
    )


def _trim_trips(spark, data_dir, output, outlier_pct=1.0):
    """Write the valid trips for all origins with outliers removed."""
    return trips.trim_outliers(
        Study(RawFileInputs(spark, data_dir)), output, outlier_pct
    )


def _merge_trips(spark, data_dir, store):
    """Merge new and republished trip files into stored totals per zone pair."""
    return trips.merge_files(spark, data_dir, store)


def _ingest_feeds(spark, gtfs, output):
    """Ingest GTFS feeds into six tables, namespacing ids to prevent collisions."""
    return write_table(feeds.ingest(spark, gtfs, output), f"{output}/report")


def _validate_feeds(spark, gtfs, output, strict=False):
    """Write the GTFS rows that have an orphaned foreign key or a malformed number."""
    return feeds.validate(RawFileInputs(spark, feed_dirs=gtfs), output, strict)


def _merge_feeds(spark, gtfs, zones, store, zones_srid=None):
    """Replace the stored routes and zones for the given feeds."""
    return feeds.merge_feed_folders(
        spark, gtfs, ZoneIndex(scan_zone_map(spark, zones, zones_srid)), store
    )


def _ingest_boundaries(
    spark, releases, file_format, output, zones_srid=None, strict=False
):
    """Ingest boundary releases as projected polygons, and list the rejects."""
    files = scan_boundary_files(spark, releases)
    if file_format == "geojson":
        return boundaries.ingest_geojson(files, output, strict)
    return boundaries.ingest_shapefiles(files, output, zones_srid)


def _locate_boundaries(spark, releases, output):
    """Report the CRS and extent of each shapefile set, and list the sets that cannot be georeferenced."""
    georeferenced = boundaries.locate_shapefiles(
        scan_boundary_files(spark, releases), f"{output}/unplaced"
    )
    return write_table(georeferenced, f"{output}/sets")


def _merge_boundaries(spark, releases, zones, store, zones_srid=None):
    """Upsert the latest boundary for each zone into the stored zone map."""
    files = scan_boundary_files(spark, releases)
    base_map = scan_zone_map(spark, zones, zones_srid)
    return boundaries.describe_map(
        boundaries.upsert_releases(files, base_map, store, zones_srid)
    )


def _run_stream(
    spark,
    keep,
    data_dir,
    store,
    lookup=None,
    gtfs=(),
    stops=None,
    zones=None,
    zones_srid=None,
    origin_id=defaults.ORIGIN_ID,
    files_per_batch=None,
    poll_seconds=None,
):
    """Update a table as trip files arrive. Destinations require the zone lookup; candidates require all inputs."""
    stream = TripStream(spark, data_dir, store, files_per_batch, poll_seconds)
    study = Study(
        RawFileInputs(spark, data_dir, lookup, zones, zones_srid, gtfs, stops),
        origin_id,
    )
    query_factories = {
        "destinations": lambda: running_demand.start_destination_stats_query(
            stream, study
        ),
        "candidates": lambda: running_demand.start_candidates_query(
            stream, running_demand.StaticCoverage.of(study)
        ),
        "hours": lambda: running_demand.follow_hourly_pickups(stream),
        "trips": lambda: follow_trips(stream),
    }
    query_factories[keep]().awaitTermination()
    return stream.result()


def _build_tables(spark, data_dir, lookup, gtfs, stops, zones, output, zones_srid=None):
    """Convert the raw source files to the Parquet tables used by the built-in analyses."""
    return build_tables(
        RawFileInputs(spark, data_dir, lookup, zones, zones_srid, gtfs, stops), output
    )


def _run_shuttles(
    spark, tables, output, origin_id=defaults.ORIGIN_ID, seats=40, max_wait_min=30
):
    """Simulate direct shuttles for the taxi trips between the origin and each transit gap zone."""
    gap_trips = Study.of_tables(spark, tables, origin_id).gap_trips
    return write_table(
        simulate_shuttle_loads(gap_trips, ShuttleRules(seats, max_wait_min)), output
    )


def _run_analysis(spark, name, tables, output=None):
    """Run a built-in analysis on a directory of Parquet tables."""
    result = PLANS[name](spark, tables)
    return result if output is None else write_table(result, output)


_COMMANDS = {
    "demand": _run_demand,
    "bus": _run_bus,
    "subway": _run_subway,
    "gaps": _run_gaps,
    "map": _run_map,
    "study": _run_study,
    "ingest-trips": _ingest_trips,
    "store-raw-trips": _store_raw_trips,
    "reconcile-refunds": _reconcile_refunds,
    "audit-trips": _audit_trips,
    "trim-trips": _trim_trips,
    "merge-trips": _merge_trips,
    "ingest-feeds": _ingest_feeds,
    "validate-feeds": _validate_feeds,
    "merge-feeds": _merge_feeds,
    "ingest-boundaries": _ingest_boundaries,
    "locate-boundaries": _locate_boundaries,
    "merge-boundaries": _merge_boundaries,
    "stream": _run_stream,
    "build-tables": _build_tables,
    "shuttles": _run_shuttles,
    "analyse": _run_analysis,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridegap", description="Find taxi demand that public transport misses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridegap").setLevel(logging.INFO)
    try:
        result: DataFrame = options.pop("command")(build_session(), **options)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnError,
        MalformedInputError,
    ) as error:
        parser.exit(1, f"ridegap: {error}\n")
    result.show(_PREVIEW_ROWS, truncate=40)
