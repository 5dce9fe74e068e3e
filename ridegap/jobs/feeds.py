"""GTFS feed jobs: ingestion, validation, and incremental updates of the route-zone table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridegap.jobs.reporting import report_rejects
from ridegap.operators import coverage, feeds, shapes, stops
from ridegap.operators.keys import SHAPE_KEY
from ridegap.operators.spatial import ZoneIndex
from ridegap.session import run_concurrently
from ridegap.sources.gtfs import GtfsFeedReader, use_small_file_conf
from ridegap.sources.inputs import REQUIRED_GTFS_COLUMNS, Inputs
from ridegap.sources.parquet import write_table
from ridegap.sources.stored_table import StoredTable, partition_by_value
from ridegap.workspace import materialize


def ingest(spark: SparkSession, feed_dirs: Sequence[str], output_dir: str) -> DataFrame:
    """Load feed directories into six tables with IDs namespaced by feed, and return the load report."""
    with use_small_file_conf(spark):
        reader = GtfsFeedReader(spark, feed_dirs)
        write_tasks = [
            partial(
                write_table,
                feeds.namespace_ids(reader.table(table)),
                f"{output_dir}/{table}",
            )
            for table in feeds.ID_COLUMNS
        ]
        return feeds.build_load_report(
            dict(zip(feeds.ID_COLUMNS, run_concurrently(spark, write_tasks)))
        )


def validate(inputs: Inputs, problems_dir: str, strict: bool = False) -> DataFrame:
    """Write each invalid row with its table name and validation problem, and return the counts per feed.

    :param strict: raise after writing if any shape or station has malformed numeric values.
    """
    tables = {table: inputs.gtfs(table) for table in feeds.VALIDATED_TABLES}
    problems = write_table(feeds.validate_feeds(tables), problems_dir)
    if strict:
        report_rejects(
            shapes.get_malformed_shape_rows(tables["shapes"]),
            "malformed shape rows",
            strict=True,
        )
        stations = stops.filter_stations(tables["stops"])
        report_rejects(
            stops.get_stops_with_invalid_coordinates(stations),
            "stations with malformed coordinates",
            strict=True,
        )
    return feeds.count_problems(problems)


def merge_route_zones(
    trips: DataFrame,
    shape_rows: DataFrame,
    index: ZoneIndex,
    store_dir: str,
    incoming_feeds: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the route-zone pairs of the incoming feeds, and return the full table.

    Other feeds are never rewritten, and only the partitions containing the incoming feeds are opened.

    :param trips: the trips of the incoming feeds; ``shape_rows`` holds their shapes.
    :param incoming_feeds: feed names in a ``gtfs_source`` column. Only needed to delete a feed,
        by listing it here without supplying any trips or shapes.
    """
    shape_zones = index.join_lines_zones(
        shapes.build_shape_segments(shape_rows), SHAPE_KEY
    )
    route_zones = coverage.build_route_zone_pairs(
        shapes.join_shapes_to_routes(shape_zones, shapes.map_shapes_to_routes(trips))
    )
    feed_names = trips.select("gtfs_source").union(shape_rows.select("gtfs_source"))
    if incoming_feeds is not None:
        feed_names = feed_names.union(incoming_feeds.select("gtfs_source"))
    table = StoredTable(
        trips.sparkSession, store_dir, partition_by_value("gtfs_source")
    )
    table.replace_groups(route_zones, materialize(feed_names.distinct(), "feeds"))
    return table.read()


def merge_feed_folders(
    spark: SparkSession, feed_dirs: Sequence[str], index: ZoneIndex, store_dir: str
) -> DataFrame:
    """Run :func:`merge_route_zones` on updated feed directories. A missing column is an error, not a deletion."""
    reader = GtfsFeedReader(spark, feed_dirs)
    for table in filter(reader.has, ("trips", "shapes")):
        reader.require(table, REQUIRED_GTFS_COLUMNS[table])
    return merge_route_zones(
        reader.table("trips"), reader.table("shapes"), index, store_dir, reader.names()
    )
