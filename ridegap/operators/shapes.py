"""Convert raw GTFS shape rows into projected polylines and segments."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.geometry import path_length, path_segments
from ridegap.functions.parsing import is_digits
from ridegap.functions.projection import is_valid_position, to_plane
from ridegap.operators.keys import ROUTE_KEY, SHAPE_KEY
from ridegap.workspace import materialize

NUMERIC_COLUMNS = ("shape_pt_sequence", "shape_pt_lon", "shape_pt_lat")

# Shapes with more rows than this are collected in blocks. See build_shape_segments.
BLOCK_SIZE = 50_000

# Sequences that overflow BIGINT are clamped to its maximum, with ties broken by length and then digits.
_SEQUENCE_EXPR = "try_cast(shape_pt_sequence AS BIGINT)"
_MAX_SEQUENCE = 2**63 - 1
_SEQUENCE_DIGITS_EXPR = "trim(LEADING '0' FROM trim(shape_pt_sequence))"
_PATH_EXPR = (
    "CAST(arrays_zip(vertices.x, vertices.y) AS array<struct<x:double,y:double>>)"
)


def is_valid_vertex() -> Column:
    """Return whether a shape row has a non-negative integer sequence and valid coordinates."""
    return is_digits(F.col("shape_pt_sequence")) & is_valid_position(
        F.col("shape_pt_lon"), F.col("shape_pt_lat")
    )


def get_malformed_shape_rows(shapes: DataFrame) -> DataFrame:
    """Return the rows that fail vertex validation and are excluded from polylines."""
    return shapes.filter(~is_valid_vertex().eqNullSafe(True))


def _parse_vertices(shapes: DataFrame) -> DataFrame:
    """Parse valid rows into ``vertex`` structs that sort in path order: sequence, then longitude and latitude."""
    parsed = shapes.filter(is_valid_vertex()).selectExpr(
        *SHAPE_KEY,
        f"coalesce({_SEQUENCE_EXPR}, {_MAX_SEQUENCE}) AS sequence",
        f"if({_SEQUENCE_EXPR} IS NULL, format_string('%010d%s', length({_SEQUENCE_DIGITS_EXPR}), {_SEQUENCE_DIGITS_EXPR}), NULL) AS beyond",
        "try_cast(shape_pt_lon AS DOUBLE) AS lon",
        "try_cast(shape_pt_lat AS DOUBLE) AS lat",
    )
    projected = parsed.withColumns(to_plane("lon", "lat"))
    return projected.selectExpr(
        *SHAPE_KEY, "struct(sequence, beyond, lon, lat, x, y) AS vertex"
    )


def build_polylines(shapes: DataFrame) -> DataFrame:
    """Build the full ``line`` and its length for each shape with at least two vertices."""
    shape_vertices = (
        _parse_vertices(shapes)
        .groupBy(*SHAPE_KEY)
        .agg(
            F.count("*").alias("vertex_count"),
            F.sort_array(F.collect_list("vertex")).alias("vertices"),
        )
    )
    lines = shape_vertices.filter("vertex_count >= 2").withColumn(
        "line", F.expr(_PATH_EXPR)
    )
    return lines.select(
        *SHAPE_KEY, "vertex_count", path_length("line").alias("length_ft"), "line"
    )


def _collect_whole_shapes(vertices: DataFrame) -> DataFrame:
    """Collect each polyline's distinct ``vertices`` into a single block with a null ``previous`` vertex."""
    shape_vertices = vertices.groupBy(*SHAPE_KEY).agg(
        F.count("*").alias("rows"), F.collect_set("vertex").alias("vertices")
    )
    return shape_vertices.filter("rows >= 2").select(
        *SHAPE_KEY, "vertices", F.lit(None).alias("previous")
    )


def _split_shapes_into_blocks(vertices: DataFrame, block_count: int) -> DataFrame:
    """Range-partition polylines into similarly sized blocks. ``previous`` is the preceding block's last vertex."""
    valid_shapes = vertices.groupBy(*SHAPE_KEY).count().filter("count >= 2")
    partitioned = vertices.distinct().repartitionByRange(
        block_count, *SHAPE_KEY, "vertex"
    )
    with_block_id = materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "shape-blocks"
    )
    blocks = with_block_id.groupBy(*SHAPE_KEY, "block")
    previous_vertex = (
        F.lag(F.max("vertex"))
        .over(Window.partitionBy(*SHAPE_KEY).orderBy("block"))
        .alias("previous")
    )
    block_links = blocks.agg(previous_vertex).join(valid_shapes, SHAPE_KEY, "left_semi")
    return (
        blocks.agg(F.collect_set("vertex").alias("vertices"))
        .join(block_links, [*SHAPE_KEY, "block"])
        .drop("block")
    )


def build_shape_segments(shapes: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Build the segments ``x1, y1, x2, y2`` of the polylines defined by :func:`build_polylines`.

    Row counts are computed first. To avoid collecting a large shape into one array, shapes over
    ``block_size`` rows are split into blocks, regardless of sequence numbering, and linked by their
    endpoints. Vertices are deduplicated before the shuffle. Each polyline also gets a zero-length
    segment at its first vertex, flagged ``is_start``.
    """
    large_shapes = (
        shapes.groupBy(*SHAPE_KEY).count().filter(F.col("count") > block_size)
    )
    large_row_count = large_shapes.agg(F.sum("count")).first()[0]
    if large_row_count:
        large_shapes = materialize(large_shapes, "large-shapes")
        split_blocks = _split_shapes_into_blocks(
            _parse_vertices(shapes.join(large_shapes, SHAPE_KEY, "left_semi")),
            math.ceil(large_row_count / block_size),
        )
        blocks = split_blocks.unionByName(
            _collect_whole_shapes(
                _parse_vertices(shapes.join(large_shapes, SHAPE_KEY, "left_anti"))
            )
        )
    else:
        blocks = _collect_whole_shapes(_parse_vertices(shapes))

    paths = blocks.withColumn("path", F.sort_array("vertices"))
    inner_segments = paths.select(
        *SHAPE_KEY, F.inline(path_segments("path")), F.lit(False).alias("is_start")
    )
    block_starts = blocks.withColumn("head", F.array_min("vertices")).withColumn(
        "start", F.coalesce("previous", "head")
    )
    connecting_segments = block_starts.selectExpr(
        *SHAPE_KEY,
        "start.x AS x1",
        "start.y AS y1",
        "head.x AS x2",
        "head.y AS y2",
        "previous IS NULL AS is_start",
    )
    return inner_segments.unionByName(connecting_segments)


def map_shapes_to_routes(trips: DataFrame) -> DataFrame:
    """Map each shape to the route and direction of its trip with the lowest ``trip_id``."""
    first_trips = (
        trips.filter("shape_id IS NOT NULL")
        .groupBy(*SHAPE_KEY)
        .agg(F.min(F.struct("trip_id", "route_id", "direction_id")).alias("trip"))
    )
    return first_trips.select(*SHAPE_KEY, "trip.route_id", "trip.direction_id")


def attach_shape_route(lines: DataFrame, shape_routes: DataFrame) -> DataFrame:
    """Add each shape's route and direction, which are null for shapes that no trip uses."""
    non_key_columns = lines.drop(*SHAPE_KEY).columns
    return lines.join(shape_routes, SHAPE_KEY, "left").select(
        *SHAPE_KEY, "route_id", "direction_id", *non_key_columns
    )


def join_shapes_to_routes(shape_rows: DataFrame, shape_routes: DataFrame) -> DataFrame:
    """Add ``route_id`` to rows keyed by shape, dropping shapes without a route."""
    return shape_rows.join(
        shape_routes.filter("route_id IS NOT NULL").drop("direction_id"), SHAPE_KEY
    )


def dissolve_route(lines: DataFrame) -> DataFrame:
    """Return one row per route with its ``lines`` ordered by shape ID, their total length and bounding box."""
    return (
        lines.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("shape_count"),
            F.sum("length_ft").alias("total_length_ft"),
            *(
                F.expr(f"{bound}(array_{bound}(line.{axis})) AS {bound}_{axis}")
                for bound in ("min", "max")
                for axis in "xy"
            ),
            F.sort_array(F.collect_list(F.struct("shape_id", "line")))["line"].alias(
                "lines"
            ),
        )
    )
