"""Spatial joins of points and lines to zones, implemented as equi-joins on a grid.

This is a partitioned filter-and-refine join (Patel and DeWitt, 1996). Polygons are exploded into
edges, so each predicate checks only the few edges near a point or segment, regardless of zone complexity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions import geometry
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.grid import CELL_KEY, STRIP_KEY, Grid
from ridegap.operators.zones import explode_polygon_edges

# Broadcast an index only if it is guaranteed to hold at most this many edges (about 100 MB).
MAX_BROADCAST_EDGES = 1_000_000

# A computed point within this distance of a boundary, in feet, is treated as lying on it.
_TOLERANCE = 1e-7

_COLLECT_EDGES_EXPR = (
    "collect_list(struct(x1, y1, x2, y2, objectid, piece, ring)) AS edges"
)


def _when_in_core(core_value: Column, fallback: Column) -> Column:
    return F.when(F.expr("x > core_west AND x < core_east"), core_value).otherwise(
        fallback
    )


class ZoneIndex:
    """A grid index of zone boundaries for spatial joins.

    The constructor runs a small aggregation to collect edge statistics, which set the cell size
    and bound the index size. A small index is broadcast to avoid shuffling points and segments.
    A large one is shuffled by cell, and adaptive query execution splits skewed cells.

    :param polygons: ``objectid, location_id, geometry``.
    :param cell_size: defaults to a few edge lengths. Does not affect results.
    """

    def __init__(
        self,
        polygons: DataFrame,
        cell_size: float | None = None,
        max_broadcast_edges: int = MAX_BROADCAST_EDGES,
    ):
        # Downstream joins infer this filter for only some uses of the index. Applying it here lets all reuse one copy.
        self._edges = explode_polygon_edges(
            polygons.filter("location_id IS NOT NULL AND objectid IS NOT NULL")
        )
        self._grid = Grid.over(self._edges, cell_size)
        self._is_small = self._grid.most_indexed_edges <= max_broadcast_edges

    def join_points_polygons(self, points: DataFrame) -> DataFrame:
        """Return one row per point (``x``, ``y``) and containing polygon, adding ``location_id, objectid``.

        Points on a boundary, in a hole or outside all zones produce no rows.
        """
        return self._polygons_around(points).drop("polygon_no")

    def join_points_zones(self, points: DataFrame) -> DataFrame:
        """Like :meth:`join_points_polygons`, but with one row per point and zone. Adds ``location_id``."""
        return (
            self._polygons_around(points)
            .filter("polygon_no = 0")
            .drop("polygon_no", "objectid")
        )

    def join_lines_zones(self, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per intersecting line and polygon: ``keys, location_id, objectid``.

        ``segments`` holds each line's segments ``x1, y1, x2, y2``, with ``is_start`` set on the first. A line
        that intersects no edge of a polygon is entirely inside or outside it, so testing one point is enough.
        """
        edge_matches = (
            self._look_up(
                self._grid.cells_along(segments.alias("segment"), "segment"),
                self._edge_cells,
                CELL_KEY,
            )
            .filter(geometry.segments_intersect("segment", "edge"))
            .select(*keys, "location_id", "objectid")
        )
        start_points = segments.filter("is_start").selectExpr(
            *keys, "x1 AS x", "y1 AS y"
        )
        return edge_matches.unionByName(
            self.join_points_polygons(start_points).drop("x", "y")
        ).distinct()

    def lengths_in_zones(self, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``length_ft`` of each line within each zone. Parts along a shared boundary count for both zones."""
        covers_midpoint = geometry.polygons_cover("edges", "x", "y", _TOLERANCE)
        is_covered = _when_in_core(F.size("core_objectids") > 0, covers_midpoint)
        covered_segments = self._zones_near(self._stretches(segments, keys)).filter(
            is_covered
        )
        return covered_segments.groupBy(*keys, "location_id").agg(
            F.sum("length_ft").alias("length_ft")
        )

    def _look_up(
        self,
        df: DataFrame,
        index: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        if self._is_small:
            return df.join(F.broadcast(index), list(join_keys), how)
        return skew_safe_join(df, index.hint("merge"), join_keys, how)

    @cached_property
    def _edge_cells(self) -> DataFrame:
        return self._grid.cells_along(self._edges, "edge")

    @cached_property
    def _strips(self) -> DataFrame:
        """Each zone's ``edges`` grouped by thin horizontal strip, as candidates for ray casting.

        The *core* is the edge-free interval around the strip's midpoint. All its points lie in the
        same polygons, so most points can skip the point-in-polygon test.
        """
        strip_y = self._grid.each_strip_y(
            f"least(y1, y2) - {_TOLERANCE}D", f"greatest(y1, y2) + {_TOLERANCE}D"
        )
        strips = (
            self._edges.withColumn("strip_y", strip_y)
            .groupBy("location_id", "strip_y")
            .agg(
                F.expr(_COLLECT_EDGES_EXPR),
                F.expr(f"min(least(x1, x2)) - {_TOLERANCE}D").alias("west"),
                F.expr(f"max(greatest(x1, x2)) + {_TOLERANCE}D").alias("east"),
            )
        )
        middle_x = "((west + east) / 2)"
        middle_y = f"((strip_y + 0.5D) * {self._grid.strip_height}D)"
        west_ends = f"transform(edges, e -> if(least(e.x1, e.x2) <= {middle_x}, greatest(e.x1, e.x2), west))"
        east_starts = f"transform(edges, e -> if(greatest(e.x1, e.x2) >= {middle_x}, least(e.x1, e.x2), east))"
        core_columns = {
            "core_west": F.expr(f"array_max({west_ends}) + {_TOLERANCE}D"),
            "core_east": F.expr(f"array_min({east_starts}) - {_TOLERANCE}D"),
            "core_objectids": geometry.containing_polygons("edges", middle_x, middle_y),
        }
        return strips.withColumns(core_columns).withColumn(
            "strip_x", self._grid.each_strip_x("west", "east")
        )

    def _zones_near(self, points: DataFrame) -> DataFrame:
        """Join each point to its candidate zones: those with edges both west and east of it."""
        keyed_points = points.withColumns(self._grid.strip_of("x", "y"))
        return self._look_up(keyed_points, self._strips, STRIP_KEY).filter(
            "x >= west AND x <= east"
        )

    def _polygons_around(self, points: DataFrame) -> DataFrame:
        objectids = _when_in_core(
            F.col("core_objectids"), geometry.containing_polygons("edges", "x", "y")
        )
        return self._zones_near(points).select(
            *points.columns,
            "location_id",
            F.posexplode(objectids).alias("polygon_no", "objectid"),
        )

    def _stretches(self, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Split segments at cell boundaries and polygon edges, returning each part's midpoint ``x, y`` and ``length_ft``.

        No part crosses a boundary, so its midpoint determines which zones it lies in.
        """
        edges = self._edge_cells.groupBy(*CELL_KEY).agg(F.expr(_COLLECT_EDGES_EXPR))
        nonzero_segments = segments.filter("x1 != x2 OR y1 != y2").alias("segment")
        split_points_expr = "coalesce(sort_array(filter(crossings, t -> t > enters AND t < leaves)), array())"
        return (
            self._look_up(
                self._grid.clip_to_cells(nonzero_segments, "segment"),
                edges,
                CELL_KEY,
                "left",
            )
            .withColumn("crossings", geometry.crossing_fractions("segment", "edges"))
            .withColumn(
                "cuts",
                F.expr(f"concat(array(enters), {split_points_expr}, array(leaves))"),
            )
            .selectExpr(
                "*", "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (t0, t1)"
            )
            .filter("t1 > t0")
            .select(
                *keys,
                F.expr("x1 + (x2 - x1) * (t0 + t1) / 2").alias("x"),
                F.expr("y1 + (y2 - y1) * (t0 + t1) / 2").alias("y"),
                (geometry.segment_length("segment") * F.expr("t1 - t0")).alias(
                    "length_ft"
                ),
            )
        )
