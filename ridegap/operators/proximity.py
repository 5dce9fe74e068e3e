"""Distance joins between points (``x``, ``y``), implemented as equi-joins on grid cells.

Adding feeds increases stop density, so the number of pairs within a fixed distance grows
quadratically. To avoid enumerating them, cells are recursively subdivided until none exceeds a
point limit, and bounding boxes are used to prune or accept whole cells at each level (Roussopoulos,
Kelley and Vincent, *Nearest Neighbor Queries*, 1995). All results are exact.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.geometry import distance
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.grid import CELL_KEY
from ridegap.workspace import materialize

# Cells are subdivided until none contains more than this many distinct positions.
MAX_LEAF_POSITIONS = 64

# Each level splits a cell into a 4x4 grid, which shifts its indexes by 2 bits.
_LEVEL_SHIFT_BITS = 2

# Radius multiplier for retrying a search that found no match.
_RADIUS_GROWTH_FACTOR = 16

_POSITION_COLUMNS = ["x", "y"]
_LINK_COLUMNS = ["source", "target"]


class _GridLevel(NamedTuple):
    size: float
    boxes: DataFrame


def _assign_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return points.selectExpr(
        "*", *(f"floor({axis} / {cell_size}D) AS cell_{axis}" for axis in "xy")
    )


def _explode_neighbor_cells(points: DataFrame, radius: float) -> DataFrame:
    """Explode each point into one row per cell of size ``radius`` that may contain a match within ``radius``."""
    padded_radius = radius * (1 + 1e-9)
    for axis in "xy":
        cell_range = f"sequence(floor(({axis} - {padded_radius}D) / {radius}D), floor(({axis} + {padded_radius}D) / {radius}D))"
        points = points.withColumn(f"cell_{axis}", F.expr(f"explode({cell_range})"))
    return points


def _compute_bounding_boxes(positions: DataFrame, cell_size: float) -> DataFrame:
    """Compute each non-empty cell's position count and bounding box. ``(west, sample_y)`` is an actual input point."""
    box_expr = "struct(min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north, min_by(y, x) AS sample_y)"
    return (
        _assign_cells(positions, cell_size)
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("positions"), F.expr(box_expr).alias("box"))
    )


def _build_grid_levels(
    positions: DataFrame, cell_size: float, leaf_positions: int
) -> list[_GridLevel]:
    """Apply :func:`_compute_bounding_boxes` to successively finer grids until no cell exceeds ``leaf_positions``."""
    level = _GridLevel(
        cell_size, materialize(_compute_bounding_boxes(positions, cell_size), "cells")
    )
    if level.boxes.filter(F.col("positions") > leaf_positions).isEmpty():
        return [level]
    return [
        level,
        *_build_grid_levels(
            positions, cell_size / 2**_LEVEL_SHIFT_BITS, leaf_positions
        ),
    ]


def _key_by_parent_cell(boxes: DataFrame, shift_bits: int) -> DataFrame:
    """Key boxes by parent cell (indexes right-shifted by ``shift_bits``), keeping the original cell as ``child``."""
    parent_key_exprs = (
        f"shiftright({name}, {shift_bits}) AS {name}" for name in CELL_KEY
    )
    return boxes.selectExpr(*parent_key_exprs, "struct(cell_x, cell_y) AS child", "box")


def _find_nearest_within(
    positions: DataFrame, sites: DataFrame, radius: float, leaf_positions: int
) -> DataFrame:
    """Return the nearest site as ``x, y, site, distance_ft`` for each position that has one within ``radius``.

    A position's ``bound`` is its distance to the nearest site seen so far. At each grid level, boxes
    beyond that bound are pruned and the search descends into the rest.
    """
    box_distance = distance(
        "x",
        "y",
        "least(greatest(x, box.west), box.east)",
        "least(greatest(y, box.south), box.north)",
    )
    min_sample_distance = F.min(distance("x", "y", "box.west", "box.sample_y")).over(
        Window.partitionBy(*_POSITION_COLUMNS)
    )

    levels = _build_grid_levels(sites, radius, leaf_positions)
    candidates = _explode_neighbor_cells(positions, radius).withColumn(
        "bound", F.lit(radius)
    )
    for depth, level in enumerate(levels):
        candidates = (
            candidates.join(
                _key_by_parent_cell(level.boxes, _LEVEL_SHIFT_BITS if depth else 0),
                CELL_KEY,
            )
            .filter(box_distance <= F.col("bound"))
            .select(
                *_POSITION_COLUMNS,
                "child.*",
                box_distance.alias("to_box"),
                F.least("bound", min_sample_distance).alias("bound"),
            )
            .filter("to_box <= bound")
        )
    leaf_sites = _assign_cells(sites, levels[-1].size).selectExpr(
        *CELL_KEY, "x AS site_x", "y AS site_y", "site"
    )
    return (
        candidates.join(leaf_sites, CELL_KEY)
        .withColumn("distance_ft", distance("x", "y", "site_x", "site_y"))
        .filter("distance_ft <= bound")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min(F.struct("distance_ft", "site")).alias("best"))
        .select(*_POSITION_COLUMNS, "best.site", "best.distance_ft")
    )


def attach_nearest(
    points: DataFrame,
    sites: DataFrame,
    radius: float,
    widen: bool = False,
    leaf_positions: int = MAX_LEAF_POSITIONS,
) -> DataFrame:
    """Add each point's nearest ``site`` and ``distance_ft``, or nulls if unmatched. Ties go to the lowest ``site``.

    :param sites: candidate sites with ``x, y`` and an identifier column ``site``.
    :param radius: search radius, inclusive.
    :param widen: whether to retry unmatched points with an increasing radius.
    """
    sites = materialize(
        sites.groupBy(*_POSITION_COLUMNS).agg(F.min("site").alias("site")), "sites"
    )
    points = materialize(points, "points")
    unmatched = points.select(*_POSITION_COLUMNS).distinct()
    matches = [_find_nearest_within(unmatched, sites, radius, leaf_positions)]
    while widen and not sites.isEmpty():
        matches[-1] = materialize(matches[-1], "nearest")
        unmatched = unmatched.join(matches[-1], _POSITION_COLUMNS, "left_anti")
        if unmatched.isEmpty():
            break
        radius *= _RADIUS_GROWTH_FACTOR
        matches.append(_find_nearest_within(unmatched, sites, radius, leaf_positions))
    return skew_safe_join(
        points, reduce(DataFrame.unionByName, matches), _POSITION_COLUMNS, "left"
    )


def join_within(centers: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Join each center to all sites at most ``radius`` away. Intended for sparse centers, such as one per zone."""
    indexed_sites = _assign_cells(sites, radius).withColumnsRenamed(
        {"x": "site_x", "y": "site_y"}
    )
    pairs = _explode_neighbor_cells(centers, radius).join(indexed_sites, CELL_KEY)
    return pairs.filter(distance("x", "y", "site_x", "site_y") <= radius).drop(
        *CELL_KEY, "site_x", "site_y"
    )


def count_within(
    centers: DataFrame, sites: DataFrame, radius: float, output_col: str
) -> DataFrame:
    """Add the number of sites within ``radius`` of each center as ``output_col``. See :func:`join_within`."""
    pairs = join_within(
        centers.select(*_POSITION_COLUMNS).distinct(),
        sites.groupBy(*_POSITION_COLUMNS).count(),
        radius,
    )
    counts = pairs.groupBy(*_POSITION_COLUMNS).agg(F.sum("count").alias(output_col))
    return centers.join(counts, _POSITION_COLUMNS, "left").fillna({output_col: 0})


def _look_up(pairs: DataFrame, side: str, cell_contents: DataFrame) -> DataFrame:
    """Join ``cell_contents`` to each pair on ``{side}_cell``, as a struct column named by ``side``."""
    key_expr = f"struct(cell_x, cell_y) AS {side}_cell"
    content_expr = f"struct(* EXCEPT (cell_x, cell_y)) AS {side}"
    return pairs.join(cell_contents.selectExpr(key_expr, content_expr), f"{side}_cell")


def _classify_box_pairs(pairs: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Split box pairs ``a, b`` into confirmed links and unresolved cell pairs, pruning those beyond ``radius``."""
    gap_x = "greatest(a.box.west - b.box.east, b.box.west - a.box.east, 0)"
    gap_y = "greatest(a.box.south - b.box.north, b.box.south - a.box.north, 0)"
    samples_within_radius = (
        distance("a.box.west", "a.box.sample_y", "b.box.west", "b.box.sample_y")
        <= radius
    )
    candidates = pairs.filter(distance("0", "0", gap_x, gap_y) <= radius).withColumn(
        "is_linked", samples_within_radius
    )
    candidates = materialize(
        candidates.selectExpr(
            *_LINK_COLUMNS, "is_linked", "a.child AS a_cell", "b.child AS b_cell"
        ),
        "pairs",
    )
    links = candidates.filter("is_linked").select(*_LINK_COLUMNS).distinct()
    return links, candidates.filter("NOT is_linked").join(
        links, _LINK_COLUMNS, "left_anti"
    ).drop("is_linked")


def condense_proximity_graph(
    points: DataFrame, radius: float, leaf_positions: int = MAX_LEAF_POSITIONS
) -> tuple[DataFrame, DataFrame]:
    """Condense the graph that links points at most ``radius`` apart.

    Points in a cell whose diagonal is shorter than ``radius`` form a clique, so they are merged into
    one ``node``. Returns the points with their node, and the ``source, target`` links between nodes.
    Node and link counts are bounded by the area covered, regardless of the number of points.
    """
    node_cell_size = radius / 1.5
    positions = points.select(*_POSITION_COLUMNS).distinct()
    levels = _build_grid_levels(positions, node_cell_size, leaf_positions)
    nodes = materialize(
        _key_by_parent_cell(levels[0].boxes, 0).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "nodes",
    )

    # Nodes more than two cells apart cannot be linked. Links are symmetric, so check each pair only once.
    forward_offsets = [
        (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
    ]
    neighbor_cells = ", ".join(
        f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)"
        for dx, dy in forward_offsets
    )
    pairs = _look_up(
        nodes.selectExpr(
            "struct(*) AS a", f"explode(array({neighbor_cells})) AS b_cell"
        ),
        "b",
        nodes,
    )
    links, unresolved = _classify_box_pairs(
        pairs.selectExpr("a.node AS source", "b.node AS target", "a", "b"), radius
    )
    for level in levels[1:]:
        children = _key_by_parent_cell(level.boxes, _LEVEL_SHIFT_BITS)
        new_links, unresolved = _classify_box_pairs(
            _look_up(_look_up(unresolved, "a", children), "b", children), radius
        )
        links = links.unionByName(new_links)

    leaf_points = _assign_cells(positions, levels[-1].size)
    point_pairs = _look_up(_look_up(unresolved, "a", leaf_points), "b", leaf_points)
    pairs_within_radius = point_pairs.filter(
        distance("a.x", "a.y", "b.x", "b.y") <= radius
    )
    points_with_nodes = (
        _assign_cells(points, node_cell_size)
        .join(nodes, CELL_KEY)
        .select(*points.columns, "node")
    )
    return points_with_nodes, links.unionByName(
        pairs_within_radius.select(*_LINK_COLUMNS)
    )
