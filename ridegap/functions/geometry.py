"""Column expressions for planar geometry.

A *vertex* is ``struct<x, y>`` and a *path* is an array of vertices. A *geometry* is an array of
polygon parts, each an array of rings with the shell first. A *segment* has ``x1, y1, x2, y2``, as the
fields of a struct or as the columns of an aliased table. A polygon *edge* is a segment that also
has the ``objectid``, ``piece`` (polygon part) and ``ring`` it belongs to. Arguments are column names,
table aliases or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _distance_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(({x2} - {x1}) * ({x2} - {x1}) + ({y2} - {y1}) * ({y2} - {y1}))"


def _segment_length_sql(seg: str) -> str:
    return _distance_sql(f"{seg}.x1", f"{seg}.y1", f"{seg}.x2", f"{seg}.y2")


def _orientation_sql(seg: str, x: str, y: str) -> str:
    """Build the orientation test: positive if the point is left of the segment, negative if right, 0 if collinear."""
    return f"(({seg}.x2 - {seg}.x1) * ({y} - {seg}.y1) - ({seg}.y2 - {seg}.y1) * ({x} - {seg}.x1))"


def _intersects_line_sql(seg: str, line: str) -> str:
    return f"sign({_orientation_sql(line, f'{seg}.x1', f'{seg}.y1')}) * sign({_orientation_sql(line, f'{seg}.x2', f'{seg}.y2')}) <= 0"


def _point_on_segment_sql(seg: str, x: str, y: str, tolerance: float) -> str:
    return f"""
        {x} >= least({seg}.x1, {seg}.x2) - {tolerance}D AND {x} <= greatest({seg}.x1, {seg}.x2) + {tolerance}D
        AND {y} >= least({seg}.y1, {seg}.y2) - {tolerance}D AND {y} <= greatest({seg}.y1, {seg}.y2) + {tolerance}D
        AND abs({_orientation_sql(seg, x, y)}) <= {tolerance}D * {_segment_length_sql(seg)}"""


def _segments_sql(path: str) -> str:
    num_segments = f"greatest(size({path}) - 1, 0)"
    endpoints = ", ".join(
        f"slice({path}.{axis}, {start}, {num_segments})"
        for start in (1, 2)
        for axis in "xy"
    )
    return f"CAST(arrays_zip({endpoints}) AS array<struct<x1:double,y1:double,x2:double,y2:double>>)"


def _enclosing_shells_sql(edges: str, x: str, y: str) -> str:
    """Build SQL for the shells that contain a point, excluding parts where the point is inside a hole.

    Uses ray casting: a ring contains the point if an eastward ray crosses it an odd number of times
    (Hormann and Agathos, 2001), so each crossing toggles the ring's membership in the accumulator.
    """
    crossed_edges = f"filter({edges}, e -> (e.y1 > {y}) != (e.y2 > {y}) AND ({_orientation_sql('e', x, y)} > 0) = (e.y2 > e.y1))"
    return f"""aggregate(
        transform({crossed_edges}, e -> named_struct('objectid', e.objectid, 'piece', e.piece, 'ring', e.ring)),
        CAST(array() AS array<struct<objectid:bigint,piece:int,ring:int>>),
        (around, r) -> if(array_contains(around, r), array_remove(around, r), concat(around, array(r))),
        around -> filter(around, s -> s.ring = 0 AND NOT exists(
            around, h -> h.ring > 0 AND h.objectid = s.objectid AND h.piece = s.piece)))"""


def distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the Euclidean distance between two points."""
    return F.expr(_distance_sql(x1, y1, x2, y2))


def segment_length(segment: str) -> Column:
    """Return the distance between a segment's endpoints."""
    return F.expr(_segment_length_sql(segment))


def path_segments(path: str) -> Column:
    """Split a path into segments between consecutive vertices."""
    return F.expr(_segments_sql(path))


def path_length(path: str) -> Column:
    """Return the total length of a path's segments."""
    return F.expr(
        f"aggregate({_segments_sql(path)}, 0D, (total, s) -> total + {_segment_length_sql('s')})"
    )


def ring_moments(ring: str) -> Column:
    """Return a ring's area and area-weighted centroid coordinates as ``struct<area, x, y>``.

    Uses fan triangulation from the first vertex, which keeps intermediate products small even
    though projected coordinates are large. The result is independent of winding order.
    """
    x0, y0 = f"get({ring}, 0).x", f"get({ring}, 0).y"
    triangles = f"""transform({_segments_sql(ring)}, s -> named_struct(
        'area', {_orientation_sql('s', x0, y0)} / 2, 'x', ({x0} + s.x1 + s.x2) / 3, 'y', ({y0} + s.y1 + s.y2) / 3))"""
    return F.expr(
        f"""aggregate(
            {triangles},
            named_struct('area', 0D, 'x', 0D, 'y', 0D),
            (m, t) -> named_struct('area', m.area + t.area, 'x', m.x + t.area * t.x, 'y', m.y + t.area * t.y),
            m -> named_struct('area', abs(m.area), 'x', sign(m.area) * m.x, 'y', sign(m.area) * m.y))"""
    )


def segments_intersect(a: str, b: str) -> Column:
    """Return whether two segments share any point. Either may have zero length."""
    bboxes_overlap = " AND ".join(
        f"least({p}.{axis}1, {p}.{axis}2) <= greatest({q}.{axis}1, {q}.{axis}2)"
        for axis in "xy"
        for p, q in ((a, b), (b, a))
    )
    return F.expr(
        f"{bboxes_overlap} AND {_intersects_line_sql(a, b)} AND {_intersects_line_sql(b, a)}"
    )


def crossing_fractions(segment: str, edges: str) -> Column:
    """Return where edges cross or touch a segment's line, as fractions of the segment (0 = start, 1 = end).

    A collinear edge yields null; its endpoints are reported by the adjacent edges.
    """
    start, end = (
        _orientation_sql("e", f"{segment}.x{n}", f"{segment}.y{n}") for n in (1, 2)
    )
    intersecting_edges = f"filter({edges}, e -> {_intersects_line_sql('e', segment)})"
    return F.expr(
        f"transform({intersecting_edges}, e -> try_divide({start}, {start} - {end}))"
    )


def containing_polygons(edges: str, x: str, y: str) -> Column:
    """Return the ``objectid`` of each polygon that contains the point, excluding its boundary.

    ``edges`` must include every edge of those polygons that spans the point's y coordinate.
    """
    return F.expr(
        f"""filter(
            array_distinct({_enclosing_shells_sql(edges, x, y)}.objectid),
            id -> NOT exists({edges}, e -> {_point_on_segment_sql('e', x, y, 0.0)} AND e.objectid = id))"""
    )


def polygons_cover(edges: str, x: str, y: str, tolerance: float) -> Column:
    """Return whether the point is inside any of the polygons or within ``tolerance`` of a boundary."""
    on_boundary = f"exists({edges}, e -> {_point_on_segment_sql('e', x, y, tolerance)})"
    return F.expr(f"size({_enclosing_shells_sql(edges, x, y)}) > 0 OR {on_boundary}")
