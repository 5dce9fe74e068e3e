"""Estimate the share of each zone's area within walking distance of a station.

Each zone is split into horizontal bands, each sampled by a scanline through its middle. Along a
scanline, the intervals inside the zone and near a station are exact. No band has a vertex in its
interior, so the zone's area is also exact and even sliver polygons are included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.operators.balance import repartition_for_parallelism
from ridegap.operators.zones import explode_polygon_edges, compute_zone_centroids
from ridegap.workspace import materialize

# Minimum number of scanlines across each polygon part of a zone, and across a station's buffer.
SCANLINES_PER_ZONE = 64

_SCANLINE_KEY = ["location_id", "line_no", "y", "band_height"]
_SPAN_KEY = [*_SCANLINE_KEY, "west"]


def _remove_interval_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each group's ``low, high`` intervals to remove overlaps while preserving their union."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("low", "high")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        "low", F.greatest("low", F.max("high").over(preceding_window))
    ).filter("high > low")


def _compute_band_boundaries(
    edges: DataFrame, radius: float, scanline_count: int
) -> DataFrame:
    """Compute the band boundaries ``location_id, y, line_no``.

    Boundaries lie at each vertex's y coordinate, with more added to limit an edge's extent within a band.
    """
    piece_window = Window.partitionBy("location_id", "objectid", "piece")

    def count_steps(axis: str) -> Column:
        extent = F.max(f"{axis}1").over(piece_window) - F.min(f"{axis}1").over(
            piece_window
        )
        max_step = F.least(extent, F.lit(2 * radius)) / scanline_count
        return F.ceil(F.try_divide(F.expr(f"abs({axis}2 - {axis}1)"), max_step))

    # Align intermediate boundaries to multiples of a power of two so that neighbouring edges share them.
    non_horizontal_edges = edges.withColumn(
        "steps", F.greatest(count_steps("x"), count_steps("y"))
    ).filter("y1 != y2")
    with_step = non_horizontal_edges.withColumn(
        "step", F.expr("pow(2, floor(log2(abs(y2 - y1) / steps)))")
    )
    multiples_expr = (
        "sequence(ceil(least(y1, y2) / step), floor(greatest(y1, y2) / step))"
    )
    y_values_expr = f"concat(array(y1, y2), if(steps > 1, transform({multiples_expr}, n -> n * step), array()))"
    boundaries = with_step.selectExpr(
        "location_id", f"explode({y_values_expr}) AS y"
    ).distinct()
    return boundaries.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("location_id").orderBy("y"))
    )


def _compute_zone_spans(
    polygons: DataFrame, radius: float, scanline_count: int
) -> DataFrame:
    """Compute the scanline spans ``west, east`` inside each zone."""
    zones_with_area = compute_zone_centroids(polygons).filter("area_sq_ft > 0")
    edges = explode_polygon_edges(polygons).join(
        zones_with_area, "location_id", "left_semi"
    )
    boundaries = materialize(
        _compute_band_boundaries(edges, radius, scanline_count), "band-borders"
    )
    band_height = F.lead("y").over(
        Window.partitionBy("location_id").orderBy("y")
    ) - F.col("y")
    scanlines = boundaries.withColumn("band_height", band_height).withColumn(
        "y", F.expr("y + band_height / 2")
    )
    for endpoint in ("y1", "y2"):
        edges = edges.join(
            boundaries.toDF("location_id", endpoint, f"{endpoint}_no"),
            ["location_id", endpoint],
        )
    crossings = (
        edges.filter("y1 != y2")
        .withColumn(
            "line_no",
            F.expr(
                "explode(sequence(least(y1_no, y2_no), greatest(y1_no, y2_no) - 1))"
            ),
        )
        .join(scanlines, ["location_id", "line_no"])
        .withColumn("low", F.expr("x1 + (x2 - x1) * try_divide(y - y1, y2 - y1)"))
    )
    crossing_window = Window.partitionBy(*_SCANLINE_KEY, "objectid", "piece").orderBy(
        "low"
    )
    interior_spans = crossings.select(
        *_SCANLINE_KEY,
        "low",
        F.lead("low").over(crossing_window).alias("high"),
        F.row_number().over(crossing_window).alias("crossing_no"),
    ).filter("crossing_no % 2 = 1")
    return _remove_interval_overlaps(interior_spans, _SCANLINE_KEY).selectExpr(
        *_SCANLINE_KEY, "low AS west", "high AS east"
    )


def _compute_covered_intervals(
    spans: DataFrame, stations: DataFrame, radius: float
) -> DataFrame:
    """Compute the intervals ``low, high`` of each span that lie within ``radius`` of a station."""

    def explode_nearby_cells(start: str, end: str) -> str:
        return f"explode(sequence(floor({start} / {radius}D) - 1, floor({end} / {radius}D) + 1))"

    span_cells = spans.withColumn(
        "cell_x", F.expr(explode_nearby_cells("west", "east"))
    ).withColumn("cell_y", F.expr(explode_nearby_cells("y", "y")))
    station_cells = repartition_for_parallelism(
        stations.select("x", "y").distinct()
    ).selectExpr(
        "x AS station_x",
        "y AS station_y",
        f"floor(x / {radius}D) AS cell_x",
        f"floor(y / {radius}D) AS cell_y",
    )
    chords = (
        station_cells.join(span_cells, ["cell_x", "cell_y"])
        .filter(f"abs(y - station_y) < {radius}D")
        .withColumn(
            "half", F.expr(f"sqrt({radius**2}D - (y - station_y) * (y - station_y))")
        )
        .selectExpr(
            *_SPAN_KEY,
            "greatest(station_x - half, west) AS low",
            "least(station_x + half, east) AS high",
        )
        .filter("high > low")
    )

    # Chords that share a point can be merged. Grouping by a coarse grid point inside each chord
    # lets partial aggregation merge them before the shuffle, regardless of the number of stations.
    step_expr = "shiftleft(1L, CAST(log2(high - low) AS INT))"
    merge_key_expr = f"if(high - low < 1, low, ceil(low / {step_expr}) * {step_expr})"
    merged = chords.groupBy(*_SPAN_KEY, F.expr(merge_key_expr)).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    return _remove_interval_overlaps(merged, _SPAN_KEY)


def covered_share(
    polygons: DataFrame,
    stations: DataFrame,
    radius: float,
    scanline_count: int = SCANLINES_PER_ZONE,
) -> DataFrame:
    """Return ``location_id, covered_share`` for each zone with a positive area. Overlapping coverage counts once."""
    spans = materialize(
        _compute_zone_spans(polygons, radius, scanline_count), "zone-spans"
    )
    covered_intervals = _compute_covered_intervals(spans, stations, radius)
    areas = spans.selectExpr(
        "location_id", "(east - west) * band_height AS sampled", "0D AS covered"
    ).unionByName(
        covered_intervals.selectExpr(
            "location_id", "0D AS sampled", "(high - low) * band_height AS covered"
        )
    )
    return areas.groupBy("location_id").agg(
        F.expr("least(sum(covered) / sum(sampled), 1D) AS covered_share")
    )
