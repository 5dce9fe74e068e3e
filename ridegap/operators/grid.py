"""Grid of square cells and horizontal strips used as spatial join keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.geometry import segment_length

CELL_KEY = ["cell_x", "cell_y"]
STRIP_KEY = ["strip_x", "strip_y"]

# Cell size as a multiple of the mean edge length. The minimum size prevents a very detailed map
# from splitting long segments across too many cells.
_EDGES_PER_CELL = 4
_MIN_CELL_FT = 128

# Strips span the full map width, with one additional split per this many edges in the map.
_EDGES_PER_STRIP_COLUMN = 100_000


def _explode_range(first: str, last: str) -> Column:
    return F.expr(f"explode(sequence({first}, {last}))")


@dataclass(frozen=True)
class Grid:
    """A grid over the extent of a boundary map. Methods take column names or SQL expressions."""

    cell_size: float
    edge_count: int
    edge_length: float
    west: float
    east: float
    south: float
    north: float

    @classmethod
    def over(cls, edges: DataFrame, cell_size: float | None = None) -> Grid:
        """Build a grid from a DataFrame of edges aliased as ``edge``, using one small aggregation."""
        extent = (
            F.expr(f"{agg_func}(edge.{axis}1)")
            for axis in "xy"
            for agg_func in ("min", "max")
        )
        edge_stats = edges.agg(
            F.count("*"), F.sum(segment_length("edge")), *extent
        ).first()
        count, length, *bounds = (value or 0 for value in edge_stats)
        target_size = cell_size or max(
            _EDGES_PER_CELL * length / max(count, 1), _MIN_CELL_FT
        )
        # Division by a power of two is exact, so cell boundaries are consistent across rows.
        return cls(
            2.0 ** math.floor(math.log2(target_size) + 0.5), count, length, *bounds
        )

    @property
    def strip_height(self) -> float:
        return self.cell_size / 4

    @property
    def strips_across(self) -> int:
        return 1 + self.edge_count // _EDGES_PER_STRIP_COLUMN

    @property
    def most_indexed_edges(self) -> float:
        """Upper bound on the number of rows produced by indexing the edges by cell or by strip."""
        max_cell_rows = 4 * (self.edge_count + self.edge_length / self.cell_size)
        max_strip_rows = (
            3 * self.edge_count + self.edge_length / self.strip_height
        ) * self.strips_across
        return max(max_cell_rows, max_strip_rows)

    def _strip_x(self, x: str) -> str:
        width = (self.east - self.west + 2 * self.cell_size) / self.strips_across
        return f"floor(({x} - ({self.west - self.cell_size}D)) / {width}D)"

    def _strip_y(self, y: str) -> str:
        return f"floor(({y}) / {self.strip_height}D)"

    def strip_of(self, x: str, y: str) -> dict[str, Column]:
        """Return the :data:`STRIP_KEY` columns for a point."""
        return {
            "strip_x": F.expr(self._strip_x(x)),
            "strip_y": F.expr(self._strip_y(y)),
        }

    def each_strip_x(self, west: str, east: str) -> Column:
        """Generate one row for each ``strip_x`` between two coordinates."""
        return _explode_range(self._strip_x(west), self._strip_x(east))

    def each_strip_y(self, south: str, north: str) -> Column:
        """Generate one row for each ``strip_y`` between two coordinates."""
        return _explode_range(self._strip_y(south), self._strip_y(north))

    def _each_cell(
        self, low: str, high: str, extent_min: float, extent_max: float
    ) -> Column:
        """Generate the cell indexes between two coordinates, after clamping both to the map extent."""
        clamped = (
            f"least(greatest({bound}, {extent_min}D), {extent_max}D)"
            for bound in (low, high)
        )
        return _explode_range(
            *(f"floor({bound} / {self.cell_size}D)" for bound in clamped)
        )

    def cells_along(self, df: DataFrame, segment: str) -> DataFrame:
        """Explode each row into one row per cell its segment may intersect, adding the :data:`CELL_KEY` columns.

        Cells are scanned by grid row, so the cost of a long diagonal scales with its length rather than
        its bounding box. A small margin prevents floating-point error from skipping a cell.
        """
        x1, y1, x2, y2 = (f"{segment}.{name}" for name in ("x1", "y1", "x2", "y2"))

        def interpolate_x(y_offset: int) -> str:
            fraction = f"try_divide((cell_y + {y_offset}) * {self.cell_size}D - {y1}, {y2} - {y1})"
            return f"{x1} + ({x2} - {x1}) * least(greatest(coalesce({fraction}, {y_offset}), 0), 1)"

        xs = f"{interpolate_x(0)}, {interpolate_x(1)}"
        margin = f"{self.cell_size / 1024}D"
        y_cells = self._each_cell(
            f"least({y1}, {y2})", f"greatest({y1}, {y2})", self.south, self.north
        )
        x_cells = self._each_cell(
            f"least({xs}) - {margin}",
            f"greatest({xs}) + {margin}",
            self.west,
            self.east,
        )
        return df.withColumn("cell_y", y_cells).withColumn("cell_x", x_cells)

    def clip_to_cells(self, df: DataFrame, segment: str) -> DataFrame:
        """Clip each segment to the cells it crosses, adding ``enters`` and ``leaves`` as fractions of its length."""
        crossings, cell_conditions = [], []
        for axis in "xy":
            start, end, cell = (
                f"{segment}.{axis}1",
                f"{segment}.{axis}2",
                f"cell_{axis}",
            )
            fractions = (
                f"try_divide(({cell} + {n}) * {self.cell_size}D - {start}, {end} - {start})"
                for n in (0, 1)
            )
            crossings.append(", ".join(fractions))
            # A segment that is constant on this axis crosses neither cell boundary, so match its cell explicitly.
            cell_conditions.append(
                f"({start} != {end} OR floor({start} / {self.cell_size}D) = {cell})"
            )
        clipped = self.cells_along(df, segment).selectExpr(
            "*",
            f"greatest(0D, least({crossings[0]}), least({crossings[1]})) AS enters",
            f"least(1D, greatest({crossings[0]}), greatest({crossings[1]})) AS leaves",
        )
        return clipped.filter(" AND ".join(["enters < leaves", *cell_conditions]))
