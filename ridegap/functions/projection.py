"""Transforms between longitude/latitude (EPSG:4326) and State Plane coordinates (EPSG:2263, US survey feet).

The projection is a Lambert conformal conic with two standard parallels. The formulas are from
Snyder, *Map Projections: A Working Manual* (1987), chapter 15.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegap.functions.parsing import is_decimal

DEGREES_SRID = 4326
PLANE_SRID = 2263
KNOWN_SRIDS = (PLANE_SRID, DEGREES_SRID)

# EPSG:2263 projection parameters, on the GRS 80 ellipsoid.
_SEMI_MAJOR_AXIS_FT = 6378137 * 3937 / 1200
_FLATTENING = 1 / 298.257222101
_NORTH_PARALLEL = math.radians(41 + 2 / 60)
_SOUTH_PARALLEL = math.radians(40 + 40 / 60)
_ORIGIN_LATITUDE = math.radians(40 + 10 / 60)
_ORIGIN_LONGITUDE = -74
_FALSE_EASTING_FT = 984250

_E2 = _FLATTENING * (2 - _FLATTENING)
_E = math.sqrt(_E2)


def _parallel_radius(latitude: float) -> float:
    return math.cos(latitude) / math.sqrt(1 - _E2 * math.sin(latitude) ** 2)


def _polar_distance(latitude: float) -> float:
    e_sin_lat = _E * math.sin(latitude)
    return math.tan(math.pi / 4 - latitude / 2) / (
        (1 - e_sin_lat) / (1 + e_sin_lat)
    ) ** (_E / 2)


_CONE_CONSTANT = math.log(
    _parallel_radius(_NORTH_PARALLEL) / _parallel_radius(_SOUTH_PARALLEL),
    _polar_distance(_NORTH_PARALLEL) / _polar_distance(_SOUTH_PARALLEL),
)
_SCALE_FT = (
    _SEMI_MAJOR_AXIS_FT
    * _parallel_radius(_NORTH_PARALLEL)
    / (_CONE_CONSTANT * _polar_distance(_NORTH_PARALLEL) ** _CONE_CONSTANT)
)
_APEX_Y_FT = _SCALE_FT * _polar_distance(_ORIGIN_LATITUDE) ** _CONE_CONSTANT

# Coefficients of sin(k * conformal latitude) in the series for geodetic latitude, keyed by k.
_LATITUDE_SERIES = {
    2: _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    4: 7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    6: 7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    8: 4279 * _E2**4 / 161280,
}


def _to_plane_sql(lon: str, lat: str) -> tuple[str, str]:
    e_sin_lat = f"{_E}D * sin(radians({lat}))"
    polar_distance = f"tan(pi() / 4 - radians({lat}) / 2) / pow((1 - {e_sin_lat}) / (1 + {e_sin_lat}), {_E / 2}D)"
    radius = f"{_SCALE_FT}D * pow({polar_distance}, {_CONE_CONSTANT}D)"
    angle = f"{_CONE_CONSTANT}D * radians({lon} - ({_ORIGIN_LONGITUDE}))"
    return (
        f"{_FALSE_EASTING_FT} + {radius} * sin({angle})",
        f"{_APEX_Y_FT}D - {radius} * cos({angle})",
    )


def _to_degrees_sql(x: str, y: str) -> tuple[str, str]:
    dx = f"{x} - {_FALSE_EASTING_FT}"
    dy = f"{_APEX_Y_FT}D - {y}"
    conformal_lat = f"(pi() / 2 - 2 * atan(pow(hypot({dx}, {dy}) / {_SCALE_FT}D, {1 / _CONE_CONSTANT}D)))"
    series = " + ".join(
        f"{coefficient}D * sin({k} * {conformal_lat})"
        for k, coefficient in _LATITUDE_SERIES.items()
    )
    lon = f"degrees(atan2({dx}, {dy}) / {_CONE_CONSTANT}D) + ({_ORIGIN_LONGITUDE})"
    return lon, f"degrees({conformal_lat} + {series})"


def _map_vertices(geometry: str, vertex_expr: str) -> Column:
    return F.expr(
        f"transform({geometry}, piece -> transform(piece, ring -> transform(ring, v -> {vertex_expr})))"
    )


def is_valid_position(lon: Column, lat: Column) -> Column:
    """Return whether the longitude and latitude strings can be projected. Null if either is null."""
    return (
        is_decimal(lon)
        & is_decimal(lat)
        & (F.abs(lon.try_cast("double")) <= 180)
        & (F.abs(lat.try_cast("double")) < 90)
    )


def to_plane(lon: str, lat: str) -> dict[str, Column]:
    """Project numeric longitude and latitude columns, in degrees, to ``x`` and ``y`` columns."""
    x, y = _to_plane_sql(lon, lat)
    return {"x": F.expr(x), "y": F.expr(y)}


def geometry_to_plane(geometry: str) -> Column:
    """Project a geometry whose vertices store longitude in ``x`` and latitude in ``y``."""
    x, y = _to_plane_sql("v.x", "v.y")
    return _map_vertices(geometry, f"named_struct('x', {x}, 'y', {y})")


def geometry_to_positions(geometry: str) -> Column:
    """Convert each vertex of a projected geometry to ``[longitude, latitude]``, rounded to about a centimetre."""
    lon, lat = _to_degrees_sql("v.x", "v.y")
    return _map_vertices(
        geometry, f"array(rint(({lon}) * 1e7) / 1e7, rint(({lat}) * 1e7) / 1e7)"
    )
