"""Geospatial functions for a spherical Earth model.

Spatial searches use 3D Cartesian points, where Euclidean distance increases monotonically with
great-circle distance. This avoids special cases at the poles and the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    regexp_replace,
    sin,
    sqrt,
    struct,
    when,
)

from spokewise.functions.scalars import matches

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def parse_position(latitude: Column, longitude: Column) -> Column:
    """Parse plain decimal strings into a ``(lat, lon)`` struct; null if malformed, out of range or (0, 0)."""
    lat = _parse_decimal(latitude)
    lon = _parse_decimal(longitude)
    is_valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def _parse_decimal(text: Column) -> Column:
    # Collapse decimals past the 14th to one non-zero digit, so the value never rounds onto or across a cell boundary.
    truncated = regexp_replace(text, r"(\.[0-9]{14})0*([1-9])[0-9]*", "$1$2")
    return when(
        matches(text, r"-?[0-9]+(\.[0-9]+)?"), truncated.try_cast("decimal(18,15)")
    )


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert coordinates in degrees to an Earth-centred ``(x, y, z)`` struct in metres."""
    lat_rad = radians(lat.cast("double"))
    lon_rad = radians(lon.cast("double"))
    unit_vector = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return struct(
        *[
            (value * EARTH_RADIUS_M).alias(axis)
            for axis, value in zip(AXES, unit_vector)
        ]
    )


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    return sqrt(
        sum(
            (point_a[axis] - point_b[axis]) * (point_a[axis] - point_b[axis])
            for axis in AXES
        )
    )


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def great_circle_distance(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two Cartesian points, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * asin(least(chord_distance(point_a, point_b) / (2 * EARTH_RADIUS_M), lit(1.0)))
    )


def to_millimetres(metres: Column) -> Column:
    """Round a distance to whole millimetres so that floating-point error does not affect tie-breaking."""
    return floor(metres * 1000 + 0.5)


def to_grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the cell of a regular 3D grid that contains the point."""
    return struct(*[floor(point[axis] / cell_size).alias(axis) for axis in AXES])


def shift_point(point: Column, offset: Column | float) -> Column:
    """Translate a point or grid cell by the same offset along every axis."""
    return struct(*[(point[axis] + offset).alias(axis) for axis in AXES])
