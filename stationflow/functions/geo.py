"""Spherical geometry in Earth-centred 3D coordinates (metres), which are continuous at the antimeridian and poles."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_position(lon: Column, lat: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the placeholder for newly registered devices."""
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def point(lon: Column, lat: Column) -> Column:
    xy_radius = when(F.abs(lat) == 90, 0.0).otherwise(
        cos(radians(lat)) * EARTH_RADIUS_M
    )
    return struct(
        (xy_radius * cos(radians(lon))).alias("x"),
        (xy_radius * sin(radians(lon))).alias("y"),
        (sin(radians(lat)) * EARTH_RADIUS_M).alias("z"),
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(lambda axis: a[axis] - b[axis])


def chord_to_arc_metres(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    return floor(
        2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0))) + 0.5
    )


def chord_limit(radius_m: int) -> float:
    """Return the exclusive upper bound on chords whose great-circle distance rounds to ``radius_m`` or less."""
    return 2 * EARTH_RADIUS_M * math.sin((radius_m + 0.5) / (2 * EARTH_RADIUS_M))


def cube(position: Column, cell_size: Column | float) -> Column:
    """Return the index of the cubic grid cell that contains a point."""
    return struct(*(floor(position[axis] / cell_size).alias(axis) for axis in AXES))


def bounding_box(points: Column) -> Column:
    """Aggregate points into a bounding box with ``low`` and ``high`` corners and a point count ``n``."""

    def corner(agg_func: Callable[[Column], Column]) -> Column:
        return struct(*(agg_func(points[axis]).alias(axis) for axis in AXES))

    return struct(
        corner(F.min).alias("low"), corner(F.max).alias("high"), count("*").alias("n")
    )


def point_to_box(position: Column) -> Column:
    return struct(position.alias("low"), position.alias("high"))


def min_chord_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        lambda x: greatest(
            a["low"][x] - b["high"][x], b["low"][x] - a["high"][x], lit(0.0)
        )
    )


def max_chord_distance(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        lambda x: greatest(a["high"][x] - b["low"][x], b["high"][x] - a["low"][x])
    )


def _euclidean_norm(get_component: Callable[[str], Column]) -> Column:
    x, y, z = map(get_component, AXES)
    return sqrt(x * x + y * y + z * z)
