"""Geometry on a spherical Earth.

Locations are 3D Cartesian points, in metres from the Earth's centre. Straight-line (chord) distance
increases monotonically with great-circle distance, so grids and bounding boxes need no special
handling at the poles or across the date line.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, struct, when

from landfall.functions.text import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def latitude_cosine(latitude: ColumnOrName) -> Column:
    """Return the cosine of a latitude in degrees, exactly 0 at the poles."""
    return when(F.abs(latitude) == 90, 0.0).otherwise(cos(radians(latitude)))


def to_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian ``(x, y, z)`` struct."""
    xy_radius = EARTH_RADIUS_M * latitude_cosine(latitude)
    return struct(
        (xy_radius * cos(radians(longitude))).alias("x"),
        (xy_radius * sin(radians(longitude))).alias("y"),
        (EARTH_RADIUS_M * sin(radians(latitude))).alias("z"),
    )


def vector_length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = (F.pow(component, 2) for component in components)
    return sqrt(x + y + z)


def chord_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two points, in metres."""
    a, b = as_column(a), as_column(b)
    return vector_length(a[axis] - b[axis] for axis in AXES)


def chord_to_arc(metres: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    diameter = 2 * EARTH_RADIUS_M
    sine = as_column(metres) / diameter
    return diameter * asin(when(sine > 1, 1.0).otherwise(sine))


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(min(metres / diameter, math.pi / 2))


def whole_metres(chord_metres: ColumnOrName) -> Column:
    """Return a chord's great-circle distance, rounded to whole metres so that ties are exact."""
    return floor(chord_to_arc(chord_metres) + 0.5)
