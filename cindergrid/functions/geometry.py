"""Planar geometry in degrees (x is longitude, y is latitude) and spherical geometry.

An *edge* is a struct column or DataFrame with ``x1``, ``y1``, ``x2`` and ``y2`` fields.
A *ring* is an array of ``struct<x, y>`` whose last vertex connects to its first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asin,
    col,
    concat,
    cos,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    radians,
    rint,
    sin,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
POSITION_COLUMNS = ["latitude", "longitude"]

Edge = Column | DataFrame


def grid_cell(degrees: str | Column, cells_per_degree: float) -> Column:
    """Return the index of the grid cell containing a coordinate. Exact for power-of-two resolutions."""
    return floor(
        (col(degrees) if isinstance(degrees, str) else degrees)
        * float(cells_per_degree)
    )


def snap_to_grid(col_name: str, points_per_degree: int) -> Column:
    """Round a coordinate to the nearest grid point. Values too large to scale are already on the grid."""
    value = col(col_name)
    return when(
        F.abs(value) < 2.0**53, rint(value * points_per_degree) / points_per_degree
    ).otherwise(value)


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges, including the closing edge. Consecutive duplicate vertices give zero-length edges."""
    starts = [ring["x"], ring["y"]]
    ends = [
        concat(F.slice(coords, 2, size(coords)), F.slice(coords, 1, 1))
        for coords in starts
    ]
    return arrays_zip(*starts, *ends).cast(
        "array<struct<x1: double, y1: double, x2: double, y2: double>>"
    )


def edge_length(edge: Edge) -> Column:
    return hypot(edge["x2"] - edge["x1"], edge["y2"] - edge["y1"])


def signed_ring_area(ring: Column) -> Column:
    """Return a ring's signed area: positive if clockwise, negative if counterclockwise."""
    # Measure y relative to the first vertex to preserve precision for small rings far from the equator.
    base_y = get(ring, 0)["y"]
    return aggregate(
        ring_edges(ring),
        lit(0.0),
        lambda area, e: area
        + (e["x2"] - e["x1"]) * ((e["y1"] - base_y) + (e["y2"] - base_y)) / 2,
    )


def upward(edge: Edge) -> Column:
    """Return the edge as a struct oriented so that ``y1 <= y2``."""
    forward = struct(*(edge[name].alias(name) for name in EDGE_COLUMNS))
    backward = struct(
        *(
            edge[source].alias(name)
            for source, name in zip(("x2", "y2", "x1", "y1"), EDGE_COLUMNS)
        )
    )
    return when(edge["y1"] <= edge["y2"], forward).otherwise(backward)


def ray_crossing(edge: Edge, x: Column, y: Column) -> Column:
    """Return 1 if an ``upward`` edge crosses the eastward ray from (x, y), else 0; null if the point is on the edge.

    Summed over closed rings, an odd total means strictly inside, and null means on the boundary.
    Adjacent polygons orient a shared edge the same way, so rounding cannot place a point in both.
    """
    x1, y1, x2, y2 = (edge[name] for name in EDGE_COLUMNS)
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (
        when((y < y1) | (y > y2), 0)
        .when(cross_product > 0, (y < y2).cast("int"))
        .when((cross_product < 0) | (x < least(x1, x2)) | (x > greatest(x1, x2)), 0)
    )


def edge_distance(edge: Edge, x: Column, y: Column) -> Column:
    """Return the distance from (x, y) to the nearest point on an edge. Handles zero-length edges."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    px, py = x - edge["x1"], y - edge["y1"]
    fraction = least(
        lit(1.0), greatest(lit(0.0), try_divide(px * dx + py * dy, dx * dx + dy * dy))
    )
    return hypot(px - fraction * dx, py - fraction * dy)


def to_cartesian(lat_col: str, lon_col: str) -> dict[str, Column]:
    """Convert to Cartesian ``x``, ``y`` and ``z`` in km, so grids need no antimeridian or pole handling."""
    lat, lon = radians(lat_col), radians(lon_col)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in km between two positions given in degrees."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    half_chord = sqrt(
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))
