"""Planar geometry on nested arrays.

A geometry is ``array<array<array<struct<x, y>>>>``, nested as polygons, rings and vertices.
An edge is ``struct<x1, y1, x2, y2>``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asin,
    coalesce,
    col,
    cos,
    flatten,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
OPPOSITE_ENDPOINT = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
MEAN_EARTH_RADIUS = 6371008.8


def vertices(geom: Column | str) -> Column:
    """Flatten a geometry to an array of vertices, returning null if the geometry or any polygon or ring is null."""
    return flatten(flatten(geom))


def map_vertices(geom: Column | str, func: Callable[[Column], Column]) -> Column:
    return transform(
        geom, lambda polygon: transform(polygon, lambda ring: transform(ring, func))
    )


def extent(geom: Column | str) -> dict[str, Column]:
    """Return the vertex count and bounding box of a lon/lat geometry as named columns."""
    points = vertices(geom)
    lons, lats = points["x"], points["y"]
    return {
        "vertices": size(points).cast("long"),
        "min_lon": array_min(lons),
        "min_lat": array_min(lats),
        "max_lon": array_max(lons),
        "max_lat": array_max(lats),
    }


def covers(edges: Column, x: Column, y: Column) -> Column:
    """Test whether a point is inside a polygon or on its boundary, using ray casting.

    ``edges`` holds the polygon's edges that span the point's y coordinate, oriented so that ``y1 <= y2``.
    Each edge also has ``west`` and ``east`` bounds, which resolve most cases without a cross product.
    A point is inside if a ray to its right crosses an odd number of edges, which also excludes holes
    (Hormann and Agathos, "The point in polygon problem for arbitrary polygons", 2001).
    """

    def count_crossings(crossings: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in EDGE_COLUMNS)
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            when((y < y1) | (y > y2) | (x > edge["east"]), crossings)
            .when(
                (x < edge["west"]) | (cross_product > 0),
                crossings + (y < y2).cast("int"),
            )
            .when(cross_product < 0, crossings)
        )

    # A point on an edge matches no branch, so the count becomes null and stays null for the remaining edges.
    return coalesce(aggregate(edges, lit(0), count_crossings) % 2 == 1, lit(True))


def distance_to_edge(x: Column, y: Column) -> Column:
    """Return the distance from a point to the edge in the row's ``x1``, ``y1``, ``x2`` and ``y2`` columns."""
    x1, y1, x2, y2 = (col(name) for name in EDGE_COLUMNS)
    edge_dx = x2 - x1
    edge_dy = y2 - y1
    point_dx = x - x1
    point_dy = y - y1
    edge_fraction = try_divide(
        point_dx * edge_dx + point_dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy
    )
    edge_fraction = least(greatest(edge_fraction, lit(0.0)), lit(1.0))
    return hypot(point_dx - edge_fraction * edge_dx, point_dy - edge_fraction * edge_dy)


def metres_between(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance between two structs with ``lon`` and ``lat`` fields."""
    lat_term, lon_term = (
        sin(radians(b[axis] - a[axis]) / 2) ** 2 for axis in ("lat", "lon")
    )
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    return 2 * MEAN_EARTH_RADIUS * asin(sqrt(least(haversine, lit(1.0))))
