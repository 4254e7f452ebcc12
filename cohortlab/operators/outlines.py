"""Dissolved outlines of shapes with adjacent or overlapping polygons.

Edges are split wherever they intersect another edge of the same shape. Along each segment the shape then
lies entirely on the left, on the right, on both sides or on neither, as determined by two probe points.
Segments with the shape on exactly one side form its outline.

Intersections are computed in microdegrees. Coordinates have six decimals, so they scale to integers
and the tests for touching and collinear edges are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import explode, expr, lead

from cohortlab.functions.geometry import EDGE_COLUMNS, OPPOSITE_ENDPOINT
from cohortlab.functions.projections import DEGREE_DECIMALS
from cohortlab.operators.spatial_join import covering_shapes, explode_edges
from cohortlab.storage.scratch import materialize

UNITS_PER_DEGREE = 10**DEGREE_DECIMALS
PROBE_DEGREES = 2e-12


def _distinct_edges(shapes: DataFrame, label: str) -> DataFrame:
    """Return each shape's distinct edges in whole microdegrees, with endpoints ordered so that ``a < b``."""
    start, end = (
        f"struct(rint(x{n} * {UNITS_PER_DEGREE}) AS x, rint(y{n} * {UNITS_PER_DEGREE}) AS y)"
        for n in (1, 2)
    )
    edges = explode_edges(shapes).selectExpr(
        label, f"least({start}, {end}) AS a", f"greatest({start}, {end}) AS b"
    )
    return edges.filter("a <> b").distinct()


def _find_intersection_points(edges: DataFrame, label: str) -> DataFrame:
    """Return each edge with its endpoints and every ``point`` where an edge of its shape ends on or crosses it."""
    cell_size = (
        edges.selectExpr(
            "2 * sqrt(avg(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)))"
        ).first()[0]
        or 1.0
    )
    indexed_edges = edges
    for axis in "xy":
        cells = f"sequence(floor(a.{axis} / {cell_size:.3e}), floor(b.{axis} / {cell_size:.3e}))"
        indexed_edges = indexed_edges.withColumn(f"cell_{axis}", explode(expr(cells)))

    def cross_product(start: str, end: str, point: str) -> str:
        return f"({end}.x - {start}.x) * ({point}.y - {start}.y) - ({end}.y - {start}.y) * ({point}.x - {start}.x)"

    orientations = {
        "side_a": cross_product("c", "d", "a"),
        "side_b": cross_product("c", "d", "b"),
    }
    orientations |= {
        "side_c": cross_product("a", "b", "c"),
        "side_d": cross_product("a", "b", "d"),
    }
    # Interpolate the crossing along the other edge, so that overlapping edges are split at exactly the same point.
    crossing_sql = ", ".join(
        f"c.{axis} + (d.{axis} - c.{axis}) * (side_c / (side_c - side_d)) AS {axis}"
        for axis in "xy"
    )
    intersections_sql = f"""array(if(side_c = 0 AND c BETWEEN a AND b, c, NULL),
                         if(side_d = 0 AND d BETWEEN a AND b, d, NULL),
                         if(side_a * side_b < 0 AND side_c * side_d < 0, struct({crossing_sql}), NULL))"""
    return (
        indexed_edges.join(
            indexed_edges.withColumnsRenamed({"a": "c", "b": "d"}),
            [label, "cell_x", "cell_y"],
        )
        .withColumns({name: expr(sql) for name, sql in orientations.items()})
        .selectExpr(label, "a", "b", f"explode({intersections_sql}) AS point")
        .filter("point IS NOT NULL")
    )


def build_outline_segments(shapes: DataFrame, label: str) -> DataFrame:
    """Return each shape's outline segments (``x1``, ``y1``, ``x2``, ``y2``), oriented with the shape on the left."""
    shapes = materialize(shapes.select(label, "geom"))
    position_on_edge = expr(
        "(point.x - a.x) * (b.x - a.x) + (point.y - a.y) * (b.y - a.y)"
    )
    endpoints = dict(zip(EDGE_COLUMNS, ("point.x", "point.y", "next.x", "next.y")))
    segments = (
        _find_intersection_points(_distinct_edges(shapes, label), label)
        .withColumn(
            "next",
            lead("point").over(
                Window.partitionBy(label, "a", "b").orderBy(position_on_edge, "point")
            ),
        )
        .filter("point <> next")
        .selectExpr(
            label,
            *(
                f"{value} / {UNITS_PER_DEGREE} AS {name}"
                for name, value in endpoints.items()
            ),
        )
        .distinct()
    )
    offset_scale = f"try_divide(side * {PROBE_DEGREES}, hypot(x2 - x1, y2 - y1))"
    probes = segments.selectExpr("*", "explode(array(1, -1)) AS side").selectExpr(
        "*",
        f"(x1 + x2) / 2 - (y2 - y1) * {offset_scale} AS lon",
        f"(y1 + y2) / 2 + (x2 - x1) * {offset_scale} AS lat",
    )
    return (
        covering_shapes(probes, shapes, "covering")
        .groupBy(label, *EDGE_COLUMNS)
        .agg(
            expr(f"sum(if(array_contains(covering.{label}, {label}), side, 0)) AS side")
        )
        .filter("side <> 0")
        .selectExpr(
            label,
            *(
                f"if(side > 0, {name}, {OPPOSITE_ENDPOINT[name]}) AS {name}"
                for name in EDGE_COLUMNS
            ),
        )
    )


def measure_outlines(segments: DataFrame, shapes: DataFrame, label: str) -> DataFrame:
    """Compute each shape's planar area and perimeter from its directed outline segments."""
    # Measure heights from a vertex of the shape; measured from the equator, rounding error would dominate small areas.
    baselines = shapes.selectExpr(label, "flatten(flatten(geom))[0].y AS base")
    return (
        baselines.join(segments, label, "left")
        .groupBy(label)
        .agg(
            expr(
                "coalesce(sum((x1 - x2) * ((y1 - base) + (y2 - base)) / 2), 0) AS area_sq_degrees"
            ),
            expr("coalesce(sum(hypot(x2 - x1, y2 - y1)), 0) AS outline_degrees"),
        )
    )
