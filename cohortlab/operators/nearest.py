"""Nearest-shape search with no distance limit that avoids a cross join of points and edges."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor

from cohortlab.functions.geometry import distance_to_edge
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.spatial_join import explode_edges

SPLIT_BITS = 3
MAX_LEVELS = 5
TIE_TOLERANCE_DEGREES = 1e-12


def _refine_candidates(
    candidates: DataFrame,
    occupied_cells: DataFrame,
    west: float,
    south: float,
    cell_size: float,
) -> DataFrame:
    """Propagate each cell's edges to its occupied subcells, pruning those that cannot be nearest to a point there.

    A point is within half a diagonal of its cell's centre, so its nearest edge is at most one diagonal
    farther from the centre than the centre's own nearest edge.
    """
    for axis in ("cell_x", "cell_y"):
        subcells = f"sequence(shiftleft({axis}, {SPLIT_BITS}), shiftleft({axis} + 1, {SPLIT_BITS}) - 1)"
        candidates = candidates.withColumn(axis, explode(expr(subcells)))
    centre_x = (col("cell_x") + 0.5) * cell_size + west
    centre_y = (col("cell_y") + 0.5) * cell_size + south
    return (
        candidates.join(occupied_cells, ["cell_x", "cell_y"], "left_semi")
        .withColumn("reach", distance_to_edge(centre_x, centre_y))
        .withColumn(
            "least_reach", F.min("reach").over(Window.partitionBy("cell_x", "cell_y"))
        )
        .filter(
            expr("reach - least_reach")
            <= math.hypot(cell_size, cell_size) + 2 * TIE_TOLERANCE_DEGREES
        )
        .drop("reach", "least_reach")
    )


def find_nearest_shape(points: DataFrame, shapes: DataFrame, label: str) -> DataFrame:
    """Return the ``label`` of the nearest edge and its ``distance_degrees`` for each distinct ``lon`` and ``lat``.

    Distances are planar, and ties are broken by the smallest label. The bounding square is subdivided level
    by level until there are about as many cells as points, with each cell keeping only its candidate edges.
    ``points`` is read once per level, so pass a stored or materialized table.
    """
    west, south, extent, point_count = (
        points.selectExpr(
            "min(lon)",
            "min(lat)",
            "greatest(max(lon) - min(lon), max(lat) - min(lat))",
            "count(*)",
        )
        .fillna(0)
        .first()
    )
    num_levels = min(
        MAX_LEVELS, max(1, math.ceil(math.log(point_count + 1, 4**SPLIT_BITS)))
    )
    leaf_size = (extent + 1e-6) / 2 ** (SPLIT_BITS * num_levels)
    indexed_points = points.select(
        "lon",
        "lat",
        floor((col("lon") - west) / leaf_size).alias("cell_x"),
        floor((col("lat") - south) / leaf_size).alias("cell_y"),
    ).distinct()

    candidates = explode_edges(shapes.select(label, "geom")).selectExpr(
        "*", "0L AS cell_x", "0L AS cell_y"
    )
    for shift in range(SPLIT_BITS * (num_levels - 1), -1, -SPLIT_BITS):
        occupied_cells = indexed_points.selectExpr(
            f"shiftright(cell_x, {shift}) AS cell_x",
            f"shiftright(cell_y, {shift}) AS cell_y",
        )
        candidates = _refine_candidates(
            candidates, occupied_cells.distinct(), west, south, leaf_size * 2**shift
        )

    return (
        null_safe_join(indexed_points, candidates)
        .groupBy("lon", "lat", label)
        .agg(F.min(distance_to_edge(col("lon"), col("lat"))).alias("distance"))
        .withColumn(
            "shortest", F.min("distance").over(Window.partitionBy("lon", "lat"))
        )
        .filter(expr("distance - shortest") <= TIE_TOLERANCE_DEGREES)
        .groupBy("lon", "lat")
        .agg(F.min(label).alias(label), F.min("distance").alias("distance_degrees"))
    )
