"""Point-in-polygon join, implemented as an equi-join on grid cells.

Cells are about as wide as a shape but only a few edges tall. For each shape that overlaps a cell, the
index stores only the edges in that grid row, so a point is tested against a few edges regardless of
shape complexity. Each point falls in one cell and joins to at most one index row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    sequence,
    struct,
)

from cohortlab.functions.geometry import EDGE_COLUMNS, OPPOSITE_ENDPOINT, covers
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.skew import target_parallelism

MAX_BROADCAST_EDGES = 250_000
MIN_CELL_SIZE = 1e-9


def explode_edges(shapes: DataFrame) -> DataFrame:
    """Explode ``geom`` into one row per edge, with ``polygon_no`` and the other columns. Rings are treated as closed."""
    label_cols = [name for name in shapes.columns if name != "geom"]
    ring_edges = """inline(zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
                                    (a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y)))"""
    # An outer explode keeps Spark from evaluating the geometry a second time just to check that it isn't empty.
    return (
        shapes.selectExpr(*label_cols, "posexplode_outer(geom) AS (polygon_no, rings)")
        .selectExpr(*label_cols, "polygon_no", "explode(rings) AS ring")
        .selectExpr(*label_cols, "polygon_no", ring_edges)
    )


def _clamp_coordinate(degrees: str) -> str:
    """Return SQL that clamps a coordinate to [-180, 180], so that one invalid shape can't inflate the grid."""
    return (
        f"CASE WHEN abs({degrees}) > 180 THEN sign({degrees}) * 180 ELSE {degrees} END"
    )


@dataclass(frozen=True)
class Grid:
    cell_width: float
    cell_height: float
    edges: int

    @classmethod
    def fit(cls, edges: DataFrame, label_cols: list[str]) -> Grid:
        """Size the cells so that an average edge is indexed in only a few of them."""
        shape_stats = edges.groupBy(*label_cols).agg(
            expr("count(*) AS edges"),
            expr(
                f"max({_clamp_coordinate('x1')}) - min({_clamp_coordinate('x1')}) AS width"
            ),
            expr(
                f"sum(abs({_clamp_coordinate('y2')} - {_clamp_coordinate('y1')})) AS climb"
            ),
        )
        width, height, edge_count = shape_stats.selectExpr(
            "sum(width * edges) / sum(edges)",
            "2 * sum(climb) / sum(edges)",
            "sum(edges)",
        ).first()
        return cls(
            max(width or 0, MIN_CELL_SIZE),
            max(height or 0, MIN_CELL_SIZE),
            edge_count or 0,
        )

    def column(self, x: str) -> Column:
        return expr(f"floor({_clamp_coordinate(x)} / {self.cell_width:.3e})")

    def row(self, y: str) -> Column:
        return expr(f"floor({_clamp_coordinate(y)} / {self.cell_height:.3e})")


def _build_cell_index(edges: DataFrame, label_cols: list[str], grid: Grid) -> DataFrame:
    x_bounds = {"west": least("x1", "x2"), "east": greatest("x1", "x2")}
    ordered_endpoints = {
        name: expr(f"if(y1 <= y2, {name}, {opposite})")
        for name, opposite in OPPOSITE_ENDPOINT.items()
    }
    extent_aggs = (F.min("west").alias("west"), F.max("east").alias("east"))
    return (
        edges.withColumns(x_bounds | ordered_endpoints)
        .withColumn("_row", explode(sequence(grid.row("y1"), grid.row("y2"))))
        .repartition(target_parallelism(edges.sparkSession), "_row")
        .groupBy("_row", *label_cols, "polygon_no")
        .agg(
            collect_list(struct(*EDGE_COLUMNS, *x_bounds)).alias("edges"), *extent_aggs
        )
        .groupBy("_row", *label_cols)
        .agg(collect_list("edges").alias("polygons"), *extent_aggs)
        .withColumn(
            "_column", explode(sequence(grid.column("west"), grid.column("east")))
        )
        .groupBy("_row", "_column")
        .agg(
            collect_list(
                struct(struct(*label_cols).alias("label"), "west", "east", "polygons")
            ).alias("_shapes")
        )
    )


class ShapeIndex:
    """Grid index over a polygon layer. ``shapes`` has ``geom`` and label columns that uniquely identify each row.

    The index is broadcast if the layer has at most ``max_broadcast_edges`` edges, which avoids shuffling
    the points. Larger layers use a sort-merge join.
    """

    def __init__(
        self, shapes: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
    ):
        label_cols = [column for column in shapes.columns if column != "geom"]
        edges = explode_edges(shapes)
        self._grid = Grid.fit(edges, label_cols)
        join_strategy = (
            "broadcast" if self._grid.edges <= max_broadcast_edges else "merge"
        )
        self._cells = _build_cell_index(edges, label_cols, self._grid).hint(
            join_strategy
        )

    def covering(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the label structs of the shapes covering (``lon``, ``lat``), boundary included."""
        lon, lat = col("lon"), col("lat")

        def covers_point(shape: Column) -> Column:
            in_bounds = lon.between(shape["west"], shape["east"])
            return in_bounds & exists(
                shape["polygons"], lambda polygon: covers(polygon, lon, lat)
            )

        indexed_points = points.withColumns(
            {"_row": self._grid.row("lat"), "_column": self._grid.column("lon")}
        )
        return (
            null_safe_join(indexed_points, self._cells, "left")
            .withColumn(
                output_col,
                coalesce(F.filter("_shapes", covers_point)["label"], array()),
            )
            .drop("_row", "_column", "_shapes")
        )


def covering_shapes(
    points: DataFrame,
    shapes: DataFrame,
    output_col: str,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Build an index and call ``ShapeIndex.covering``, for a layer that is queried only once."""
    return ShapeIndex(shapes, max_broadcast_edges).covering(points, output_col)


def spatial_join(
    points: DataFrame, shapes: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return one row per point and covering shape, with the shape's label columns."""
    return (
        covering_shapes(points, shapes, "_covering", max_broadcast_edges)
        .withColumn("_shape", explode_outer("_covering"))
        .filter("_shape IS NOT NULL")
        .select(*points.columns, "_shape.*")
    )
