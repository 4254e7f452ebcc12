"""Compute patient residential density and hotspots on a regular grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr

from cohortlab.functions.literals import explode_literal_rows
from cohortlab.operators.components import connected_components
from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize

CELLS_PER_DEGREE = 128


def _shift_cells(cells: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Replicate each row per (``dx``, ``dy``) offset and shift its cell coordinates by that offset."""
    offset_rows = explode_literal_rows(
        [{"dx": dx, "dy": dy} for dx, dy in offsets], "dx: int, dy: int"
    )
    return cells.select("*", offset_rows).withColumns(
        {"cell_x": expr("cell_x + dx"), "cell_y": expr("cell_y + dy")}
    )


def count_by_cell(
    located_encounters: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count distinct patients and encounters for each grid cell containing a patient's home."""
    return located_encounters.groupBy(
        expr(f"int(floor(lon * {cells_per_degree:d})) AS cell_x"),
        expr(f"int(floor(lat * {cells_per_degree:d})) AS cell_y"),
    ).agg(
        expr("count(DISTINCT patient_id) AS patients"),
        expr("count(DISTINCT encounter_id) AS encounters"),
    )


def smooth_patient_counts(cells: DataFrame) -> DataFrame:
    """Add ``smoothed_patients``, the 3x3 mean around each cell, by replicating each count to all nine cells."""
    center_filter = "FILTER (WHERE dx = 0 AND dy = 0)"
    return (
        _shift_cells(cells, [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        .groupBy("cell_x", "cell_y")
        .agg(
            expr(f"sum(patients) {center_filter} AS patients"),
            expr(f"sum(encounters) {center_filter} AS encounters"),
            expr("sum(patients) / 9 AS smoothed_patients"),
        )
        .filter("patients IS NOT NULL")
    )


def find_hotspot_regions(cells: DataFrame) -> DataFrame:
    """Group cells with above-average patient counts into connected regions, including diagonal neighbors."""
    cells = materialize(cells.select("cell_x", "cell_y", "patients"))
    dense_cells = cells.filter(col("patients") > cells.agg(avg("patients")).scalar())
    dense_cells = dense_cells.withColumn(
        "node", expr("shiftleft(bigint(cell_x), 32) + cell_y")
    )
    shifted_cells = _shift_cells(
        dense_cells.withColumnRenamed("node", "a"), [(0, 1), (1, -1), (1, 0), (1, 1)]
    )
    edges = shifted_cells.join(
        dense_cells.selectExpr("cell_x", "cell_y", "node AS b"), ["cell_x", "cell_y"]
    )
    members = dense_cells.join(connected_components(edges), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    regions = members.groupBy("component").agg(
        expr("min(cell_x) AS region_x"),
        expr("min_by(cell_y, node) AS region_y"),
        expr("count(*) AS region_cells"),
        expr("sum(patients) AS region_patients"),
    )
    return null_safe_join(members, regions).drop("node", "component")
