"""Small-cell suppression for published reports."""

from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cohortlab.functions.literals import (
    typed_literal,
    create_literal_df,
    explode_literal_rows,
)
from cohortlab.operators.enrollment import GENDERS, RACES, STRATUM
from cohortlab.operators.skew import target_parallelism
from cohortlab.storage.scratch import materialize

MASK = "*"
TOTAL = "All"

# Cells of the published race-by-gender table for a school or the district, including totals. A set of
# cells is encoded as a bitmask in which bit i represents CELLS[i].
CELLS = tuple(product((*RACES, TOTAL), (*GENDERS, TOTAL)))


def mask_small_counts(report: DataFrame, threshold: int, marker: str) -> DataFrame:
    """Replace counts below ``threshold`` with ``marker``, and null out values in the same row that would reveal them."""

    def mask_count(count_col: str) -> Column:
        return when(col(count_col) < threshold, marker).otherwise(
            col(count_col).cast("string")
        )

    patients_safe = col("patients") >= threshold
    both_safe = patients_safe & (col("admissions") >= threshold)
    return report.select(
        *STRATUM,
        mask_count("students").alias("students_shown"),
        mask_count("patients").alias("patients_shown"),
        when(both_safe, col("admissions").cast("string")).alias("admissions_shown"),
        when(patients_safe, col("patient_rate")).alias("patient_rate"),
        when(both_safe, col("admission_rate")).alias("admission_rate"),
    )


class Perturbation(NamedTuple):
    """A change of one patient in each of four cells (``corners``) that keeps all totals consistent.

    If all four corners are masked, the original and perturbed tables are indistinguishable, so none of
    the four counts can be inferred. The decremented corners (``lowered``) must have a positive count.
    """

    number: int
    corners: int
    lowered: int

    @property
    def reverse(self) -> int:
        return self.number ^ 1


def _generate_perturbations() -> list[Perturbation]:
    """List all perturbations, each followed by its reverse, starting with those that affect the fewest totals."""

    def axis_deltas(levels: tuple[str, ...]) -> list[dict[str, int]]:
        """List the changes along one axis: a transfer between two levels, or a change to one level and the total."""
        return [{a: 1, b: -1} for a, b in combinations(levels, 2)] + [
            {level: 1, TOTAL: 1} for level in levels
        ]

    rectangles = sorted(
        product(axis_deltas(RACES), axis_deltas(GENDERS)),
        key=lambda axes: sum(TOTAL in axis for axis in axes),
    )
    perturbations = []
    for (race_deltas, gender_deltas), sign in product(rectangles, (1, -1)):
        deltas = [
            sign * race_deltas.get(race, 0) * gender_deltas.get(gender, 0)
            for race, gender in CELLS
        ]
        corners = sum(1 << cell for cell, delta in enumerate(deltas) if delta)
        lowered = sum(1 << cell for cell, delta in enumerate(deltas) if delta < 0)
        perturbations.append(Perturbation(len(perturbations), corners, lowered))
    return perturbations


PERTURBATIONS = _generate_perturbations()


def _build_school_tables(report: DataFrame, threshold: int) -> DataFrame:
    """Return each school's cell ``counts``, bitmask of ``small`` cells and feasible perturbations (``moves``)."""

    def bitmask_sql(condition: str) -> str:
        return f"aggregate(transform(counts, (n, i) -> if({condition}, shiftleft(1, i), 0)), 0, (a, b) -> a | b)"

    cell_sums = (
        f"sum(patients) FILTER (WHERE '{race}' IN (race, '{TOTAL}') AND '{gender}' IN (gender, '{TOTAL}'))"
        for race, gender in CELLS
    )
    perturbations = typed_literal(
        [p._asdict() for p in PERTURBATIONS],
        "array<struct<number: int, corners: int, lowered: int>>",
    )
    feasible_sql = (
        "filter(moves, move -> move.corners & absent = 0 AND move.lowered & empty = 0)"
    )
    return (
        report.repartition(target_parallelism(report.sparkSession), "school")
        .groupBy("school")
        .agg(expr(f"array({', '.join(cell_sums)}) AS counts"))
        .withColumns(
            {
                "moves": perturbations,
                "absent": expr(bitmask_sql("n IS NULL")),
                "empty": expr(bitmask_sql("n = 0")),
                "small": expr(bitmask_sql(f"n < {threshold:d}")),
            }
        )
        .withColumn("moves", expr(feasible_sql))
    )


def _suppress_school_cells(tables: DataFrame) -> DataFrame:
    """Greedily protect each small cell with the perturbation that masks the fewest additional cells.

    Returns each school's ``masked`` cells, a bitmask of the ``chosen`` perturbations, and all perturbations
    whose corners are now fully masked (``hidden``).
    """
    next_state_sql = """array_min(transform(
        filter(moves, move -> getbit(move.corners, cell) = 1),
        move -> named_struct('cost', bit_count(move.corners & ~(small | state.masked)),
                             'number', move.number,
                             'state', named_struct('masked', state.masked | move.corners,
                                                   'chosen', state.chosen | shiftleft(1L, move.number))))).state"""
    cover_sql = f"""aggregate(
        sequence(0, {len(CELLS) - 1}),
        named_struct('masked', 0, 'chosen', 0L),
        (state, cell) -> if(getbit(small & ~state.masked, cell) = 1, {next_state_sql}, state))"""
    hidden_sql = "filter(moves, move -> move.corners & ~cover.masked = 0).number"
    return tables.withColumn("cover", expr(cover_sql)).selectExpr(
        "school", "counts", "cover.*", f"{hidden_sql} AS hidden"
    )


def _suppress_district_cells(schools: DataFrame, threshold: int) -> dict:
    """Compute the district's ``counts`` and ``masked`` cells from a single fixed-size summary row.

    A school's perturbation is detectable in the district totals unless its reverse is fully masked at another school.
    """

    def is_hidden_sql(number: int) -> str:
        return f"array_contains(hidden, {number})"

    def is_exposed_sql(perturbation: Perturbation) -> str:
        same_school_count = f"max(int({is_hidden_sql(perturbation.reverse)})) FILTER (WHERE getbit(chosen, {perturbation.number}) = 1)"
        return f"count_if({is_hidden_sql(perturbation.reverse)}) = {same_school_count}"

    summary_exprs = (
        [f"sum(counts[{cell}])" for cell in range(len(CELLS))],
        [is_exposed_sql(p) for p in PERTURBATIONS],
        [f"bool_or({is_hidden_sql(p.number)})" for p in PERTURBATIONS],
    )
    counts, exposed, hidden_in_any_school = schools.selectExpr(
        *(f"array({', '.join(exprs)})" for exprs in summary_exprs)
    ).first()

    masked = 0
    for perturbation in PERTURBATIONS:
        if exposed[perturbation.number]:
            masked |= perturbation.corners
    for cell, count in enumerate(counts):
        if count is not None and count < threshold:
            candidates = [
                p.corners
                for p in PERTURBATIONS
                if hidden_in_any_school[p.number] and p.corners >> cell & 1
            ]
            masked = min(
                (masked | corners for corners in candidates), key=int.bit_count
            )
    return {"level": "district", "counts": counts, "masked": masked}


def suppress_with_complements(report: DataFrame, threshold: int) -> DataFrame:
    """Return school and district patient counts by race and gender, with totals and complementary suppression.

    Every count below ``threshold`` is masked. To prevent recovery by subtraction, so are three more cells
    that could change with it without affecting any published value (the hypercube method; Repsilber, 1994).
    All masked cells use the same marker, so it doesn't reveal which ones are small.
    """
    schools = materialize(
        _suppress_school_cells(_build_school_tables(report, threshold))
    )
    district = create_literal_df(
        report.sparkSession,
        [_suppress_district_cells(schools, threshold)],
        "level: string, counts: array<bigint>, masked: int",
    )
    cells = [
        {"cell": cell, "race": race, "gender": gender}
        for cell, (race, gender) in enumerate(CELLS)
    ]
    display_value = f"if(getbit(masked, cell) = 1, '{MASK}', string(counts[cell]))"
    return (
        schools.selectExpr("'school' AS level", "school", "counts", "masked")
        .unionByName(district, allowMissingColumns=True)
        .select(
            "*", explode_literal_rows(cells, "cell: int, race: string, gender: string")
        )
        .filter("counts[cell] IS NOT NULL")
        .selectExpr("level", *STRATUM, f"{display_value} AS patients_shown")
    )
