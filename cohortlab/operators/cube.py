"""Build the dashboard cube of exact distinct counts over school type, race and gender.

A standard cube would shuffle every encounter eight times per distinct count. Instead, each patient,
encounter and stratum is reduced to a bitmask of its race-gender cells, once per school type and once
overall. Rows are pre-aggregated by bitmask, and only those counts are exploded into the cube's groups.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cohortlab.functions.counts import rate_per_thousand
from cohortlab.functions.literals import typed_literal, explode_literal_rows
from cohortlab.operators.enrollment import GENDERS, RACES, STRATUM
from cohortlab.operators.seating import select_assigned_encounters

MEASURES = ("students", "patients", "encounters", "admissions")


def _cell_bitmask(race: str | None, gender: str | None) -> int:
    """Return the bitmask of a group's race-gender cells. ``None`` matches all values of that dimension."""
    cells = enumerate(product(RACES, GENDERS))
    return sum(
        1 << bit
        for bit, cell in cells
        if race in (None, cell[0]) and gender in (None, cell[1])
    )


def _row_cell_bitmask() -> Column:
    bitmasks = {
        race: {gender: _cell_bitmask(race, gender) for gender in GENDERS}
        for race in RACES
    }
    return typed_literal(bitmasks, "map<string, map<string, int>>")[col("race")][
        col("gender")
    ]


def _explode_groups() -> Column:
    groups = [
        {"race": race, "gender": gender, "group_cells": _cell_bitmask(race, gender)}
        for race, gender in product((*RACES, None), (*GENDERS, None))
    ]
    return explode_literal_rows(
        groups, "race: string, gender: string, group_cells: int"
    )


def _aggregate_cells_by_unit(
    df: DataFrame, unit_cols: Sequence[str], *measures: str
) -> DataFrame:
    """Aggregate the ``cells`` bitmask and ``measures`` by ``unit_cols``, both per school type and overall."""
    grouped = df.groupingSets(
        [[*unit_cols, "school_type"], list(unit_cols)], *unit_cols, "school_type"
    )
    return grouped.agg(
        *map(
            expr,
            ("grouping(school_type) AS all_types", "bit_or(cell) AS cells", *measures),
        )
    )


def build_rate_cube(encounters: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute counts and rates per group. ``totalled`` is the grouping ID (school type = 4, race = 2, gender = 1)."""
    strata = strata.withColumn("cell", _row_cell_bitmask())
    assigned = select_assigned_encounters(encounters, strata)
    by_patient = _aggregate_cells_by_unit(
        assigned, ["patient_id"], "1L AS students", "1L AS patients"
    )
    by_encounter = _aggregate_cells_by_unit(
        assigned, ["encounter_id"], "1L AS encounters", "max(admission) AS admissions"
    )
    unassigned_slots = _aggregate_cells_by_unit(
        strata, STRATUM, "max(slots - taken) AS students"
    )
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES]
    return (
        by_patient.unionByName(by_encounter, allowMissingColumns=True)
        .unionByName(unassigned_slots, allowMissingColumns=True)
        .groupBy("all_types", "school_type", "cells")
        .agg(*sum_exprs)
        .select("*", _explode_groups())
        .filter("cells & group_cells <> 0")
        .withColumn(
            "totalled",
            expr("4 * all_types + 2 * int(race IS NULL) + int(gender IS NULL)"),
        )
        .groupBy("totalled", "school_type", "race", "gender")
        .agg(*sum_exprs)
        .withColumns(
            {
                "patient_rate": rate_per_thousand("patients"),
                "encounter_rate": rate_per_thousand("encounters"),
            }
        )
    )
