"""Test that suppressed small counts cannot be recovered by solving the published totals as linear equations."""

import random
from itertools import product

import numpy as np
import pytest

from cohortlab.operators.enrollment import GENDERS, RACES
from cohortlab.operators.suppression import MASK, TOTAL, suppress_with_complements
from cohortlab.plans.reports import complementary_suppression

REPORT_SCHEMA = "school string, race string, gender string, patients long"


def assert_suppressed_cells_unrecoverable(
    release_rows: list, strata: list[tuple]
) -> None:
    counts = np.array([stratum[3] for stratum in strata])
    coefficients = np.array(
        [
            [
                (row.level == "district" or row.school == school)
                and row.race in (race, TOTAL)
                and row.gender in (gender, TOTAL)
                for school, race, gender, _ in strata
            ]
            for row in release_rows
        ],
        dtype=float,
    )
    true_counts = coefficients @ counts
    is_published = np.array([row.patients_shown != MASK for row in release_rows])
    assert {stratum[:3] for stratum in strata} <= {
        tuple(row[1:4]) for row in release_rows if row.level == "school"
    }
    assert [
        int(row.patients_shown) for row in release_rows if row.patients_shown != MASK
    ] == list(true_counts[is_published])
    assert (true_counts[is_published] >= 10).all()

    # A count is exactly recoverable if its equation is a linear combination of the published ones.
    small_cells = coefficients[true_counts < 10]
    residuals = (
        small_cells
        - small_cells
        @ np.linalg.pinv(coefficients[is_published], 1e-10)
        @ coefficients[is_published]
    )
    assert (np.linalg.norm(residuals, axis=1) > 1e-6).all()


@pytest.mark.parametrize("seed", range(8))
def test_small_counts_are_unrecoverable(spark, seed):
    rng = random.Random(seed)
    sizes = [0, 3, 9] + [10, 25, 60] * (1 + seed)
    cells = product([None, "Oak", "Elm", "Ash"][: 1 + seed % 4], RACES, GENDERS)
    strata = [(*cell, rng.choice(sizes)) for cell in cells if rng.random() < 0.9]
    assert_suppressed_cells_unrecoverable(
        suppress_with_complements(
            spark.createDataFrame(strata, REPORT_SCHEMA), 10
        ).collect(),
        strata,
    )


@pytest.mark.parametrize(
    ("small_in", "masked"),
    [([], {}), (["Oak"], {"Oak": 4, None: 4}), (["Oak", "Elm"], {"Oak": 4, "Elm": 4})],
)
def test_suppresses_only_required_cells(spark, small_in, masked):
    strata = [
        (
            school,
            race,
            gender,
            3 if school in small_in and (race, gender) == ("Black", "Male") else 50,
        )
        for school, race, gender in product(["Oak", "Elm", "Ash"], RACES, GENDERS)
    ]
    release_df = suppress_with_complements(
        spark.createDataFrame(strata, REPORT_SCHEMA), 10
    )
    assert_suppressed_cells_unrecoverable(release_df.collect(), strata)
    assert (
        dict(
            release_df.filter(release_df.patients_shown == MASK)
            .groupBy("school")
            .count()
            .collect()
        )
        == masked
    )


def test_suppressed_zeros_cannot_be_inferred_from_zero_remainder(spark):
    strata = [
        ("Oak", race, gender, 40 if race == "Other" else 0)
        for race, gender in product(RACES, GENDERS)
    ]
    release_rows = (
        suppress_with_complements(spark.createDataFrame(strata, REPORT_SCHEMA), 10)
        .filter("level = 'school'")
        .collect()
    )
    published_cells = {
        (row.race, row.gender) for row in release_rows if row.patients_shown != MASK
    }
    assert not any(
        {("Other", gender), (TOTAL, gender)} <= published_cells
        for gender in (*GENDERS, TOTAL)
    )
