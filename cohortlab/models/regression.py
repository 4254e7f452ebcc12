"""Poisson regression of patient counts on school, race and gender, with student counts as exposure.

There are too many school fixed effects to fit as coefficients, so they are profiled out: given the other
effects, the optimal school effect just allocates that school's patients across its strata. This leaves a
conditional logit in the few race and gender effects, which Newton's method fits in a few iterations.
"""

from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlab.functions.counts import rate_per_thousand
from cohortlab.operators.enrollment import GENDERS, RACES
from cohortlab.storage.scratch import materialize

MAX_PASSES = 200
MAX_STEP = 2.0
TOLERANCE = 1e-12

CELLS = tuple(product(RACES, GENDERS))
DESIGN_MATRIX = np.array(
    [[float(level in cell) for level in (*RACES, *GENDERS)] for cell in CELLS]
)


def _aggregate_by_school(report: DataFrame) -> DataFrame:
    """Return one row per school with per-cell ``students`` and ``patients`` arrays and the ``total`` patient count."""

    def cell_sums_sql(column: str) -> str:
        sums = (
            f"sum({column}) FILTER (WHERE race = '{race}' AND gender = '{gender}')"
            for race, gender in CELLS
        )
        return f"array({', '.join(sums)}) AS {column}"

    agg_exprs = (
        cell_sums_sql("students"),
        cell_sums_sql("patients"),
        "sum(patients) AS total",
    )
    return report.groupBy("school").agg(*map(expr, agg_exprs))


def _with_fitted(schools: DataFrame, risks: np.ndarray) -> DataFrame:
    """Add ``fitted_<cell>`` columns that allocate each school's patients in proportion to students times risk."""
    weights = [
        f"coalesce(students[{cell}], 0) * {risk!r}D"
        for cell, risk in enumerate(risks.tolist())
    ]
    fitted = (
        f"if(total > 0, total * ({weight} / exposure), 0) AS fitted_{cell}"
        for cell, weight in enumerate(weights)
    )
    return schools.withColumn("exposure", expr(" + ".join(weights))).selectExpr(
        "*", *fitted
    )


def _likelihood_terms(
    schools: DataFrame, risks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the schools' negative log-likelihood term, fitted cell totals and information matrix in one pass."""
    pairs = list(combinations_with_replacement(range(len(CELLS)), 2))
    loss, *products = (
        _with_fitted(schools.filter("total > 0"), risks)
        .selectExpr(
            "sum(total * ln(exposure))",
            *(f"sum(fitted_{a} * fitted_{b} / total)" for a, b in pairs),
        )
        .first()
    )
    cross_products = np.zeros((len(CELLS), len(CELLS)))
    for (a, b), value in zip(pairs, products):
        cross_products[a, b] = cross_products[b, a] = value
    fitted = cross_products.sum(axis=1)
    np.fill_diagonal(cross_products, 0)
    return loss, fitted, np.diag(cross_products.sum(axis=1)) - cross_products


def _fit_risks(schools: DataFrame) -> np.ndarray:
    """Fit the relative risk of each race-gender cell. The risk is exactly 0 for a race or gender without patients."""
    totals = schools.selectExpr(
        *(f"coalesce(sum(patients[{cell}]), 0)" for cell in range(len(CELLS)))
    ).first()
    observed = np.array(totals, dtype=float)
    in_support = DESIGN_MATRIX @ (DESIGN_MATRIX.T @ observed == 0) == 0
    if not in_support.any():
        return np.zeros(len(CELLS))

    effects = np.zeros(DESIGN_MATRIX.shape[1])
    step = np.zeros(DESIGN_MATRIX.shape[1])
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        log_risks = DESIGN_MATRIX @ (effects + step)
        risks = np.exp(log_risks) * in_support
        loss, fitted, information = _likelihood_terms(schools, risks)
        loss -= observed @ log_risks
        gradient = DESIGN_MATRIX.T @ (observed - fitted)
        if np.abs(gradient).max() <= TOLERANCE * observed.sum():
            return risks
        if loss > best_loss + 1e-9 * observed.sum():
            step /= 2
            continue
        effects, best_loss = effects + step, loss
        step = (
            np.linalg.pinv(
                DESIGN_MATRIX.T @ information @ DESIGN_MATRIX, 1e-14, hermitian=True
            )
            @ gradient
        )
        step /= max(1.0, np.abs(step).max() / MAX_STEP)
    raise RuntimeError(f"the rate model did not converge in {MAX_PASSES} passes")


def fit_stratum_rates(report: DataFrame) -> DataFrame:
    """Return the stratum counts with maximum likelihood estimates ``fitted_patients`` and ``fitted_rate``."""
    schools = materialize(_aggregate_by_school(report))
    stack_args = ", ".join(
        f"'{race}', '{gender}', students[{cell}], patients[{cell}], fitted_{cell}"
        for cell, (race, gender) in enumerate(CELLS)
    )
    return (
        _with_fitted(schools, _fit_risks(schools))
        .selectExpr(
            "school",
            f"stack({len(CELLS)}, {stack_args}) AS (race, gender, students, patients, fitted_patients)",
        )
        .filter("students IS NOT NULL")
        .withColumn("fitted_rate", rate_per_thousand("fitted_patients"))
    )
