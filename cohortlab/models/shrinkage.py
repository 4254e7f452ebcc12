"""Empirical Bayes smoothing of standardized ratios under a gamma prior (Clayton and Kaldor, 1987)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlab.storage.scratch import materialize

ITERATIONS = 20
MIN_VARIANCE = 1e-12


def fit_gamma_prior(
    schools: DataFrame, iterations: int = ITERATIONS
) -> tuple[float, float]:
    """Estimate the prior's shape and rate by the iterated method of moments, with one aggregation per iteration."""
    shape = rate = 1.0
    for _ in range(iterations):
        # Deviations from the previous mean are small, so a single-pass variance avoids catastrophic cancellation.
        deviation = (
            f"((observed + {shape!r}D) / (expected + {rate!r}D) - {shape / rate!r}D)"
        )
        weight = f"(1 + {rate!r}D / expected)"
        count, mean_shift, total_weight, weighted_sum, weighted_sum_sq = (
            schools.selectExpr(
                "count(*)",
                f"avg({deviation})",
                f"sum({weight})",
                f"sum({weight} * {deviation})",
                f"sum({weight} * {deviation} * {deviation})",
            ).first()
        )
        if count < 2:
            break
        variance = (
            weighted_sum_sq
            - 2 * mean_shift * weighted_sum
            + mean_shift**2 * total_weight
        ) / (count - 1)
        if variance < MIN_VARIANCE:
            break
        mean = shape / rate + mean_shift
        shape = mean * mean / variance
        rate = mean / variance
    return shape, rate


def shrink_ratios(ratios: DataFrame) -> DataFrame:
    """Shrink each school's ratio toward the district mean. ``own_weight`` is the weight on the school's own data."""
    schools = materialize(
        ratios.filter("expected > 0").select("school", "observed", "expected")
    )
    shape, rate = fit_gamma_prior(schools)
    observed = col("observed")
    expected = col("expected")
    return schools.withColumns(
        {
            "smoothed_ratio": (observed + shape) / (expected + rate),
            "own_weight": expected / (expected + rate),
        }
    )
