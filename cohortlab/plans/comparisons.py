"""Jobs that compare rates across years, districts, schools and groups, and quantify their uncertainty."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.models.bootstrap import encounter_rate_intervals
from cohortlab.models.regression import fit_stratum_rates
from cohortlab.models.shrinkage import shrink_ratios
from cohortlab.operators.cube import build_rate_cube
from cohortlab.operators.enrollment import (
    count_students_by_district,
    with_canonical_school,
)
from cohortlab.operators.grade_rates import (
    rates_by_district,
    rates_by_year,
    compute_suppression_bounds,
    with_grades,
)
from cohortlab.operators.skew import hot_values
from cohortlab.operators.stratum_rates import (
    compute_rate_ratios,
    compute_standardized_ratios,
)
from cohortlab.plans.study import Study


def annual_grade_rates(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Report rates per 1,000 by grade for each actual school year, with first-time patient counts."""
    study = Study(spark, data_dir, config)
    return rates_by_year(with_grades(study.encounters), study.grade_denominators)


def district_grade_rates(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Report rates per 1,000 by grade for all districts, using each district's enrollment as its denominator."""
    study = Study(spark, data_dir, config)
    graded_encounters = study.graded_encounters
    enrollment = study.sources["enrollment"]
    denominators = count_students_by_district(enrollment, config.suppression_marker)
    hot_schools = hot_values(study.sources["roster"].select("school"))["school"]
    return rates_by_district(
        graded_encounters,
        with_canonical_school(enrollment, study.rules),
        denominators,
        hot_schools,
    )


def grade_rate_bounds(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Compute lower and upper bounds on each grade's patient rate, given the suppressed enrollment cells."""
    study = Study(spark, data_dir, config)
    return compute_suppression_bounds(
        study.graded_encounters, study.grade_denominators, config.suppression_limit
    )


def bootstrap_grade_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    replicates: int = 400
) -> DataFrame:
    """Estimate a confidence interval for each grade's encounter rate, using a bootstrap clustered by patient."""
    study = Study(spark, data_dir, config)
    return encounter_rate_intervals(
        study.graded_encounters, study.grade_denominators, replicates
    )


def dashboard_rate_cube(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Precompute rates for every combination of school type, race and gender, without double counting in totals.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4 for school type, 2 for race and 1 for gender.
    """
    study = Study(spark, data_dir, config)
    assignment = study.seat(study.encounters, ["encounter_id", "admission"])
    return build_rate_cube(assignment.encounters, study.reported_strata(assignment))


def race_rate_ratios(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Compute crude and school-adjusted patient rate ratios for Black and Hispanic students relative to others."""
    return compute_rate_ratios(Study(spark, data_dir, config).stratum_report)


def school_standardized_ratios(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Compute each school's observed-to-expected patient ratio, standardized by race and gender."""
    return compute_standardized_ratios(Study(spark, data_dir, config).stratum_report)


def smoothed_school_ratios(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Stabilize the standardized ratios of small schools by shrinking them toward the district mean."""
    return shrink_ratios(school_standardized_ratios(spark, data_dir, config=config))


def stratum_rate_regression(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Fit a multiplicative model of patient rates by school, race and gender to find strata that deviate from it."""
    return fit_stratum_rates(Study(spark, data_dir, config).stratum_report)
