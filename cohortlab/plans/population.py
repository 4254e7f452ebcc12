"""Jobs that estimate the student population from published head counts and assign patients to student slots."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.operators.enrollment import canonicalize_names, generate_student_slots
from cohortlab.operators.seating import assign_slots
from cohortlab.plans.study import Study


def enrollment_clean(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Parse the district's head counts from strings to numbers, and derive a total and a residual race group."""
    counts = Study(spark, data_dir, config).head_counts
    return counts.select(
        "school", "female", "male", "total", "black", "hispanic", "other_race"
    )


def school_name_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each official school name to its roster name using ordered edits and an alias list."""
    study = Study(spark, data_dir)
    return canonicalize_names(
        study.sources["enrollment"].select("school").dropna().distinct(), study.rules
    )


def strata_allocate(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None
) -> DataFrame:
    """Estimate each school's student counts by race and gender from the marginal enrollment totals.

    Strata with a missing or negative count are quarantined; with ``config.strict_strata``, the job also fails.
    """
    study = Study(spark, data_dir, config, output_dir)
    study.quarantine_strata()
    return study.strata


def student_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None
) -> DataFrame:
    """Expand the head counts into one numbered row per student for each school, race and gender."""
    study = Study(spark, data_dir, config, output_dir)
    study.quarantine_strata()
    return generate_student_slots(study.stratum_sizes)


def grade_denominators(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Sum the district's enrollment for each grade from K to 12, treating suppressed cells as 0."""
    return Study(spark, data_dir, config).grade_denominators.select("grade", "students")


def slot_assign(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Assign patients in ID order to slots for their school, race and gender, retaining unassigned patients."""
    study = Study(spark, data_dir, config)
    return assign_slots(study.encounters, study.stratum_sizes)
