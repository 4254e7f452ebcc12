"""The study's main outputs: the grade report, the stratum report and the person-level dataset."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from cohortlab.concurrency import run_concurrently
from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.operators.expansion import replicate_rows
from cohortlab.operators.grade_rates import sort_by_grade, rates_by_grade
from cohortlab.operators.pseudonyms import (
    QUASI_IDENTIFIERS,
    assign_mask_levels,
    select_patient_profiles,
    pseudonymize_encounters,
)
from cohortlab.operators.seating import (
    CASE_COLUMNS,
    build_case_rows,
    min_person_row_count,
    build_person_level_rows,
)
from cohortlab.operators.suppression import mask_small_counts, suppress_with_complements
from cohortlab.plans.study import Study
from cohortlab.storage.scratch import materialize, materialize_columns

SECRET_SETTING = "spark.cohortlab.release.secret"
_PROCESS_SECRET = secrets.token_hex(32)


def grade_rate_report(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV of patient, admission and encounter rates per 1,000 students by grade.

    Encounters from all years use a single year's enrollment as the denominator. Areas are not joined,
    so an address on a boundary can't inflate a count.
    """
    study = Study(spark, data_dir, config, output_dir)
    report = rates_by_grade(
        *run_concurrently(
            spark, lambda: study.graded_encounters, lambda: study.grade_denominators
        )
    )
    return study.outputs.csv("grade_rate_report").replace(sort_by_grade(report)).read()


def stratum_rate_report(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report patient and encounter rates per 1,000 students by school, race and gender.

    Only patients assigned to an enrollment slot are counted. ``admissions`` counts all distinct encounters.
    Schools without a type are excluded, and schools with the same shortened name are aggregated together.
    """
    study = Study(spark, data_dir, config, output_dir)
    report, _ = run_concurrently(
        spark, lambda: study.stratum_report, study.quarantine_strata
    )
    return report


def person_level_export(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the dashboard CSV: every student, with encounters and neighborhood for those who were patients.

    Birth dates and addresses are excluded. Patients without an enrollment slot are written to ``unseated_patients``.
    """
    study = Study(spark, data_dir, config, output_dir)
    assignment = study.seat(
        study.labelled_encounters, [*CASE_COLUMNS, "copies"]
    ).materialized()
    strata, _ = run_concurrently(
        spark,
        lambda: study.reported_strata(assignment),
        lambda: study.outputs.table("unseated_patients").replace(assignment.unseated),
    )
    export_df = replicate_rows(
        materialize_columns(build_person_level_rows(assignment.encounters, strata))
    )
    study.outputs.csv("person_level_export").replace(
        export_df, least_rows=min_person_row_count(strata)
    )
    return export_df


def patient_rows(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Return the cases: the person-level rows of patients assigned to an enrollment slot."""
    study = Study(spark, data_dir, config)
    assignment = study.seat(study.labelled_encounters, [*CASE_COLUMNS, "copies"])
    return replicate_rows(
        build_case_rows(assignment.encounters, study.reported_strata(assignment))
    ).drop("personal_id")


def suppressed_stratum_release(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the stratum report as a CSV for sharing, with small counts masked as in the enrollment source."""
    study = Study(spark, data_dir, config, output_dir)
    release = materialize(
        mask_small_counts(
            study.stratum_report, config.suppression_limit, config.suppression_marker
        )
    )
    study.outputs.csv("suppressed_stratum_release").replace(release)
    return release


def complementary_suppression(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write patient counts with school and district totals, masked so small counts can't be derived by subtraction.

    Publish either this or the suppressed stratum release, not both: the latter exposes cells suppressed here.
    """
    study = Study(spark, data_dir, config, output_dir)
    release = suppress_with_complements(study.stratum_report, config.suppression_limit)
    study.outputs.csv("complementary_suppression").replace(release)
    return release


def pseudonymized_case_release(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
    secret: str | None = None,
    smallest_group: int = 10,
) -> DataFrame:
    """Write an encounter CSV for sharing, with patient IDs tokenized, dates reduced to years and rare profiles masked.

    Each quasi-identifier profile is progressively masked until at least ``smallest_group`` patients share it.
    Patients still below that threshold are excluded and counted in ``withheld_patients``. Releases that use the
    same ``secret`` can be linked by token. The secret falls back to the ``spark.cohortlab.release.secret``
    setting, then to a random per-process value.
    """
    study = Study(spark, data_dir, config, output_dir)
    encounters = materialize(
        study.labelled_encounters.select(
            *dict.fromkeys(["patient_id", *QUASI_IDENTIFIERS, *CASE_COLUMNS])
        )
    )
    profiles = materialize(select_patient_profiles(encounters))
    mask_levels = assign_mask_levels(profiles, smallest_group)
    secret = secret or spark.conf.get(SECRET_SETTING, None) or _PROCESS_SECRET
    release = materialize(
        pseudonymize_encounters(encounters, profiles, mask_levels, secret)
    )
    withheld = mask_levels.filter("mask_level IS NULL").selectExpr(
        "coalesce(sum(patients), 0) AS patients"
    )
    study.outputs.table("withheld_patients").replace(withheld)
    # Sort by token so the output files don't leak the order of the patient IDs.
    study.outputs.csv("pseudonymized_case_release").replace(
        release.orderBy(*release.columns)
    )
    return release
