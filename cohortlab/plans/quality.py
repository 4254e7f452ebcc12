"""Data quality jobs that validate sources before a run and audit the records the study drops or duplicates."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.operators import geocoding_quality, quality
from cohortlab.operators.addresses import ADDRESS, index_points, normalize_addresses
from cohortlab.operators.areas import area_labels
from cohortlab.operators.enrollment import with_canonical_school
from cohortlab.operators.expansion import count_copies
from cohortlab.operators.grade_rates import with_grades
from cohortlab.operators.identity import build_identity_clusters
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.seating import summarize_overflow
from cohortlab.operators.sensitivity import rates_by_correction
from cohortlab.plans.encounters import MERGED_COLUMNS
from cohortlab.plans.study import Study
from cohortlab.sources.tables import Sources

PROFILED_TABLES = ("visits", "stays", "patients", "demographics", "roster")
MONTHLY_VISIT_LIMIT = 10

# Referential integrity checks, as (referencing table, referenced table, join key).
KEY_CHECKS = {
    "visit_patient": ("visits", "patients", "record_no"),
    "stay_patient": ("stays", "patients", "patient_id"),
    "roster_patient": ("roster", "patients", "patient_id"),
    "demographics_patient": ("demographics", "patients", "patient_id"),
    "patient_demographics": ("patients", "demographics", "patient_id"),
    "stay_category": ("stays", "categories", "code"),
}


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns in the hospital tables and roster for missing values, padding and most frequent values."""
    sources = Sources(spark, data_dir)
    sources.check(PROFILED_TABLES)
    return quality.profile_text_columns(
        {name: sources[name] for name in PROFILED_TABLES}
    )


def enrollment_validation(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """List schools across all districts whose enrollment rows would break or distort the population estimate."""
    return quality.validate_enrollment(
        Sources(spark, data_dir)["enrollment"], config.suppression_marker
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys, which cause joins to silently drop encounters or categories."""
    sources = Sources(spark, data_dir)
    sources.check({table for check in KEY_CHECKS.values() for table in check[:2]})
    return quality.find_unmatched_keys(
        {
            name: (sources[table], sources[target], join_key)
            for name, (table, target, join_key) in KEY_CHECKS.items()
        }
    )


def emergency_exclusion_funnel(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Build a cohort attrition table showing the emergency visits excluded at each step."""
    sources = Sources(spark, data_dir)
    tables = ("visits", "patients", "demographics", "roster")
    sources.check(tables)
    return quality.build_exclusion_funnel(*(sources[name] for name in tables), config)


def inpatient_unit_yield(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Count stays per unit included by diagnosis, unit rule or both, to identify rules that include no stays."""
    study = Study(spark, data_dir, config)
    return quality.count_inclusions_by_unit(
        study.sources["stays"], config, study.rules.units
    )


def school_name_reconciliation(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Reconcile school names across the enrollment, roster and school type tables.

    If a school is missing from any of them, the study drops its patients.
    """
    study = Study(spark, data_dir, config)
    study.sources.check(["enrollment", "roster", "school_types", "site_rules"])
    enrollment = with_canonical_school(study.district_enrollment, study.rules)
    return quality.reconcile_school_names(
        enrollment, study.sources["roster"], study.sources["school_types"]
    )


def stratum_overflow(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Report strata with more patients than estimated students, and the patients and encounters dropped as a result."""
    study = Study(spark, data_dir, config)
    slot_assignment = study.seat(study.encounters)
    return summarize_overflow(slot_assignment.encounters, slot_assignment.occupancy)


def encounter_duplicate_audit(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Report encounters with multiple rows and the cause: exact duplicates or multiple patients, schools or areas."""
    study = Study(spark, data_dir, config)
    charts_with_areas = study.place(study.located_charts)
    charts = charts_with_areas.withColumn(
        "labels", area_labels(study.rules.area_keywords, config.core_city)
    )
    return quality.find_duplicate_encounters(
        study.merge(charts), MERGED_COLUMNS, study.hot_keys.encounter_id
    )


def geocode_yield(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Count, by ZIP code, the addresses matched by each geocoding tier and the patients with unmatched addresses."""
    study = Study(spark, data_dir, config)
    addresses = count_copies(
        normalize_addresses(study.residents(), config).select(*ADDRESS), "patients"
    )
    return geocoding_quality.count_outcomes_by_zip(study.geocode(addresses))


def street_fix_yield(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Count the addresses geocoded as a result of each spelling fix, to identify unused or overly broad fixes.

    If a fix changes many addresses that already geocode without it, it is matching correctly spelled names.
    """
    study = Study(spark, data_dir, config)
    return geocoding_quality.count_outcomes_by_fix(
        study.geocoded_addresses, study.rules.street_fixes
    )


def provider_disagreement(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """List patient addresses whose assigned area differs between geocoding providers.

    Points a few metres apart straddle a boundary; a large distance means that one provider is wrong.
    """
    study = Study(spark, data_dir, config)
    points = geocoding_quality.geocode_by_provider(
        study.addresses, index_points(study.address_points)
    )
    return geocoding_quality.find_area_mismatches(study.place(points))


def overused_records(
    spark: SparkSession, data_dir: str, *, monthly_limit: int = MONTHLY_VISIT_LIMIT
) -> DataFrame:
    """List record numbers with implausibly many emergency visits in a month, and count the charts that use them.

    These numbers are often placeholders for unidentified patients. If a rostered chart uses one, the
    study attributes all of those visits to a single child.
    """
    sources = Sources(spark, data_dir)
    sources.check(["visits", "patients", "roster"])
    records = quality.find_overused_record_numbers(sources["visits"], monthly_limit)
    return quality.count_charts_per_record(
        records, sources["patients"], sources["roster"]
    )


def grade_rate_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    monthly_limit: int = MONTHLY_VISIT_LIMIT
) -> DataFrame:
    """Measure the effect of known overcounts on each grade's rates by applying corrections cumulatively.

    The first step is the uncorrected report, which counts duplicate rows, out-of-district students, multiple
    charts per child, and charts with an overused record number. The final step excludes charts with overused
    numbers, along with all their visits and stays.
    """
    study = Study(spark, data_dir, config)
    charts, sources = study.charts, study.sources
    schools = with_canonical_school(study.district_enrollment, study.rules).selectExpr(
        "school", "true AS in_district"
    )
    records = quality.find_overused_record_numbers(sources["visits"], monthly_limit)
    charts = charts.join(
        build_identity_clusters(sources["patients"], sources["roster"]), "patient_id"
    )
    for flags in (
        schools.dropna().distinct(),
        records.selectExpr("record_no", "true AS overused"),
    ):
        charts = null_safe_join(charts, flags, "left")
    graded_encounters = with_grades(
        study.merge(charts.fillna(False)), config.school_years
    )
    return rates_by_correction(graded_encounters, study.grade_denominators)
