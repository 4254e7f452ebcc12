"""Jobs that analyze students' hospital utilization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.functions.dates import timestamp_ntz_literal
from cohortlab.models.admission_risk import score, train_scorecard, with_terms
from cohortlab.operators import utilization
from cohortlab.operators.cohorts import filter_eligible_visits, has_study_code
from cohortlab.operators.encounters import join_categories
from cohortlab.operators.incremental import current_visits
from cohortlab.operators.skew import hot_values
from cohortlab.operators.surges import detect_surges
from cohortlab.plans.study import Study
from cohortlab.sources.tables import Sources
from cohortlab.storage.outputs import OutputStore
from cohortlab.storage.scratch import materialize


def monthly_encounter_trend(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Count encounters and patients by category and month, with a prior-year comparison and a rolling 12-month total."""
    return utilization.compute_monthly_trend(Study(spark, data_dir, config).encounters)


def top_categories_by_school(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    places: int = 3,
) -> DataFrame:
    """List the diagnosis categories with the most patients at each school."""
    return utilization.top_categories(Study(spark, data_dir, config).encounters, places)


def return_within_30_days(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    within_days: int = 30,
) -> DataFrame:
    """For each patient and encounter date, flag whether the patient returned within ``within_days`` days."""
    return utilization.flag_return_visits(
        Study(spark, data_dir, config).encounters, within_days
    )


def frequent_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    min_encounters: int = 4,
    within_days: int = 365,
) -> DataFrame:
    """Find patients with at least ``min_encounters`` encounters in any ``within_days`` window, for care coordination."""
    return utilization.find_frequent_users(
        Study(spark, data_dir, config).encounters, min_encounters, within_days
    )


def any_position_diagnoses(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Count the study's diagnoses anywhere in a visit's code list, and the visits that the first-code rule misses."""
    sources = Sources(spark, data_dir)
    code_counts = join_categories(
        utilization.count_codes_in_any_position(sources["visits"], config),
        sources["categories"],
    )
    return code_counts.select(
        "code", "category", "encounters", "first_listed", "missed"
    )


def approx_distinct_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a distinct-patient sketch per school year and category, then roll them up into approximate totals."""
    study = Study(spark, data_dir, config, output_dir)
    sketches = study.outputs.table("patient_sketches").replace(
        utilization.build_patient_sketches(study.graded_encounters)
    )
    return utilization.roll_up_sketches(sketches.read())


def approx_visit_length_quantiles(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of emergency visit length by site and year."""
    return utilization.estimate_visit_length_quantiles(
        filter_eligible_visits(Sources(spark, data_dir)["visits"], config)
    )


def admission_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
    score_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Train an admission risk scorecard on visits before ``score_from``, store it, and score the remaining visits."""
    sources = Sources(spark, data_dir)
    sources.check(["visits", "stays", "patients", "categories"])
    arrived_at = col("arrived_at")
    visits = current_visits(sources["visits"], None).filter(
        arrived_at.isNotNull() & has_study_code("codes", config)
    )
    admissions = sources["stays"].selectExpr("encounter_id", "1 AS admitted").distinct()
    labelled_visits = visits.join(admissions, "encounter_id", "left").fillna(
        {"admitted": 0}
    )
    hot_record_numbers = hot_values(sources["visits"].select("record_no"))["record_no"]
    examples = materialize(
        with_terms(
            labelled_visits,
            sources["patients"],
            sources["categories"],
            hot_record_numbers,
        ).select(
            "encounter_id",
            "admitted",
            "terms",
            (arrived_at < timestamp_ntz_literal(score_from)).alias("for_training"),
        )
    )
    scorecard = OutputStore(spark, output_dir).table("admission_scorecard")
    scorecard.replace(train_scorecard(examples.filter("for_training")))
    return score(examples.filter("NOT for_training"), scorecard.read()).select(
        "encounter_id", "admitted", "risk"
    )


def school_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    baseline_weeks: int = 52,
    significance: float = 0.01,
    least_patients: int = 3,
) -> DataFrame:
    """Flag weeks when a school's patient count far exceeds what its baseline and that week's overall volume predict.

    ``p_value`` is the upper-tail Poisson probability. It is not corrected for multiple comparisons.
    """
    return detect_surges(
        Study(spark, data_dir, config).encounters,
        baseline_weeks,
        significance,
        least_patients,
    )
