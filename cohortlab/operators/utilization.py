"""Hospital utilization metrics over time, by diagnosis and by area.

Every window function runs on data pre-aggregated to one row per day, month or category. Partition size
is therefore bounded by the calendar and the diagnosis lookup, regardless of how many encounters a
patient or school has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    first,
    hll_sketch_agg,
    lag,
    lead,
    percentile_approx,
    row_number,
    trim,
    trunc,
    unix_date,
    when,
    year,
)

from cohortlab.config import StudyConfig
from cohortlab.functions.dates import minutes_between
from cohortlab.functions.text import all_of
from cohortlab.operators.cohorts import has_study_code, build_visit_filters
from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize

DISTINCT_COUNTS = (
    "count(DISTINCT patient_id) AS patients",
    "count(DISTINCT encounter_id) AS encounters",
)
SKETCH_BITS = 14
QUANTILE_ACCURACY = 5_000


def compute_monthly_trend(encounters: DataFrame) -> DataFrame:
    """Return counts for every category and month, with prior-year encounters and a trailing 12-month total."""
    counts = materialize(
        encounters.groupBy(
            "category", trunc("contact_date", "month").alias("month_start")
        ).agg(*map(expr, DISTINCT_COUNTS))
    )
    months = counts.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    ).scalar()
    calendar = counts.select("category").distinct().withColumn("months", months)
    month_window = Window.partitionBy("category").orderBy("month_start")
    has_full_year = row_number().over(month_window) >= 12
    return (
        null_safe_join(
            calendar.selectExpr("category", "explode(months) AS month_start"),
            counts,
            "left",
        )
        .fillna(0)
        .select(
            "category",
            "month_start",
            "encounters",
            "patients",
            lag("encounters", 12).over(month_window).alias("year_before"),
            when(
                has_full_year,
                F.sum("encounters").over(month_window.rowsBetween(-11, 0)),
            ).alias("trailing_12"),
        )
    )


def top_categories(encounters: DataFrame, top_n: int) -> DataFrame:
    """Return each school's ``top_n`` categories, ranked by patients, then encounters, then name."""
    counts = (
        encounters.dropna(subset=["school", "category"])
        .groupingSets([["school", "category"], ["school"]], "school", "category")
        .agg(*map(expr, DISTINCT_COUNTS))
    )
    # The school total has a null category and counts at least as high as any category's, so it sorts first.
    rank_window = Window.partitionBy("school").orderBy(
        desc("patients"), desc("encounters"), "category"
    )
    return counts.select(
        "school",
        (row_number().over(rank_window) - 1).alias("rank_no"),
        "category",
        "patients",
        "encounters",
        (col("patients") / first("patients").over(rank_window)).alias("patient_share"),
    ).filter(col("rank_no").between(1, top_n))


def flag_return_visits(encounters: DataFrame, within_days: int) -> DataFrame:
    """Flag whether the patient returned within ``within_days`` of each contact date.

    The flag is null if there is no return visit yet and the follow-up period is incomplete.
    """
    patient_days = materialize(
        encounters.groupBy("patient_id", "contact_date").agg(
            F.max("admission").alias("admission")
        )
    )
    follow_up_complete = (
        datediff(patient_days.agg(F.max("contact_date")).scalar(), "contact_date")
        >= within_days
    )
    next_contact_date = lead("contact_date").over(
        Window.partitionBy("patient_id").orderBy("contact_date")
    )
    return (
        patient_days.withColumn("next_contact_date", next_contact_date)
        .withColumn("days_to_next", datediff("next_contact_date", "contact_date"))
        .withColumn(
            "returned",
            coalesce(
                col("days_to_next") <= within_days, when(follow_up_complete, False)
            ),
        )
    )


def find_frequent_users(
    encounters: DataFrame, min_encounters: int, within_days: int
) -> DataFrame:
    """Find patients with at least ``min_encounters`` distinct encounters in a rolling window of ``within_days``.

    The result includes each patient's peak rolling count.
    """
    rolling_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - within_days, 0)
    )
    return (
        encounters.groupBy("patient_id", "encounter_id")
        .agg(F.min("contact_date").alias("day"))
        .groupBy("patient_id", "day")
        .agg(count("*").alias("on_day"))
        .withColumn("load", F.sum("on_day").over(rolling_window))
        .groupBy("patient_id")
        .agg(
            expr("sum(on_day) AS encounters"),
            expr("max(load) AS peak_load"),
            expr("min_by(day, struct(-load, day)) AS peak_date"),
            expr(
                f"min(day) FILTER (WHERE load >= {min_encounters:d}) AS first_flagged"
            ),
        )
        .filter("first_flagged IS NOT NULL")
    )


def count_codes_in_any_position(visits: DataFrame, config: StudyConfig) -> DataFrame:
    """For each study code, count the encounters that list it, list it first, and are missed by the first-code rule."""
    filters = build_visit_filters(config)
    first_code_filter = filters.pop("diagnosis")
    eligible_visits = visits.filter(all_of(filters.values()))
    encounter_codes = (
        eligible_visits.selectExpr(
            "encounter_id", "posexplode(split(codes, ',')) AS (position, piece)"
        )
        .withColumn("code", trim("piece"))
        .filter(has_study_code("code", config))
        .groupBy("encounter_id", "code")
        .agg(F.min("position").alias("position"))
    )
    cohort_encounters = (
        eligible_visits.filter(first_code_filter)
        .selectExpr("encounter_id", "true AS in_cohort")
        .distinct()
    )
    return (
        null_safe_join(encounter_codes, cohort_encounters, "left")
        .groupBy("code")
        .agg(
            expr("count(*) AS encounters"),
            expr("count_if(position = 0) AS first_listed"),
            expr("count_if(in_cohort IS NULL) AS missed"),
        )
    )


def summarize_areas(encounters: DataFrame) -> DataFrame:
    """Return distinct patient and encounter counts and the top category for each ``neighborhood``."""
    df = materialize(
        encounters.select(
            "neighborhood", "category", "patient_id", "encounter_id", "admission", "ed"
        )
    )
    patient_counts = df.groupBy("neighborhood").agg(
        count_distinct("patient_id").alias("patients")
    )
    encounter_counts = (
        df.groupBy("neighborhood", "encounter_id")
        .agg(expr("max(admission) AS admission"), expr("max(ed) AS ed"))
        .groupBy("neighborhood")
        .agg(
            expr("count(*) AS encounters"),
            expr("sum(admission) AS admissions"),
            expr("sum(ed) AS ed"),
        )
    )
    top_category_by_area = (
        df.filter("category IS NOT NULL")
        .groupBy("neighborhood", "category")
        .agg(count_distinct("encounter_id").alias("n"))
        .groupBy("neighborhood")
        .agg(expr("min_by(category, struct(-n, category)) AS top_category"))
    )
    return (
        patient_counts.join(encounter_counts, "neighborhood")
        .withColumn(
            "patient_share",
            col("patients") / df.agg(count_distinct("patient_id")).scalar(),
        )
        .join(top_category_by_area, "neighborhood", "left")
    )


def build_patient_sketches(graded_encounters: DataFrame) -> DataFrame:
    """Return the exact row count and a patient HyperLogLog sketch (at most 16 KiB) per school year and category."""
    return graded_encounters.groupBy("school_year", "category").agg(
        F.sum("copies").alias("row_count"),
        hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients at all four grains of the year and category cube, using only the sketches."""
    return (
        sketches.cube("school_year", "category")
        .agg(
            expr(
                "array('year_category', 'year', 'category', 'all')[int(grouping_id())] AS grain"
            ),
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(patients)) AS patients_estimate"),
        )
        .select("grain", "school_year", "category", "row_count", "patients_estimate")
    )


def estimate_visit_length_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate quantiles of emergency visit length in whole minutes per site and year, using mergeable sketches."""
    minutes = minutes_between(col("arrived_at"), col("left_at"))
    quantiles = percentile_approx(minutes, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        visits.filter("left_at >= arrived_at")
        .groupBy("site", year("arrived_at").alias("arrival_year"))
        .agg(count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "site",
            "arrival_year",
            "row_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
