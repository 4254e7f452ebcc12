"""Compute encounter counts and rates per 1,000 students by school grade."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit

from cohortlab.functions.counts import rate_per_thousand
from cohortlab.functions.dates import (
    GRADES,
    grade_for_age,
    grade_number,
    school_age,
    school_year,
)
from cohortlab.operators.skew import salted_join
from cohortlab.storage.scratch import materialize

ROW_COUNT_AGGREGATES = (
    "sum(admission * copies) AS admissions",
    "sum(ed * copies) AS ed",
    "sum(copies) AS encounters",
)


def with_grades(
    encounters: DataFrame, year_limits: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``school_year`` and the patient's ``school_age`` and ``grade`` at the start of that year."""
    return (
        encounters.withColumn("school_year", school_year("contact_date", year_limits))
        .withColumn("school_age", school_age("birth_date", "school_year"))
        .withColumn("grade", grade_for_age(col("school_age")))
    )


def rates_by_grade(encounters: DataFrame, denominators: DataFrame) -> DataFrame:
    """Compute counts and rates for each grade in ``denominators``. Grades without encounters have null counts.

    Encounters from all years are divided by one year's enrollment, so these are not annual rates.
    A patient counts in every grade in which they had an encounter, and duplicate rows count as separate encounters.
    """
    counts = encounters.groupBy("grade").agg(
        *map(expr, ("count(DISTINCT patient_id) AS patients", *ROW_COUNT_AGGREGATES))
    )
    return _build_grade_report(counts, denominators)


def aggregate_patient_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate changed rows into net deltas per patient and grade. Negative ``copies`` are retractions."""
    return (
        changes.filter("grade IS NOT NULL")
        .groupBy("patient_id", "grade")
        .agg(*map(expr, ROW_COUNT_AGGREGATES))
    )


def update_rates_by_grade(report: DataFrame, deltas: DataFrame) -> DataFrame:
    """Update a grade ``report`` from ``aggregate_patient_deltas`` output, with prior row counts added as ``before``."""
    measures = ("patients", "admissions", "ed", "encounters")
    counts = (
        deltas.withColumn(
            "patients", expr("int(before + encounters > 0) - int(before > 0)")
        )
        .unionByName(report, allowMissingColumns=True)
        .groupBy("grade")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return _build_grade_report(counts.filter("encounters > 0"), report)


def _build_grade_report(counts: DataFrame, denominators: DataFrame) -> DataFrame:
    return counts.join(
        denominators.select("grade", "students"), "grade", "right"
    ).withColumns(
        {
            "patient_rate": rate_per_thousand("patients"),
            "admission_rate": rate_per_thousand("admissions"),
            "encounter_rate": rate_per_thousand("encounters"),
            "grade_no": grade_number(col("grade")),
        }
    )


def sort_by_grade(report: DataFrame) -> DataFrame:
    """Sort the thirteen-row grade report in a single partition so it is written as one file."""
    return report.repartition(1).sortWithinPartitions("grade_no")


def compute_suppression_bounds(
    encounters: DataFrame, denominators: DataFrame, suppression_limit: int
) -> DataFrame:
    """Bound each grade's patient rate using the maximum and minimum possible values of its suppressed cells."""
    counts = encounters.groupBy("grade").agg(
        count_distinct("patient_id").alias("patients")
    )
    return (
        denominators.join(counts, "grade", "left")
        .selectExpr(
            "grade",
            "zeroifnull(patients) AS patients",
            "suppressed_cells",
            "students AS students_low",
            f"students + suppressed_cells * {suppression_limit - 1} AS students_high",
        )
        .withColumn("rate_low", rate_per_thousand("patients", "students_high"))
        .withColumn("rate_high", rate_per_thousand("patients", "students_low"))
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    rates = {
        "patient_rate": rate_per_thousand("patients"),
        "encounter_rate": rate_per_thousand("encounters"),
    }
    return counts.fillna(0).withColumns(rates)


def rates_by_year(encounters: DataFrame, denominators: DataFrame) -> DataFrame:
    """Compute distinct patients, first-time patients, encounters, admissions and rates per school year and grade."""
    group_cols = ["school_year", "grade"]
    df = materialize(
        encounters.select(*group_cols, "patient_id", "encounter_id", "admission")
    )
    is_school_grade = col("grade").isin(*GRADES)
    # Deduplicate first to avoid window skew: each patient then has at most one row per year and grade.
    patient_counts = (
        df.select(*group_cols, "patient_id")
        .distinct()
        .withColumn(
            "first_year", F.min("school_year").over(Window.partitionBy("patient_id"))
        )
        .filter(is_school_grade)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS patients"),
            expr("count_if(school_year = first_year) AS new_patients"),
        )
    )
    encounter_counts = (
        df.filter(is_school_grade)
        .groupBy(*group_cols, "encounter_id")
        .agg(expr("max(admission) AS admission"))
        .groupBy(*group_cols)
        .agg(expr("count(*) AS encounters"), expr("sum(admission) AS admissions"))
    )
    year_grades = (
        df.filter(is_school_grade)
        .select("school_year")
        .distinct()
        .withColumn("grade", explode(lit(list(GRADES))))
    )
    counts = year_grades.join(patient_counts, group_cols, "left").join(
        encounter_counts, group_cols, "left"
    )
    return _with_rates(
        counts.join(denominators, "grade").select(*counts.columns, "students")
    )


def rates_by_district(
    encounters: DataFrame,
    district_schools: DataFrame,
    denominators: DataFrame,
    hot_schools: Sequence[str] = (),
) -> DataFrame:
    """Compute distinct patients, encounters and rates per district and grade.

    A school counts in every district that lists it.
    """
    schools = district_schools.select("district", "school").dropna().distinct()
    counts = (
        salted_join(
            encounters, schools, ["school"], hot_schools, spread_by="encounter_id"
        )
        .groupBy("district", "grade")
        .agg(
            expr("count(DISTINCT patient_id) AS patients"),
            expr("count(DISTINCT encounter_id) AS encounters"),
        )
    )
    population = denominators.filter("district IS NOT NULL").select(
        "district", "grade", "students"
    )
    return _with_rates(population.join(counts, ["district", "grade"], "left"))
