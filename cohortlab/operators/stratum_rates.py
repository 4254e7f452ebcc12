"""Rates by school, race and gender, and the ratios derived from them.

Student counts are empty slots plus distinct patients assigned to a slot, which avoids building a row per student.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from cohortlab.functions.counts import rate_per_thousand
from cohortlab.functions.literals import create_literal_df
from cohortlab.operators.enrollment import GENDERS, RACES, STRATUM
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.seating import select_assigned_encounters
from cohortlab.storage.scratch import materialize

NORMAL_QUANTILE_95 = 1.96
REFERENCE_RACE = "Other"


def rates_by_stratum(encounters: DataFrame, strata: DataFrame) -> DataFrame:
    """Count students, assigned patients and encounters, and compute rates, per short school name, race and gender.

    ``admissions`` counts all distinct encounters, including emergency visits. Rates are pooled across all years.
    """
    strata = strata.drop("school_type", "type_rows").distinct()
    group_cols = ["short_name", "race", "gender"]
    case_counts = (
        select_assigned_encounters(encounters, strata)
        .groupBy(*group_cols)
        .agg(
            expr("count(DISTINCT patient_id) AS patients"),
            expr("count(DISTINCT encounter_id) AS admissions"),
        )
    )
    empty_slots = strata.groupBy(*group_cols).agg(
        expr("sum(slots - taken) AS empty_slots")
    )
    return (
        null_safe_join(empty_slots, case_counts, "left")
        .fillna(0)
        .withColumns(
            {"school": col("short_name"), "students": expr("empty_slots + patients")}
        )
        .select(*STRATUM, "students", "patients", "admissions")
        .withColumns(
            {
                "patient_rate": rate_per_thousand("patients"),
                "admission_rate": rate_per_thousand("admissions"),
            }
        )
    )


def compute_standardized_ratios(report: DataFrame) -> DataFrame:
    """Compute each school's observed-to-expected patient ratio, using district rates by race and gender."""
    report = materialize(report.select(*STRATUM, "students", "patients"))
    district_rates = report.groupBy("race", "gender").agg(
        expr("sum(patients) / sum(students) AS district_rate")
    )
    # Strata cover only three races and two genders, so the broadcast is limited to six rows.
    return (
        report.join(broadcast(district_rates), ["race", "gender"])
        .groupBy("school")
        .agg(
            expr("sum(students) AS students"),
            expr("sum(patients) AS observed"),
            expr("sum(students * district_rate) AS expected"),
        )
        .withColumn("ratio", try_divide("observed", "expected"))
    )


def compute_rate_ratios(report: DataFrame) -> DataFrame:
    """Compute each race's patient rate ratio relative to 'Other' students of the same gender.

    The crude ratio has a 95% confidence interval computed on the log scale (Katz et al., 1978). The
    adjusted ratio is pooled across schools using the Mantel-Haenszel method (1959).
    """
    comparison_races = [race for race in RACES if race != REFERENCE_RACE]
    is_comparison = "race = compared"
    is_reference = f"race = '{REFERENCE_RACE}'"
    school_counts = (
        report.withColumn("compared", explode(lit(comparison_races)))
        .groupBy("school", "compared", "gender")
        .agg(
            expr(f"sum(patients) FILTER (WHERE {is_comparison}) AS a"),
            expr(f"sum(students) FILTER (WHERE {is_comparison}) AS n"),
            expr(f"sum(patients) FILTER (WHERE {is_reference}) AS b"),
            expr(f"sum(students) FILTER (WHERE {is_reference}) AS m"),
        )
    )
    group_rows = [
        {"compared": race, "gender": gender}
        for race, gender in product(comparison_races, GENDERS)
    ]
    all_groups = create_literal_df(
        report.sparkSession, group_rows, "compared: string, gender: string"
    )
    count_cols = {
        "patients": "a",
        "students": "n",
        "other_patients": "b",
        "other_students": "m",
    }
    is_defined = expr("patients > 0 AND other_patients > 0")
    crude_ratio = expr("(patients / students) / (other_patients / other_students)")
    log_ratio_se = expr(
        "sqrt((1 / patients - 1 / students) + (1 / other_patients - 1 / other_students))"
    )
    return (
        school_counts.unionByName(all_groups, allowMissingColumns=True)
        .groupBy("compared", "gender")
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {name}")
                for name, column in count_cols.items()
            ),
            expr(
                "try_divide(sum(double(a) * m / (n + m)), sum(double(b) * n / (n + m))) AS adjusted_ratio"
            ),
        )
        .withColumn("crude_ratio", when(is_defined, crude_ratio))
        .withColumn("margin", when(is_defined, exp(NORMAL_QUANTILE_95 * log_ratio_se)))
        .selectExpr(
            "compared AS race",
            "gender",
            *count_cols,
            "crude_ratio",
            "crude_ratio / margin AS ratio_low",
            "crude_ratio * margin AS ratio_high",
            "adjusted_ratio",
        )
    )
