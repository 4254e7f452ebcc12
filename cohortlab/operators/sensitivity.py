"""Sensitivity analysis of the grade report under cumulative corrections for known overcounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, inline, struct

from cohortlab.functions.counts import rate_per_thousand
from cohortlab.storage.scratch import materialize

# Each entry is (step name, patient count field, encounter count field).
CORRECTION_STEPS = (
    ("as_reported", "charts.anywhere", "encounters.with_repeats"),
    ("repeats_once", "charts.anywhere", "encounters.anywhere"),
    ("district_schools_only", "charts.in_district", "encounters.in_district"),
    ("one_chart_per_child", "children.in_district", "encounters.in_district"),
    ("without_overused_records", "children.plausible", "encounters.plausible"),
)
DISTINCT_ID_COLUMNS = {
    "charts": "patient_id",
    "children": "cluster_id",
    "encounters": "encounter_id",
}


def _count_by_grade(df: DataFrame, entity: str) -> DataFrame:
    """Return a struct per grade with the row count and the distinct id count under each filter."""
    per_id = df.groupBy("grade", DISTINCT_ID_COLUMNS[entity]).agg(
        expr("sum(copies) AS copies"),
        expr("bool_or(in_district) AS in_district"),
        expr("bool_or(in_district AND NOT overused) AS plausible"),
    )
    counts = struct(
        F.sum("copies").alias("with_repeats"),
        count("*").alias("anywhere"),
        count_if("in_district").alias("in_district"),
        count_if("plausible").alias("plausible"),
    )
    return per_id.groupBy("grade").agg(counts.alias(entity))


def rates_by_correction(encounters: DataFrame, denominators: DataFrame) -> DataFrame:
    """Compute counts and rates per step and grade from rows with ``cluster_id``, ``in_district`` and ``overused``."""
    df = materialize(
        encounters.select(
            "grade", *DISTINCT_ID_COLUMNS.values(), "copies", "in_district", "overused"
        )
    )
    grade_counts = denominators
    for entity in DISTINCT_ID_COLUMNS:
        grade_counts = grade_counts.join(_count_by_grade(df, entity), "grade", "left")
    steps = (
        expr(
            f"struct({step_no} AS step_no, '{step_name}' AS step_name, {patient_field} AS patients, {encounter_field} AS encounters)"
        )
        for step_no, (step_name, patient_field, encounter_field) in enumerate(
            CORRECTION_STEPS, 1
        )
    )
    return (
        grade_counts.select("grade", "students", inline(array(*steps)))
        .select("step_no", "step_name", "grade", "patients", "encounters", "students")
        .fillna(0)
        .withColumns(
            {
                "patient_rate": rate_per_thousand("patients"),
                "encounter_rate": rate_per_thousand("encounters"),
            }
        )
    )
