"""Link encounters to patients and schools, and merge the two cohorts.

Patient-level attributes are joined first, into the much smaller charts table. The encounters table,
by far the largest, is then shuffled only twice: once for the chart join and once to merge the cohorts.
Duplicate rows are represented by a count in ``copies``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cohortlab.operators.expansion import count_copies
from cohortlab.operators.joins import broadcast_if_small, null_safe_join
from cohortlab.operators.skew import hot_values, salted_join, with_group_totals

CHART_JOIN_KEYS = ("chart_key", "admission")
COHORT_FLAGS = ("has_stay", "has_visit")


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task, such as the placeholder record number for unidentified patients."""

    chart_key: Sequence[str] = ()
    encounter_id: Sequence[int] = ()

    @classmethod
    def find(cls, *tables: DataFrame) -> HotKeys:
        """Detect hot keys by sampling the raw stays, visits or both, reading only their two key columns."""
        key_dfs = (
            df.select("encounter_id", df.colRegex("`patient_id|record_no`"))
            for df in tables
        )
        return cls(
            **hot_values(
                reduce(DataFrame.union, key_dfs).toDF("encounter_id", "chart_key")
            )
        )


def build_patient_charts(patients: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return one row per patient and distinct demographics row, dropping patients without demographics."""
    distinct_demographics = count_copies(demographics, "demographic_rows")
    return patients.join(distinct_demographics, "patient_id").withColumns(
        {"birth_date": expr("date(birth_date)"), "copies": expr("1L")}
    )


def join_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Inner join charts or encounters to the roster, adding ``school`` and scaling ``copies`` by roster duplicates."""
    roster_counts = count_copies(roster.select("patient_id", "school"), "roster_rows")
    return (
        df.join(roster_counts, "patient_id")
        .withColumn("copies", expr("copies * roster_rows"))
        .drop("roster_rows")
    )


def recode_race(df: DataFrame) -> DataFrame:
    """Map ethnicity and race to the three enrollment groups. Ethnicity takes precedence; nulls default to 'Other'."""
    race_group_sql = """CASE WHEN ethnicity = 'Hispanic' THEN 'Hispanic'
                    WHEN race = 'Black or African American' THEN 'Black'
                    ELSE 'Other' END"""
    return df.withColumn("race", expr(race_group_sql)).drop("ethnicity")


def union_cohorts(
    inpatient: DataFrame, emergency: DataFrame, hot: HotKeys = HotKeys()
) -> DataFrame:
    """Union both cohorts. Stays are deduplicated, while duplicate visits all count."""
    if hot.encounter_id:
        # Duplicates of a visit get the same salt when salting by encounter, so pre-aggregate them before the shuffle.
        emergency = count_copies(emergency.drop("copies"))
    return inpatient.distinct().unionByName(emergency, allowMissingColumns=True)


def _with_chart_key(charts: DataFrame) -> DataFrame:
    """Emit each chart once per join key: the patient ID for stays and the record number for visits."""
    keyed_charts = charts.selectExpr(
        "*", "stack(2, patient_id, 1, record_no, 0) AS (chart_key, admission)"
    )
    if set(COHORT_FLAGS) <= set(charts.columns):
        keyed_charts = keyed_charts.filter(
            "if(admission = 1, has_stay, has_visit)"
        ).drop(*COHORT_FLAGS)
    return keyed_charts.filter("chart_key IS NOT NULL")


def join_charts(
    encounters: DataFrame, charts: DataFrame, hot: HotKeys = HotKeys()
) -> DataFrame:
    """Link encounters from either cohort to their charts in a single join.

    Stays keep the birth date recorded at admission and ignore duplicate demographics rows. Visits use
    the chart's birth date and count once per demographics row.
    """
    keyed_charts = _with_chart_key(charts.withColumnRenamed("copies", "chart_copies"))
    linked = salted_join(
        encounters,
        keyed_charts,
        CHART_JOIN_KEYS,
        hot.chart_key,
        spread_by="encounter_id",
    )
    derived_cols = {
        "copies": expr("copies * chart_copies * if(admission = 1, 1, demographic_rows)")
    }
    if "noted_birth_date" in encounters.columns:
        derived_cols["birth_date"] = expr(
            "if(admission = 1, noted_birth_date, birth_date)"
        )
    return linked.withColumns(derived_cols).drop(
        "chart_key", "chart_copies", "demographic_rows", "noted_birth_date", "record_no"
    )


def _distinct_ids(df: DataFrame, id_expr: str) -> DataFrame:
    return df.selectExpr(id_expr).dropna().distinct()


def filter_to_cohorts(
    df: DataFrame, patients: DataFrame, inpatient: DataFrame, emergency: DataFrame
) -> DataFrame:
    """Filter ``df``, derived from ``patients``, to rows with an encounter and add ``has_stay`` and ``has_visit``.

    Visits are matched to patients using only the ID columns, so ``df`` is shuffled only by ``patient_id``.
    """
    patient_keys = patients.select("patient_id", "record_no").dropna()
    emergency_keys = null_safe_join(
        patient_keys, _distinct_ids(emergency, "chart_key AS record_no"), "left_semi"
    )
    cohort_keys = emergency_keys.unionByName(
        inpatient.selectExpr("chart_key AS patient_id"), allowMissingColumns=True
    )
    agg_exprs = expr("bool_or(record_no IS NULL) AS has_stay"), expr(
        "collect_set(record_no) AS _visited"
    )
    return (
        df.join(cohort_keys.groupBy("patient_id").agg(*agg_exprs), "patient_id")
        .withColumn("has_visit", expr("array_contains(_visited, record_no) IS TRUE"))
        .filter("has_stay OR has_visit")
        .drop("_visited")
    )


def find_cohort_members(
    patients: DataFrame,
    demographics: DataFrame,
    roster: DataFrame,
    inpatient: DataFrame,
    emergency: DataFrame,
) -> DataFrame:
    """Return patients who would have a linked encounter, shuffling only distinct IDs to avoid the full join."""
    members = filter_to_cohorts(patients, patients, inpatient, emergency).drop(
        *COHORT_FLAGS
    )
    for required_df in (roster, demographics):
        members = members.join(
            _distinct_ids(required_df, "patient_id"), "patient_id", "left_semi"
        )
    return members


def join_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's ``code``, or null if the code is unknown."""
    # Grouping guarantees a unique join key, so Spark can eliminate the join when the category is unused.
    lookup = categories.groupBy("code").agg(F.min("category").alias("category"))
    return df.join(broadcast_if_small(lookup), "code", "left")


def merge_cohorts(linked: DataFrame, hot: HotKeys = HotKeys()) -> DataFrame:
    """Merge a visit and its resulting admission into one encounter, keeping the inpatient rows with ``ed`` set to 1."""
    flags = {"any_admission": F.max("admission"), "any_ed": F.max("ed")}
    return (
        with_group_totals(linked, "encounter_id", flags, hot.encounter_id)
        .filter("admission = any_admission")
        .withColumn("ed", col("any_ed"))
        .drop(*flags)
    )
