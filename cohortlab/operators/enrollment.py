"""Derive student counts per stratum and grade from published, partially suppressed enrollment data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    trim,
    try_divide,
    zeroifnull,
)

from cohortlab.functions.counts import parse_count
from cohortlab.functions.literals import create_literal_df
from cohortlab.functions.text import replace_first
from cohortlab.operators.expansion import expand_range
from cohortlab.sources.rules import SiteRules, with_alias
from cohortlab.sources.schemas import GRADE_COLUMNS

STRATUM = ("school", "race", "gender")
RACE_COLUMNS = {"Black": "black", "Hispanic": "hispanic", "Other": "other_race"}
RACES = tuple(RACE_COLUMNS)
GENDERS = ("Male", "Female")


class StratumError(ValueError):
    """Raised when a stratum's student count is missing or negative."""


def clean_counts(enrollment: DataFrame, suppression_marker: str) -> DataFrame:
    """Parse the gender and race counts and add ``total`` and the residual group ``other_race``.

    A missing Hispanic count is imputed as 1, since it is nearly always a suppressed small group.
    No other count is imputed, and the residual may be negative.
    """
    counts = {
        name: parse_count(name, suppression_marker)
        for name in ("female", "male", "black", "hispanic")
    }
    counts["hispanic"] = coalesce(counts["hispanic"], lit(1))
    return enrollment.withColumns(counts).withColumns(
        {
            "total": expr("female + male"),
            "other_race": expr("female + male - hispanic - black"),
        }
    )


def canonicalize_names(df: DataFrame, rules: SiteRules) -> DataFrame:
    """Add ``edited_name`` and ``canonical_name``, the commonly used form of the official ``school`` name."""
    edited = df.withColumn(
        "edited_name", replace_first(col("school"), rules.school_edits)
    )
    return with_alias(edited, "canonical_name", "edited_name", rules.school_aliases)


def with_canonical_school(df: DataFrame, rules: SiteRules) -> DataFrame:
    """Replace the official ``school`` name with its canonical name."""
    return (
        canonicalize_names(df, rules)
        .withColumn("school", col("canonical_name"))
        .select(*df.columns)
    )


def allocate_strata(counts: DataFrame) -> DataFrame:
    """Split each race count by gender using the school's male share, producing six strata per input row.

    Each count is computed in double precision and rounded up, so their sum may exceed the school's total.
    ``reason`` is null for a valid stratum and otherwise holds the validation error for ``students``.
    """
    race_cols = [col(column).alias(race) for race, column in RACE_COLUMNS.items()]
    reason_sql = "CASE WHEN students IS NULL THEN 'missing_count' WHEN students < 0 THEN 'negative_count' END"
    return (
        counts.withColumn("share", try_divide("male", "total"))
        .unpivot(["school", "share"], race_cols, "race", "n")
        .selectExpr(
            "school", "race", "ceil(n * share) AS Male", "ceil(n - n * share) AS Female"
        )
        .unpivot(["school", "race"], list(GENDERS), "gender", "students")
        .withColumn("reason", expr(reason_sql))
    )


def filter_valid_strata(strata: DataFrame, strict: bool = False) -> DataFrame:
    """Return strata with a valid count. If ``strict``, raise ``StratumError`` on any invalid stratum."""
    if strict and (invalid := strata.filter("reason IS NOT NULL").first()):
        raise StratumError(
            f"{invalid.reason} for {invalid.race} {invalid.gender} students of {invalid.school!r}"
        )
    return strata.filter("students >= 0").drop("reason")


def stratum_sizes(strata: DataFrame) -> DataFrame:
    """Sum students per school, race and gender as ``slots``, dropping empty strata."""
    return (
        strata.groupBy(*STRATUM)
        .agg(F.sum("students").alias("slots"))
        .filter("slots > 0")
    )


def generate_student_slots(sizes: DataFrame) -> DataFrame:
    """Generate one row per student slot. Slots are placeholders for counting and do not identify real students."""
    return expand_range(sizes, expr("1L"), col("slots"), "slot_no").drop("slots")


def count_students_by_district(
    enrollment: DataFrame, suppression_marker: str
) -> DataFrame:
    """Count ``students`` and ``suppressed_cells`` per district and grade, treating missing counts as 0."""
    grade_cols = [
        expr(f"{column} AS `{grade}`") for grade, column in GRADE_COLUMNS.items()
    ]
    return (
        enrollment.unpivot("district", grade_cols, "grade", "cell")
        .groupBy("district", "grade")
        .agg(
            zeroifnull(F.sum(parse_count("cell", suppression_marker))).alias(
                "students"
            ),
            count_if(trim("cell") == suppression_marker).alias("suppressed_cells"),
        )
    )


def count_students_by_grade(
    enrollment: DataFrame, district: str, suppression_marker: str
) -> DataFrame:
    """Return student counts for all thirteen grades of a district, even if it has no enrollment rows."""
    placeholder_df = create_literal_df(
        enrollment.sparkSession, [{"district": district}], "district: string"
    )
    district_df = enrollment.filter(col("district") == district).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return count_students_by_district(district_df, suppression_marker).drop("district")
