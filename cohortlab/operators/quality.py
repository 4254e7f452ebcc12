"""Data quality checks for the source tables and for study steps that drop or duplicate rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    posexplode,
    trim,
    when,
)

from cohortlab.config import StudyConfig
from cohortlab.functions.counts import parse_count
from cohortlab.functions.literals import create_literal_df
from cohortlab.operators.cohorts import (
    has_study_code,
    in_study_period,
    in_study_unit,
    build_visit_filters,
)
from cohortlab.operators.enrollment import clean_counts
from cohortlab.operators.expansion import count_copies
from cohortlab.operators.skew import with_group_totals
from cohortlab.sources.rules import Period
from cohortlab.sources.schemas import COUNT_COLUMNS


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column in one scan: null, blank, padded and distinct counts, and the most frequent value.

    Values from all tables are counted in a single shuffle, keyed by column number, and are never sorted.
    """
    string_columns = [
        (name, column)
        for name, table in tables.items()
        for column, dtype in table.dtypes
        if dtype == "string"
    ]
    column_lookup = create_literal_df(
        next(iter(tables.values())).sparkSession,
        [
            {"column_no": index, "table_name": name, "column_name": column}
            for index, (name, column) in enumerate(string_columns)
        ],
        "column_no: int, table_name: string, column_name: string",
    )

    def unpivot_strings(name: str, table: DataFrame) -> DataFrame:
        indexed_columns = [
            col(column).alias(str(index))
            for index, (table_name, column) in enumerate(string_columns)
            if table_name == name
        ]
        return table.unpivot([], indexed_columns, "column_no", "value").selectExpr(
            "int(column_no)", "value", "1"
        )

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    metrics = {
        "row_count": "sum(n)",
        "null_rows": build_count_sql("value IS NULL"),
        "blank_rows": build_count_sql("trim(value) = ''"),
        "padded_rows": build_count_sql("trim(value) NOT IN ('', value)"),
        "distinct_values": "count(value)",
        "distinct_with_null": "count_if(n > 0)",
    }
    # Zero-weight placeholder rows keep the columns of empty tables in the output.
    placeholders = column_lookup.selectExpr(
        "column_no", "string(NULL) AS value", "0 AS weight"
    )
    unpivoted = reduce(
        DataFrame.union, starmap(unpivot_strings, tables.items()), placeholders
    )
    value_counts = unpivoted.groupBy("column_no", "value").agg(
        F.sum("weight").alias("n")
    )
    totals = value_counts.groupBy("column_no").agg(
        *(expr(sql).alias(name) for name, sql in metrics.items())
    )
    # A grouped min over strings would make Spark sort all values; a global aggregate streams through them.
    top_value_sql = "min(struct(-n AS rank, value)) FILTER (WHERE column_no = {} AND value IS NOT NULL)"
    top_values = value_counts.agg(
        array(
            *(expr(top_value_sql.format(index)) for index in range(len(string_columns)))
        ).alias("tops")
    )
    top_values = top_values.selectExpr("posexplode(tops) AS (column_no, top)")
    # An inner join would push a filter down into the scan for totals, so top_values could no longer reuse its shuffle.
    profile = totals.join(column_lookup, "column_no", "left").join(
        top_values, "column_no", "left"
    )
    return profile.selectExpr(
        "table_name",
        "column_name",
        *metrics,
        "top.value AS top_value",
        "zeroifnull(-top.rank) AS top_rows",
    )


def validate_enrollment(enrollment: DataFrame, marker: str) -> DataFrame:
    """Count the enrollment rows that fail each check, returning one row per district, school and problem."""
    has_unparseable_count = exists(
        array(*COUNT_COLUMNS),
        lambda cell: ~trim(cell).isin("", marker) & parse_count(cell).isNull(),
    )
    checks = {
        "no_name": "count_if(district IS NULL OR school IS NULL)",
        "no_total": "count_if(total IS NULL OR total = 0)",
        "no_black": "count_if(black IS NULL)",
        "negative_other": "count_if(other_race < 0)",
        "unreadable_cell": "count_if(unreadable)",
        "listed_twice": "if(count(*) > 1, count(*), 0)",
    }
    return (
        clean_counts(enrollment.withColumn("unreadable", has_unparseable_count), marker)
        .groupBy("district", "school")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in checks.items()))
        .unpivot(["district", "school"], list(checks), "problem", "row_count")
        .filter("row_count > 0")
    )


def build_exclusion_funnel(
    visits: DataFrame,
    patients: DataFrame,
    demographics: DataFrame,
    roster: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Count the input, dropped and output visit rows at each step of the emergency cohort."""
    filters = build_visit_filters(config)
    steps = [*filters, "patient", "demographics", "roster"]
    failure_indexes = (
        when(~predicate.eqNullSafe(True), index)
        for index, predicate in enumerate(filters.values())
    )
    # Pre-aggregate so that even a hot record number joins as one row, and rows that failed a filter have no join key.
    screened = count_copies(
        visits.withColumn(
            "tests_passed", coalesce(*failure_indexes, lit(len(filters)))
        ).selectExpr(
            "tests_passed",
            f"if(tests_passed = {len(filters)}, record_no, NULL) AS record_no",
        )
    )
    record_links = (
        patients.join(
            demographics.selectExpr("patient_id", "true AS described").distinct(),
            "patient_id",
            "left",
        )
        .join(
            roster.selectExpr("patient_id", "true AS rostered").distinct(),
            "patient_id",
            "left",
        )
        .groupBy("record_no")
        .agg(
            expr(
                "max(CASE WHEN described AND rostered THEN 3 WHEN described THEN 2 ELSE 1 END) AS links_passed"
            )
        )
    )
    step_counts_sql = ", ".join(
        f"coalesce(sum(copies) FILTER (WHERE passed >= {index}), 0)"
        for index in range(len(steps) + 1)
    )
    return (
        screened.join(record_links, "record_no", "left")
        .withColumn("passed", expr("tests_passed + coalesce(links_passed, 0)"))
        .selectExpr(f"array({step_counts_sql}) AS survivors")
        .select("survivors", posexplode(lit(steps)).alias("done", "step_name"))
        .selectExpr(
            "done + 1 AS step_no",
            "step_name",
            "survivors[done] AS rows_in",
            "survivors[done] - survivors[done + 1] AS rows_dropped",
            "survivors[done + 1] AS rows_out",
        )
    )


def count_inclusions_by_unit(
    stays: DataFrame, config: StudyConfig, unit_rules: Sequence[tuple[str, Period]]
) -> DataFrame:
    """Count each unit's stays included by code, by unit rule, by both or by neither; units with rules always appear."""
    inclusion_flags = stays.filter(in_study_period("admitted_at", config)).select(
        "unit",
        has_study_code("code", config).eqNullSafe(True).alias("by_code"),
        in_study_unit(unit_rules).eqNullSafe(True).alias("by_unit"),
    )
    rule_rows = [{"unit": unit, "is_rule": True} for unit, _ in unit_rules]
    units_with_rules = create_literal_df(
        stays.sparkSession, rule_rows, "unit: string, is_rule: boolean"
    )
    return (
        inclusion_flags.unionByName(units_with_rules, allowMissingColumns=True)
        .groupBy("unit")
        .agg(
            expr("count(is_rule) > 0 AS has_rule"),
            expr("count_if(by_code AND NOT by_unit) AS code_only"),
            expr("count_if(by_unit AND NOT by_code) AS unit_only"),
            expr("count_if(by_code AND by_unit) AS code_and_unit"),
            expr("count_if(NOT by_code AND NOT by_unit) AS neither"),
        )
    )


def find_unmatched_keys(
    checks: Mapping[str, tuple[DataFrame, DataFrame, str]],
) -> DataFrame:
    """Return the foreign keys missing from the target for each named ``(source table, target table, column)`` check."""

    def find_unmatched(
        name: str, source: DataFrame, target: DataFrame, column: str
    ) -> DataFrame:
        missing = count_copies(source.select(column)).join(
            target.select(column).distinct(), column, "left_anti"
        )
        return missing.select(lit(name), column, "copies").toDF(
            "check_name", "key_value", "row_count"
        )

    return reduce(
        DataFrame.union,
        (find_unmatched(name, *check) for name, check in checks.items()),
    )


def reconcile_school_names(
    enrollment: DataFrame, roster: DataFrame, school_types: DataFrame
) -> DataFrame:
    """Return every school name with its count in each of the three sources and the first check it fails."""
    status_sql = """CASE WHEN enrollment_rows = 0 THEN 'not_enrolled'
                     WHEN type_rows = 0 THEN 'no_type'
                     WHEN enrollment_rows > 1 OR type_rows > 1 THEN 'listed_twice'
                     WHEN roster_patients = 0 THEN 'no_patients'
                     ELSE 'ok' END"""
    return (
        enrollment.selectExpr("school", "true AS enrolled")
        .unionByName(
            school_types.selectExpr("school", "true AS typed"), allowMissingColumns=True
        )
        .unionByName(roster.select("school", "patient_id"), allowMissingColumns=True)
        .filter("school IS NOT NULL")
        .groupBy("school")
        .agg(
            expr("count(enrolled) AS enrollment_rows"),
            expr("count(typed) AS type_rows"),
            expr("count(DISTINCT patient_id) AS roster_patients"),
        )
        .withColumn("status", expr(status_sql))
    )


def find_duplicate_encounters(
    encounters: DataFrame, row_columns: Sequence[str], hot_ids: Sequence[int] = ()
) -> DataFrame:
    """Find encounters that have multiple rows after exploding ``labels``, with distinct counts showing what varies.

    ``row_columns`` are the columns that define a distinct row before labels are attached.
    """
    row_count_agg = {"labelled_rows": expr("sum(copies * size(labels))")}
    distinct_count_columns = {
        "distinct_rows": ", ".join(row_columns),
        "patients": "patient_id",
        "schools": "school",
        "races": "race",
        "neighborhoods": "neighborhood",
    }
    # Most encounters have one row, so filter before the costly distinct counts. A struct makes null count as a value.
    return (
        with_group_totals(encounters, "encounter_id", row_count_agg, hot_ids)
        .filter("labelled_rows > 1")
        .selectExpr("*", "posexplode_outer(labels) AS (label_no, neighborhood)")
        .groupBy("encounter_id", "labelled_rows")
        .agg(
            expr("sum(copies) FILTER (WHERE label_no = 0) AS merged_rows"),
            *(
                expr(f"count(DISTINCT struct({columns})) AS {name}")
                for name, columns in distinct_count_columns.items()
            ),
        )
    )


def find_overused_record_numbers(visits: DataFrame, monthly_limit: int) -> DataFrame:
    """Find record numbers with at least ``monthly_limit`` emergency encounters in any one calendar month."""
    return (
        visits.dropna(subset=["record_no", "arrived_at"])
        .groupBy("record_no", "encounter_id")
        .agg(expr("trunc(min(date(arrived_at)), 'month') AS month"))
        .groupBy("record_no", "month")
        .agg(count("*").alias("n"))
        .groupBy("record_no")
        .agg(
            expr("sum(n) AS encounters"),
            expr("min_by(month, struct(-n, month)) AS peak_month"),
            expr("max(n) AS peak_encounters"),
        )
        .filter(col("peak_encounters") >= monthly_limit)
    )


def count_charts_per_record(
    records: DataFrame, patients: DataFrame, roster: DataFrame
) -> DataFrame:
    """Add the number of ``charts`` with each ``record_no``, and how many of them are on the roster."""
    chart_counts = (
        patients.join(
            roster.selectExpr("patient_id", "true AS rostered").distinct(),
            "patient_id",
            "left",
        )
        .groupBy("record_no")
        .agg(expr("count(*) AS charts"), expr("count(rostered) AS rostered_charts"))
    )
    return records.join(chart_counts, "record_no", "left").fillna(0)
