"""Roster, enrollment and school type tables built from school submissions, keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from cohortlab.config import StudyConfig
from cohortlab.functions.text import any_of
from cohortlab.operators.incremental import LINEAGE_COLUMNS, max_row_by_key
from cohortlab.sources.delimited import read_school_lists
from cohortlab.sources.schemas import COUNT_COLUMNS
from cohortlab.sources.submissions import (
    ENROLLMENT,
    ROSTER,
    SCHOOL_LISTS,
    ParseResult,
    filter_by_folder,
)
from cohortlab.sources.workbooks import read_enrollment, read_roster


def _latest(parsed: ParseResult, keys: Sequence[str]) -> ParseResult:
    """Deduplicate by ``keys``, keeping the entire latest row. Rows with a null in any key column are rejected."""
    df = parsed.rows
    has_null_key = any_of(isnull(key) for key in keys)
    reason = coalesce(*(when(isnull(key), f"no_{key}") for key in keys))
    rejected_df = df.filter(has_null_key).select(
        "file_path", "row_no", reason.alias("reason")
    )
    value_columns = [
        name for name in df.columns if name not in (*keys, *LINEAGE_COLUMNS)
    ]
    latest_df = max_row_by_key(
        df.filter(~has_null_key), keys, [*LINEAGE_COLUMNS, *value_columns]
    )
    return ParseResult(
        latest_df, rejected_df.unionByName(parsed.rejected, allowMissingColumns=True)
    )


def submitted_roster(files: DataFrame, config: StudyConfig) -> ParseResult:
    return _latest(read_roster(filter_by_folder(files, ROSTER), config), ["patient_id"])


def submitted_school_types(files: DataFrame, config: StudyConfig) -> ParseResult:
    return _latest(
        read_school_lists(filter_by_folder(files, SCHOOL_LISTS), config), ["school"]
    )


def submitted_enrollment(files: DataFrame, config: StudyConfig) -> ParseResult:
    """Return the latest enrollment, casting counts to strings as in the published table and marking nulls as suppressed."""
    df, rejected_df = _latest(
        read_enrollment(filter_by_folder(files, ENROLLMENT), config),
        ["district", "school"],
    )
    count_exprs = {
        name: (col(name) if name in df.columns else lit(None)).cast("string")
        for name in COUNT_COLUMNS
    }
    return ParseResult(
        df.withColumns(count_exprs).fillna(
            config.suppression_marker, list(COUNT_COLUMNS)
        ),
        rejected_df,
    )


SUBMITTED_TABLES = {
    "roster": submitted_roster,
    "enrollment": submitted_enrollment,
    "school_types": submitted_school_types,
}
