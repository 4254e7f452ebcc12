"""Read Excel workbooks as DataFrames. Tasks parse one file at a time; Spark selects and casts the columns."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlab.config import StudyConfig
from cohortlab.functions.counts import parse_count
from cohortlab.operators.joins import null_safe_join
from cohortlab.sources import xlsx
from cohortlab.sources.schemas import GRADE_COLUMNS
from cohortlab.sources.submissions import ParseResult, repartition_files
from cohortlab.sources.xlsx import UnreadableWorkbookError, read_sheets
from cohortlab.storage.scratch import materialize

ROWS_PER_BATCH = 5_000
SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "received_at": pa.timestamp("us"),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.map_(pa.int32(), pa.string()),
        "reason": pa.string(),
    }
)

# In an enrollment workbook, these columns follow the grade columns in no fixed order.
HEADER_COUNT_COLUMNS = ("female", "male", "black", "hispanic")

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_workbook_rows(
    path: str, content: bytes, sheet: str | int | None
) -> list[dict]:
    if not path.endswith(".xlsx"):
        return [{"reason": "legacy_xls" if path.endswith(".xls") else "not_a_workbook"}]
    try:
        sheets = read_sheets(content)
    except UnreadableWorkbookError as error:
        return [{"reason": str(error)}]
    selected = [
        (number, name, rows)
        for number, (name, rows) in enumerate(sheets, 1)
        if sheet in (None, number, name)
    ]
    if not selected:
        return [{"reason": "sheet_missing"}]
    return [
        {"sheet_no": number, "sheet_name": name, "row_no": row_no, "cells": cells}
        for number, name, rows in selected
        for row_no, cells in rows
    ]


def read_sheet_rows(files: DataFrame, sheet: str | int | None = None) -> ParseResult:
    """Read non-blank rows from all sheets, or one by name or position, with ``cells`` keyed by column number."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for path, received_at, content in zip(*batch.columns):
                metadata = {"file_path": path.as_py(), "received_at": received_at.value}
                buffer += (
                    metadata | row
                    for row in _parse_workbook_rows(
                        metadata["file_path"], content.as_py(), sheet
                    )
                )
                if len(buffer) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, SHEET_ROW_SCHEMA)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, SHEET_ROW_SCHEMA)

    contents = repartition_files(files.select("file_path", "received_at", "file_bytes"))
    parsed = materialize(
        contents.mapInArrow(
            parse_batches,
            from_arrow_schema(SHEET_ROW_SCHEMA, prefer_timestamp_ntz=True),
        )
    )
    return ParseResult(
        rows=parsed.where("reason IS NULL").drop("reason"),
        rejected=parsed.where("reason IS NOT NULL").select("file_path", "reason"),
    )


def read_cells(files: DataFrame) -> ParseResult:
    """Read every sheet into one row per non-blank cell."""
    rows, rejected = read_sheet_rows(files)
    cells = rows.selectExpr(
        "file_path",
        "sheet_no",
        "sheet_name",
        "row_no",
        "explode(cells) AS (column_no, cell_text)",
    )
    return ParseResult(cells, rejected)


def _header_position_expr(header: str, search_start: int) -> str:
    return f"array_min(map_keys(map_filter(cells, (at, text) -> at >= {search_start} AND text = '{header}')))"


def read_enrollment(files: DataFrame, config: StudyConfig) -> ParseResult:
    """Parse enrollment counts, locating names and grades by position and other counts by leftmost matching header."""
    rows, rejected = read_sheet_rows(files, config.enrollment_sheet)
    district_pos, school_pos, first_grade_pos = config.enrollment_columns
    search_start = first_grade_pos + len(GRADE_COLUMNS)
    header_positions = rows.where("row_no = 1").selectExpr(
        "file_path",
        *(
            f"{_header_position_expr(name, search_start)} AS {name}_at"
            for name in HEADER_COUNT_COLUMNS
        ),
    )
    positions = {
        name: pos for pos, name in enumerate(GRADE_COLUMNS.values(), first_grade_pos)
    }
    positions |= {name: f"{name}_at" for name in HEADER_COUNT_COLUMNS}
    enrollment = null_safe_join(
        rows.where("row_no > 1"), header_positions, "left"
    ).select(
        "file_path",
        "received_at",
        "row_no",
        expr(f"cells[{district_pos:d}] AS district"),
        expr(f"cells[{school_pos:d}] AS school"),
        *(
            parse_count(expr(f"cells[{pos}]")).alias(name)
            for name, pos in positions.items()
        ),
    )
    return ParseResult(enrollment, rejected)


def read_roster(files: DataFrame, config: StudyConfig) -> ParseResult:
    """Read the roster on each workbook's first sheet. Rows without a patient ID are rejected with their ``row_no``."""
    rows, rejected = read_sheet_rows(files, sheet=1)
    columns = zip(
        ("patient_id", "school", "student_no"), config.roster_columns, strict=True
    )
    entries = rows.where("row_no > 1").selectExpr(
        *(f"cells[{pos:d}] AS {name}" for name, pos in columns),
        "received_at",
        "file_path",
        "row_no",
    )
    missing_id = entries.where("patient_id IS NULL").selectExpr(
        "file_path", "row_no", "'no_patient_id' AS reason"
    )
    return ParseResult(
        entries.where("patient_id IS NOT NULL"),
        missing_id.unionByName(rejected, allowMissingColumns=True),
    )
