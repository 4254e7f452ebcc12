"""Parsing of delimited text files with quoted fields, executed in the JVM.

Spark's CSV source can't number a file's records, quarantine a malformed file or parse files stored in a table.
Here each file is a single column value that is split into records and fields with regular expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from cohortlab.config import StudyConfig
from cohortlab.functions.text import literal_pattern
from cohortlab.sources.submissions import ParseResult, repartition_files

NULL_VALUES = ("", "NA")
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


class _DelimiterPatterns:
    """Regex patterns for a given separator. They never backtrack, so matching takes linear time."""

    def __init__(self, separator: str):
        if len(separator) != 1 or separator in '"\r\n':
            raise ValueError(
                "the separator must be one character, and neither a quote nor a line break"
            )
        self.separator = literal_pattern(separator)
        self.field = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^{self.separator}\r\n]++|\r(?!\n))*+'
        self.record = rf"({self.field}(?:{self.separator}{self.field})*+)(?:\r?\n|\z)"

    def is_complete(self, text: Column) -> Column:
        return text.rlike(rf"\A(?:(?!\z){self.record})*+\z")

    def records(self, text: Column) -> Column:
        return array_remove(regexp_extract_all(text, lit(rf"\G{self.record}"), 1), "")

    def value(self, record: Column, position: int) -> Column:
        field = regexp_extract(
            record,
            rf"\A(?:{self.field}{self.separator}){{{position - 1}}}({self.field})",
            1,
        )
        quoted, unquoted = (
            regexp_extract(
                field, rf'(?s)\A(?:"({QUOTED_CONTENT_PATTERN})")?(.*)', group
            )
            for group in (1, 2)
        )
        return trim(concat(replace(quoted, lit('""'), lit('"')), unquoted))


def read_delimited(
    files: DataFrame,
    columns: Mapping[str, int],
    separator: str = "\t",
    skip_rows: int = 1,
) -> ParseResult:
    """Parse UTF-8 files into rows with file lineage, ``row_no`` and ``columns``, skipping ``skip_rows`` records per file.

    ``columns`` maps output column names to 1-based field positions. Values are trimmed; missing, empty
    and ``NA`` fields become null. Empty lines are ignored. Each file is accepted or rejected in full.
    """
    patterns = _DelimiterPatterns(separator)
    text = regexp_replace(expr("string(file_bytes)"), r"\A\x{FEFF}", "")
    reason = (
        when(expr("length(file_bytes) = 0"), "empty_file")
        .when(expr("NOT is_valid_utf8(string(file_bytes))"), "not_utf8")
        .when(~patterns.is_complete(text), "ends_inside_quotes")
    )
    records = when(reason.isNull(), patterns.records(text))
    parsed_df = (
        repartition_files(files)
        .select(
            "file_path", "received_at", posexplode(records).alias("position", "record")
        )
        .filter(col("position") >= skip_rows)
        .select(
            "file_path",
            "received_at",
            (col("position") + (1 - skip_rows)).alias("row_no"),
            *(
                patterns.value(col("record"), position).alias(name)
                for name, position in columns.items()
            ),
        )
    )
    return ParseResult(
        rows=parsed_df.replace(list(NULL_VALUES), None, list(columns)),
        rejected=files.select("file_path", reason.alias("reason")).filter(
            "reason IS NOT NULL"
        ),
    )


def read_school_lists(files: DataFrame, config: StudyConfig) -> ParseResult:
    columns = dict(
        zip(("school", "school_type"), config.school_list_columns, strict=True)
    )
    return read_delimited(files, columns, config.school_list_separator)
