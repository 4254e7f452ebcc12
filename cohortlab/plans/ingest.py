"""Jobs that ingest files submitted by schools. ``config`` defines the file layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.operators.incremental import (
    select_newer_roster_entries,
    build_initial_roster,
)
from cohortlab.operators.joins import null_safe_join
from cohortlab.sources.delimited import read_school_lists
from cohortlab.sources.submissions import (
    ENROLLMENT,
    ROSTER,
    SCHOOL_LISTS,
    filter_by_folder,
    read_submissions,
)
from cohortlab.sources.tables import Sources
from cohortlab.sources.workbooks import read_cells, read_enrollment, read_roster
from cohortlab.storage.outputs import OutputStore
from cohortlab.storage.scratch import materialize
from cohortlab.storage.table import KeyedTable


def _load_submitted_files(
    spark: SparkSession, data_dir: str, drop_dir: str | None
) -> DataFrame:
    """Load submitted files from ``drop_dir`` if given, otherwise from the ``source_files`` table."""
    return (
        read_submissions(spark, drop_dir)
        if drop_dir
        else Sources(spark, data_dir)["source_files"]
    )


def _find_unprocessed_paths(
    files: DataFrame, processed_files: KeyedTable, layout: tuple
) -> DataFrame:
    """Return paths whose file is newer than the processed version, or is that version with a changed layout config."""
    versions = files.select(
        "file_path", "received_at", lit(repr(layout)).alias("layout")
    )
    if processed_files.exists:
        processed_versions = processed_files.lookup(versions).toDF(
            "file_path", "known_at", "known_layout"
        )
        skip_condition = (
            "received_at < known_at OR received_at = known_at AND layout = known_layout"
        )
        versions = null_safe_join(
            versions, processed_versions, "left_anti", where=skip_condition
        )
    return materialize(versions)


def school_list_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read school names and types from the delimited school lists, and quarantine unreadable files."""
    valid_rows, rejected = read_school_lists(
        filter_by_folder(
            _load_submitted_files(spark, data_dir, drop_dir), SCHOOL_LISTS
        ),
        config,
    )
    OutputStore(spark, output_dir).quarantine("school_lists").replace(rejected)
    return valid_rows.drop("received_at")


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read all workbooks into one table of cells, and quarantine corrupt workbooks and legacy ``.xls`` files."""
    cells, rejected = read_cells(
        _load_submitted_files(spark, data_dir, drop_dir).filter(
            "file_path LIKE ANY ('%.xlsx', '%.xls')"
        )
    )
    OutputStore(spark, output_dir).quarantine("workbooks").replace(rejected)
    return cells


def enrollment_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load head counts from new enrollment workbooks into a typed table, and quarantine invalid files.

    The latest file for each path determines both the rows and the quarantine entry, regardless of load
    order. Previously processed files are skipped.
    """
    files = filter_by_folder(
        _load_submitted_files(spark, data_dir, drop_dir), ENROLLMENT
    )
    outputs = OutputStore(spark, output_dir)
    processed_files = outputs.keyed_table("intake/enrollment_workbooks", ["file_path"])
    pending_paths = _find_unprocessed_paths(
        files, processed_files, (config.enrollment_sheet, config.enrollment_columns)
    )
    valid_rows, rejected = read_enrollment(
        files.join(pending_paths, "file_path", "left_semi"), config
    )
    outputs.quarantine("enrollment_workbooks", ["file_path"]).revise(
        pending_paths, lambda _: rejected
    )
    table = outputs.keyed_table("submitted_enrollment", ["file_path"]).revise(
        pending_paths, lambda _: valid_rows
    )
    processed_files.revise(pending_paths, lambda _: pending_paths)
    return table.read().drop("received_at")


def roster_workbook_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert roster workbooks into the roster table, replacing all of a patient's rows with their latest entry.

    The table tracks each entry's provenance, so the upsert is idempotent and independent of file order. The
    quarantine table holds the errors from the latest file for each path.
    """
    files = filter_by_folder(_load_submitted_files(spark, data_dir, drop_dir), ROSTER)
    outputs = OutputStore(spark, output_dir)
    entries, rejected = read_roster(files, config)
    processed_files = outputs.keyed_table("intake/roster_workbooks", ["file_path"])
    pending_paths = _find_unprocessed_paths(
        files, processed_files, config.roster_columns
    )
    quarantine = outputs.quarantine("roster_workbooks", ["file_path"])
    quarantine.revise(
        pending_paths, lambda _: rejected.join(pending_paths, "file_path", "left_semi")
    )
    processed_files.revise(pending_paths, lambda _: pending_paths)
    roster = outputs.keyed_table("roster", ["patient_id"])
    if not roster.exists:
        roster.replace(
            build_initial_roster(Sources(spark, data_dir)["roster"], entries)
        )
    roster.upsert(select_newer_roster_entries(entries, roster.lookup(entries)))
    return roster.read().select("patient_id", "school", "student_no", "file_path")
