"""End-to-end study pipeline with resumable stages."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.operators.areas import join_area_labels
from cohortlab.operators.enrollment import generate_student_slots
from cohortlab.operators.expansion import replicate_rows
from cohortlab.operators.grade_rates import sort_by_grade, rates_by_grade, with_grades
from cohortlab.operators.seating import (
    Seating,
    min_person_row_count,
    build_person_level_rows,
)
from cohortlab.operators.stratum_rates import rates_by_stratum
from cohortlab.plans.encounters import LABELLED_COLUMNS
from cohortlab.plans.study import ENCOUNTER_SOURCES, Study
from cohortlab.sources.submissions import read_submissions
from cohortlab.sources.submitted_tables import SUBMITTED_TABLES
from cohortlab.sources.tables import fingerprint, list_files
from cohortlab.storage.table import StoredTable

SOURCES = (*ENCOUNTER_SOURCES, "enrollment", "school_types", "gazetteer", "boundaries")
OUTPUTS = (
    "student_slots",
    "address_neighborhoods",
    "hospital_encounters",
    "person_level_export",
    "grade_rate_report",
    "stratum_rate_report",
)
CSV_OUTPUTS = ("person_level_export", "grade_rate_report")


class StudyRun:
    """A single pipeline run. Downstream outputs are built from the persisted upstream outputs.

    Each output is committed with metadata holding the input fingerprint and the parameters. It is
    considered up to date only while that metadata matches the current run.
    """

    def __init__(self, study: Study, input_files: DataFrame | None = None):
        if input_files is None:
            study.sources.check(SOURCES)
            input_files = study.sources.files(SOURCES)
        self.study = study
        self._stamp = {
            "inputs": fingerprint(input_files),
            "parameters": study.config.to_json(),
        }

    @classmethod
    def from_submissions(cls, study: Study, drop_dir: str | None = None) -> "StudyRun":
        """Create a run that ingests the roster, enrollment and school types from submitted files.

        The ingested tables are committed with the same metadata as the run's outputs.
        """
        source_names = [name for name in SOURCES if name not in SUBMITTED_TABLES] + (
            [] if drop_dir else ["source_files"]
        )
        study.sources.check(source_names)
        input_files = study.sources.files(source_names)
        if drop_dir:
            input_files = input_files.union(
                list_files(study.spark, drop_dir, "source_files")
            )
            study.sources["source_files"] = read_submissions(study.spark, drop_dir)
        run = cls(study, input_files)
        for name, parse in SUBMITTED_TABLES.items():
            table = study.outputs.table(f"submitted/{name}")
            if table.notes != run._stamp:
                valid_rows, rejected = parse(
                    study.sources["source_files"], study.config
                )
                study.outputs.quarantine(f"submitted_{name}").replace(rejected)
                table.replace(valid_rows, run._stamp)
            study.sources[name] = table.read()
        return run

    def output(self, name: str) -> StoredTable:
        return (
            self.study.outputs.csv(name)
            if name in CSV_OUTPUTS
            else self.study.outputs.table(name)
        )

    def build(self, through: str = OUTPUTS[-1]) -> list[str]:
        """Write missing or stale outputs up to and including ``through``, and return their names."""
        built_outputs = []
        for name in OUTPUTS[: OUTPUTS.index(through) + 1]:
            if self.output(name).notes != self._stamp:
                size_hint = (
                    {"least_rows": min_person_row_count(self._strata)}
                    if name == "person_level_export"
                    else {}
                )
                self.output(name).replace(self._rows(name), self._stamp, **size_hint)
                built_outputs.append(name)
        return built_outputs

    def summary(self) -> DataFrame:
        """Return each output's row count and, if it has a ``patient_id`` column, its distinct patient count."""
        summary = None
        for name in OUTPUTS:
            df = self.output(name).read()
            patient_count_expr = (
                "count(DISTINCT patient_id)"
                if "patient_id" in df.columns
                else "bigint(NULL)"
            )
            counts = df.selectExpr(
                f"'{name}' AS output_name",
                "count(*) AS row_count",
                f"{patient_count_expr} AS patients",
            )
            summary = counts if summary is None else summary.union(counts)
        return summary

    @cached_property
    def _counted_encounters(self) -> DataFrame:
        """Labelled encounters with ``copies`` and ``label_no``, persisted so the cohorts are merged only once."""
        study = self.study
        table = self.study.outputs.table("counted_encounters")
        if table.notes != self._stamp:
            labels = self.output("address_neighborhoods").read()
            charts = join_area_labels(
                study.cohort_charts, labels, study.hot_streets["street"]
            )
            table.replace(
                study.merge(charts).select(*LABELLED_COLUMNS, "label_no", "copies"),
                self._stamp,
            )
        return table.read()

    @cached_property
    def _seating(self) -> Seating:
        encounters = (
            self.output("hospital_encounters").read().withColumn("copies", lit(1))
        )
        return Seating(encounters, self.study.stratum_sizes).materialized()

    @cached_property
    def _strata(self) -> DataFrame:
        return self.study.reported_strata(self._seating)

    def _rows(self, name: str) -> DataFrame:
        """Build an output's DataFrame. Side outputs are written first, so they exist once the output is committed."""
        study = self.study
        match name:
            case "student_slots":
                study.quarantine_strata()
                return generate_student_slots(study.stratum_sizes)
            case "address_neighborhoods":
                study.quarantine_boundaries()
                return study.labels_of(study.homes_of(study.cohort_charts))
            case "hospital_encounters":
                return replicate_rows(self._counted_encounters).select(
                    *LABELLED_COLUMNS
                )
            case "person_level_export":
                study.outputs.table("unseated_patients").replace(self._seating.unseated)
                return replicate_rows(
                    build_person_level_rows(self._seating.encounters, self._strata)
                )
            case "grade_rate_report":
                graded_encounters = with_grades(
                    self._counted_encounters.filter("label_no = 1"),
                    study.config.school_years,
                )
                return sort_by_grade(
                    rates_by_grade(graded_encounters, study.grade_denominators)
                )
            case "stratum_rate_report":
                return rates_by_stratum(self._seating.encounters, self._strata)
        raise ValueError(f"unknown output {name!r}")


def district_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full study, skipping up-to-date outputs, and return summary counts for each output.

    The tables and the reports are built by separate ``StudyRun`` instances that share only the output
    directory, so every run uses the same code path as a restart.
    """
    table_run = StudyRun(Study(spark, data_dir, config, output_dir))
    table_run.build(through="hospital_encounters")
    report_run = StudyRun(Study(spark, data_dir, config, table_run.study.outputs.path))
    report_run.build()
    return report_run.summary()


def submitted_files_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full study on the submitted roster, enrollment and school types, and return both rate reports.

    The latest submitted row per patient or school is used; invalid files and rows are quarantined. As in
    ``district_study_run``, existing outputs are reused until a file, source or parameter changes.
    """
    run = StudyRun.from_submissions(
        Study(spark, data_dir, config, output_dir), drop_dir
    )
    run.build()
    grade_report, stratum_report = (
        run.output(f"{name}_rate_report").read().withColumn("report", lit(name))
        for name in ("grade", "stratum")
    )
    count_cols = ("students", "patients", "admissions", "ed", "encounters")
    return grade_report.unionByName(stratum_report, allowMissingColumns=True).select(
        "report",
        "grade",
        "school",
        "race",
        "gender",
        *count_cols,
        "patient_rate",
        "admission_rate",
        "encounter_rate",
    )
