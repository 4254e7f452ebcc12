"""The grade report, updated incrementally with each micro-batch.

A late-arriving stay retracts its visit's contribution, which a streaming aggregation can't do. Instead, the merged
encounters are stored in a table, and each micro-batch's delta to that table is applied to the report.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlab.operators.encounters import union_cohorts
from cohortlab.operators.grade_rates import (
    aggregate_patient_deltas,
    update_rates_by_grade,
    with_grades,
)
from cohortlab.operators.incremental import remerge_encounters
from cohortlab.plans.study import Study
from cohortlab.storage.scratch import materialize

CHART_COLUMNS = (
    "patient_id",
    "record_no",
    "birth_date",
    "ethnicity",
    "race",
    "school",
    "demographic_rows",
    "copies",
)


class LiveGradeReport:
    """Maintains the report, row counts per patient and grade, and encounters. Each table records its last batch ID.

    The tables commit in that order, since each update depends on the previous state of the tables after it.
    """

    def __init__(self, study: Study):
        self.study = study
        self.report = study.outputs.table("live_grade_rates")
        self._patients = study.outputs.keyed_table(
            "live_patients", ["patient_id", "grade"]
        )
        self._encounters = study.outputs.keyed_table(
            "live_encounters", ["encounter_id"]
        )
        self._charts = materialize(study.charts.select(*CHART_COLUMNS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Idempotently apply a micro-batch of rows from both cohorts, skipping it if already committed."""
        if batch_id <= self._encounters.notes.get("batch", -1):
            return
        hot_keys = self.study.hot_keys
        incoming = materialize(
            union_cohorts(
                batch.filter("admission = 1"), batch.filter("admission = 0"), hot_keys
            )
        )

        def merge_batch(stored: DataFrame | None) -> DataFrame:
            stored = stored and materialize(stored)
            merged = materialize(
                remerge_encounters(incoming, self._charts, stored, hot_keys)
            )
            if batch_id > self._patients.notes.get("batch", -1):
                retractions = (stored or merged.limit(0)).withColumn(
                    "copies", -col("copies")
                )
                self._count(merged.unionByName(retractions), batch_id)
            return merged

        self._encounters.revise(incoming, merge_batch, {"batch": batch_id})

    def _count(self, changelog: DataFrame, batch_id: int) -> None:
        deltas = materialize(
            aggregate_patient_deltas(
                with_grades(changelog, self.study.config.school_years)
            )
        )
        old_counts = self._patients.lookup(deltas) or deltas.limit(0).selectExpr(
            "patient_id", "grade", "0L AS counted"
        )
        deltas = deltas.join(
            old_counts.withColumnRenamed("counted", "before"),
            ["patient_id", "grade"],
            "left",
        )
        deltas = materialize(deltas.fillna({"before": 0}))
        if batch_id > self.report.notes.get("batch", -1):
            report = (
                self.report.read()
                if self.report.exists
                else self.study.grade_denominators
            )
            self.report.replace(
                update_rates_by_grade(report, deltas), {"batch": batch_id}
            )
        new_counts = deltas.selectExpr(
            "patient_id", "grade", "before + encounters AS counted"
        )
        self._patients.revise(deltas, lambda _: new_counts, {"batch": batch_id})
