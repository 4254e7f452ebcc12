"""Incremental refresh of the encounter table when the roster changes."""

from pyspark.sql import DataFrame

from cohortlab.operators.bloom import BloomFilter
from cohortlab.operators.expansion import replicate_rows
from cohortlab.operators.incremental import diff_rows
from cohortlab.operators.joins import broadcast_if_few_rows, null_safe_join
from cohortlab.plans.encounters import LABELLED_COLUMNS
from cohortlab.plans.study import ENCOUNTER_SOURCES, Study
from cohortlab.storage.scratch import materialize, materialize_columns
from cohortlab.storage.table import StoredTable

STATIC_SOURCES = tuple(
    name for name in (*ENCOUNTER_SOURCES, "gazetteer", "boundaries") if name != "roster"
)
CHART_COUNT_COLUMNS = ("demographic_rows", "copies")


def _build_bloom_filter(keys_df: DataFrame, key: str) -> BloomFilter:
    return BloomFilter(keys_df, key, keys_df.count())


def _prefilter_sources(study: Study, bloom_filter: BloomFilter) -> dict[str, DataFrame]:
    """Prefilter patients and demographics with a Bloom filter. Downstream joins remove the false positives."""
    return {
        name: bloom_filter.possible_hits(study.sources[name])
        for name in ("patients", "demographics")
    }


def _select_cohorts(study: Study) -> tuple[DataFrame, DataFrame]:
    """Prune both cohorts to the columns that affect the output. Stays need ``diagnosis`` to identify duplicates."""
    return study.inpatient, study.emergency.drop(
        "discharge_date", "disposition", "diagnosis"
    )


class RosterRefresh:
    """Maintains a stored encounter table whose metadata records the roster version it reflects.

    A new roster and its change set are staged under the next version and only take effect once the encounter
    table commits that version, which makes each refresh atomic.
    """

    def __init__(self, study: Study):
        self._study = study
        study.bind_outputs("roster_refresh", STATIC_SOURCES)
        self.encounters = study.outputs.keyed_table(
            "rostered_encounters", ["encounter_id"]
        )
        if not self.encounters.exists:
            # The initial build and its refresh each read the cohorts twice, so materialize them once for both.
            self._study = study.with_cohorts(
                *map(materialize_columns, _select_cohorts(study))
            )
            initial_df = self._rows(self._study)
            self._numbered("roster", 0).replace(
                study.sources["roster"].select("patient_id", "school")
            )
            self._numbered("changes", 0).replace(
                diff_rows(initial_df.limit(0), initial_df.limit(0))
            )
            self.encounters.replace(initial_df, {"roster": 0})

    @property
    def changes(self) -> DataFrame:
        """The change set from the most recent refresh that changed the roster."""
        return self._numbered("changes", self.encounters.notes["roster"]).read()

    def apply(self, roster: DataFrame) -> None:
        """Rebuild only the encounters of patients whose roster rows changed, including other patients' rows in them."""
        version = self.encounters.notes["roster"]
        new_roster = roster.select("patient_id", "school")
        changed_patients = (
            diff_rows(self._numbered("roster", version).read(), new_roster)
            .select("patient_id")
            .distinct()
        )
        changed_patients = materialize_columns(
            roster.limit(0).unionByName(changed_patients, allowMissingColumns=True)
        )
        if changed_patients.isEmpty():
            return
        affected_ids = self._encounters_of(changed_patients)
        updated_df = self._rows(self._narrowed(roster, affected_ids))
        self._numbered("roster", version + 1).replace(new_roster)
        self._numbered("changes", version + 1).replace(
            diff_rows(self.encounters.lookup(affected_ids), updated_df)
        )
        self.encounters.revise(
            affected_ids, lambda _: updated_df, {"roster": version + 1}
        )

    def _encounters_of(self, patients: DataFrame) -> DataFrame:
        """Return the IDs of the encounters these patients would appear in if they were on the roster."""
        study = self._study
        charts = study.with_sources(
            roster=patients,
            **_prefilter_sources(study, _build_bloom_filter(patients, "patient_id")),
        ).charts
        charts = materialize_columns(
            charts.select("patient_id", "record_no", "birth_date", *CHART_COUNT_COLUMNS)
        )
        chart_filter = _build_bloom_filter(
            charts.selectExpr("stack(2, patient_id, record_no) AS chart_key"),
            "chart_key",
        )
        filtered_study = study.with_cohorts(
            *map(chart_filter.possible_hits, _select_cohorts(study))
        )
        return materialize(
            filtered_study.link(charts).select("encounter_id").distinct()
        )

    def _narrowed(self, roster: DataFrame, affected_ids: DataFrame) -> Study:
        """Return a study with the new roster, limited to the affected encounters and prefiltered to their patients."""
        study = self._study
        encounter_filter = _build_bloom_filter(affected_ids, "encounter_id")
        ids = broadcast_if_few_rows(affected_ids)
        stays, visits = (
            materialize_columns(
                null_safe_join(encounter_filter.possible_hits(cohort), ids, "left_semi")
            )
            for cohort in _select_cohorts(study)
        )
        record_filter = _build_bloom_filter(
            visits.selectExpr("chart_key AS record_no"), "record_no"
        )
        visit_patient_ids = record_filter.possible_hits(
            study.sources["patients"]
        ).select("patient_id")
        patient_filter = _build_bloom_filter(
            materialize_columns(
                visit_patient_ids.union(stays.select("chart_key")).distinct()
            ),
            "patient_id",
        )
        return study.with_cohorts(
            stays,
            visits,
            roster=patient_filter.possible_hits(roster),
            **_prefilter_sources(study, patient_filter),
        )

    def _numbered(self, name: str, version: int) -> StoredTable:
        return self._study.outputs.table(f"roster_refresh/{name}-{version}")

    @staticmethod
    def _rows(study: Study) -> DataFrame:
        return replicate_rows(
            materialize_columns(
                study.labelled_encounters.select(*LABELLED_COLUMNS, "copies")
            )
        )
