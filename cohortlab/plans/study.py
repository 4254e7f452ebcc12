"""The study's shared intermediate tables, built lazily from the sources."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlab.concurrency import synchronized_cached_property, run_concurrently
from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.operators import (
    addresses,
    areas,
    boundaries,
    cohorts,
    encounters,
    enrollment,
    seating,
)
from cohortlab.operators.addresses import ADDRESS, RAW_ADDRESS
from cohortlab.operators.encounters import HotKeys
from cohortlab.operators.enrollment import STRATUM
from cohortlab.operators.grade_rates import with_grades
from cohortlab.operators.skew import hot_values
from cohortlab.operators.spatial_join import ShapeIndex
from cohortlab.operators.stratum_rates import rates_by_stratum
from cohortlab.sources.rules import SiteRules
from cohortlab.sources.tables import Sources, fingerprint
from cohortlab.storage.outputs import OutputStore
from cohortlab.storage.scratch import materialize, materialize_columns

CHART_SOURCES = ("patients", "demographics", "roster", "site_rules")
ENCOUNTER_SOURCES = ("visits", "stays", "categories", *CHART_SOURCES)


class Study:
    """The tables for one input directory and configuration. Encounter tables store row multiplicity in ``copies``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: StudyConfig = DEFAULTS,
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.config = config
        self.sources = Sources(spark, data_dir)
        self._output_dir = output_dir

    @synchronized_cached_property
    def outputs(self) -> OutputStore:
        return OutputStore(self.spark, self._output_dir)

    @synchronized_cached_property
    def rules(self) -> SiteRules:
        return SiteRules.from_table(self.sources["site_rules"])

    def with_sources(self, **overrides: DataFrame) -> "Study":
        """Return a copy of this study with the given source tables overridden."""
        study = Study(self.spark, self.sources.data_dir, self.config, self._output_dir)
        study.sources = self.sources.replacing(overrides)
        return study

    def with_cohorts(
        self, inpatient: DataFrame, emergency: DataFrame, **overrides: DataFrame
    ) -> "Study":
        """Return a copy limited to the given cohort rows, optionally overriding patients, demographics or roster.

        The rules, hot keys and area index are valid for any subset of a study, so they are computed once and reused.
        """
        study = self.with_sources(**overrides)
        study.inpatient, study.emergency, study.rules = inpatient, emergency, self.rules
        study.hot_keys, study.hot_streets, study.area_index = run_concurrently(
            self.spark,
            lambda: self.hot_keys,
            lambda: self.hot_streets,
            lambda: self.area_index,
        )
        return study

    def bind_outputs(self, job: str, lookups: Sequence[str] = ()) -> None:
        """Bind a job's incremental state to this configuration and to the file fingerprint of the ``lookups`` tables."""
        lookup_fingerprint = (
            fingerprint(self.sources.files(lookups)) if lookups else None
        )
        self.outputs.bind(
            job,
            {**json.loads(self.config.to_json()), "lookup tables": lookup_fingerprint},
        )

    # Encounters

    @synchronized_cached_property
    def _hospital(self) -> Sources:
        self.sources.check(ENCOUNTER_SOURCES)
        return self.sources

    @synchronized_cached_property
    def hot_keys(self) -> HotKeys:
        return HotKeys.find(self._hospital["stays"], self._hospital["visits"])

    @synchronized_cached_property
    def inpatient(self) -> DataFrame:
        return cohorts.select_inpatient_encounters(
            self._hospital["stays"], self.config, self.rules.units
        )

    @synchronized_cached_property
    def emergency(self) -> DataFrame:
        return cohorts.select_emergency_encounters(
            self._hospital["visits"], self.config
        )

    @synchronized_cached_property
    def charts(self) -> DataFrame:
        """Rostered patients with their demographics, address and school."""
        charts = encounters.build_patient_charts(
            self._hospital["patients"], self._hospital["demographics"]
        )
        return encounters.join_roster(charts, self._hospital["roster"])

    @synchronized_cached_property
    def _charts_in_cohorts(self) -> DataFrame:
        charts = self.charts.drop("street_2")
        return encounters.filter_to_cohorts(
            charts, self._hospital["patients"], self.inpatient, self.emergency
        )

    @synchronized_cached_property
    def cohort_charts(self) -> DataFrame:
        """Charts with an encounter, materialized once. The rest don't need geocoding or shuffling for the cohort join."""
        return materialize_columns(self._charts_in_cohorts)

    @synchronized_cached_property
    def _both_cohorts(self) -> DataFrame:
        return encounters.union_cohorts(self.inpatient, self.emergency, self.hot_keys)

    def link(self, charts: DataFrame) -> DataFrame:
        """Join the inpatient and emergency cohorts to ``charts``."""
        return encounters.join_charts(self._both_cohorts, charts, self.hot_keys)

    def merge(self, charts: DataFrame) -> DataFrame:
        """Return the merged encounters, enriched with their category and the columns of ``charts``.

        To add a patient attribute to the encounters, add it to the charts first. This avoids another
        shuffle of the encounters.
        """
        if self.hot_keys.encounter_id:
            # Hot encounter keys are handled in separate plan branches, each of which would recompute the charts.
            charts = materialize(charts)
        merged = encounters.merge_cohorts(
            self.link(encounters.recode_race(charts)), self.hot_keys
        )
        return encounters.join_categories(merged, self._hospital["categories"])

    @synchronized_cached_property
    def encounters(self) -> DataFrame:
        return self.merge(self.charts)

    @synchronized_cached_property
    def graded_encounters(self) -> DataFrame:
        return with_grades(self.encounters, self.config.school_years)

    @synchronized_cached_property
    def labelled_encounters(self) -> DataFrame:
        """The merged encounters, repeated for each ``neighborhood`` that matches the patient's home address."""
        geocoded_homes, *_ = run_concurrently(
            self.spark,
            lambda: self._geocoded_homes,
            lambda: self.area_index,
            lambda: self._both_cohorts,
        )
        return self.merge(self._charts_with(self.label(geocoded_homes)))

    # Population

    @synchronized_cached_property
    def district_enrollment(self) -> DataFrame:
        enrollment_df = self.sources["enrollment"]
        return enrollment_df.filter(enrollment_df["district"] == self.config.district)

    @synchronized_cached_property
    def head_counts(self) -> DataFrame:
        return enrollment.clean_counts(
            self.district_enrollment, self.config.suppression_marker
        )

    @synchronized_cached_property
    def _allocated(self) -> DataFrame:
        return enrollment.allocate_strata(
            enrollment.with_canonical_school(self.head_counts, self.rules)
        )

    def quarantine_strata(self) -> None:
        """Quarantine the strata that are excluded because their count is missing or negative."""
        self.outputs.quarantine("strata").replace(
            self._allocated.filter("reason IS NOT NULL")
        )

    @synchronized_cached_property
    def strata(self) -> DataFrame:
        return enrollment.filter_valid_strata(
            self._allocated, self.config.strict_strata
        )

    @synchronized_cached_property
    def stratum_sizes(self) -> DataFrame:
        return enrollment.stratum_sizes(self.strata)

    @synchronized_cached_property
    def grade_denominators(self) -> DataFrame:
        config = self.config
        return enrollment.count_students_by_grade(
            self.sources["enrollment"], config.district, config.suppression_marker
        )

    def seat(
        self, encounters_df: DataFrame, columns: Sequence[str] = ("encounter_id",)
    ) -> seating.Seating:
        """Assign these encounters' patients to enrollment slots, keeping only the stratum, patient ID and ``columns``."""
        projected_df = encounters_df.select(*STRATUM, "patient_id", *columns)
        materialized_df, sizes = run_concurrently(
            self.spark,
            lambda: materialize_columns(projected_df),
            lambda: self.stratum_sizes,
        )
        return seating.Seating(materialized_df, sizes)

    def reported_strata(self, assignment: seating.Seating) -> DataFrame:
        strata = seating.reported_strata(
            assignment.occupancy,
            self.sources["school_types"],
            self.config.school_affixes,
        )
        return materialize(strata)

    @synchronized_cached_property
    def stratum_report(self) -> DataFrame:
        assignment = self.seat(self.encounters)
        return rates_by_stratum(assignment.encounters, self.reported_strata(assignment))

    # Geography

    def residents(self, before: date | None = None) -> DataFrame:
        """Return cohort patients with a home address, optionally only those with an encounter ``before`` a date."""
        patients_with_address = self._hospital["patients"].filter(
            addresses.is_home_address(self.config)
        )
        cohort_dfs = [self.inpatient, self.emergency]
        if before is not None:
            cohort_dfs = [
                cohort.filter(cohort["contact_date"] < before) for cohort in cohort_dfs
            ]
        return encounters.find_cohort_members(
            patients_with_address,
            self._hospital["demographics"],
            self._hospital["roster"],
            *cohort_dfs
        )

    def homes_of(self, patients: DataFrame) -> DataFrame:
        """Return the patients' distinct raw home addresses with their normalized components."""
        home_addresses = (
            patients.filter(addresses.is_home_address(self.config))
            .select(*RAW_ADDRESS)
            .distinct()
        )
        return addresses.normalize_addresses(home_addresses, self.config)

    @synchronized_cached_property
    def raw_addresses(self) -> DataFrame:
        return self.homes_of(self.residents())

    @synchronized_cached_property
    def addresses(self) -> DataFrame:
        return self.raw_addresses.select(*ADDRESS).distinct()

    @synchronized_cached_property
    def address_points(self) -> DataFrame:
        return addresses.filter_valid_points(self.sources["gazetteer"])

    def geocode(self, df: DataFrame) -> DataFrame:
        return addresses.geocode(df, self.address_points, self.rules.street_fixes)

    @synchronized_cached_property
    def geocoded_addresses(self) -> DataFrame:
        normalized, _ = run_concurrently(
            self.spark, lambda: self.addresses, lambda: self.address_points
        )
        return self.geocode(normalized)

    @synchronized_cached_property
    def hot_streets(self) -> dict[str, list[str]]:
        """The hot keys of ``street`` and ``street_norm``: values shared by a large number of patients."""
        patients = addresses.normalize_addresses(self.sources["patients"], self.config)
        return hot_values(patients.select("street", "street_norm"))

    @synchronized_cached_property
    def _housed_charts(self) -> DataFrame:
        return materialize_columns(
            addresses.normalize_addresses(self._charts_in_cohorts, self.config)
        )

    @synchronized_cached_property
    def _geocoded_homes(self) -> DataFrame:
        """Geocoded chart addresses, deduplicated so a large building is geocoded and spatially joined only once."""
        return self.geocode(self._housed_charts.select(*ADDRESS).distinct())

    def _charts_with(self, home_addresses: DataFrame) -> DataFrame:
        return areas.join_by_address(
            self._housed_charts,
            home_addresses,
            "street_norm",
            self.hot_streets["street_norm"],
        )

    @synchronized_cached_property
    def located_charts(self) -> DataFrame:
        """Cohort charts with the ``tier``, ``lon`` and ``lat`` of the home address, null if geocoding found no match."""
        return self._charts_with(self._geocoded_homes)

    @synchronized_cached_property
    def features(self) -> DataFrame:
        """All valid boundary features, reprojected to longitude and latitude."""
        return boundaries.reproject(self.sources["boundaries"])

    def quarantine_boundaries(self) -> None:
        self.outputs.quarantine("boundaries").replace(
            boundaries.find_invalid_features(self.sources["boundaries"])
        )

    @synchronized_cached_property
    def municipalities(self) -> DataFrame:
        return boundaries.municipalities(self.features, self.config)

    @synchronized_cached_property
    def neighborhoods(self) -> DataFrame:
        return boundaries.neighborhoods(self.features, self.rules.area_recodes)

    @synchronized_cached_property
    def area_index(self) -> ShapeIndex:
        return areas.index_areas(self.municipalities, self.neighborhoods)

    def place(self, geocoded: DataFrame) -> DataFrame:
        """Add the ``areas`` that cover each row's point."""
        return areas.with_areas(geocoded, self.area_index, self.config.core_city)

    @synchronized_cached_property
    def placed_addresses(self) -> DataFrame:
        """Successfully geocoded addresses with their ``areas``."""
        geocoded, _ = run_concurrently(
            self.spark, lambda: self.geocoded_addresses, lambda: self.area_index
        )
        return self.place(geocoded.filter("tier IS NOT NULL"))

    def label(self, geocoded: DataFrame) -> DataFrame:
        """Return one row per input row and ``neighborhood``, falling back to address keywords if geocoding failed."""
        return areas.label_areas(
            self.place(geocoded), self.rules.area_keywords, self.config.core_city
        )

    def labels_of(self, raw_addresses: DataFrame) -> DataFrame:
        return self.label(self.geocode(raw_addresses)).select(
            *RAW_ADDRESS, "tier", "neighborhood"
        )

    @synchronized_cached_property
    def address_labels(self) -> DataFrame:
        return self.labels_of(self.raw_addresses)
