"""Select the inpatient stays and emergency visits eligible for the study.

Both cohorts share the same core columns. ``chart_key`` is the join key to charts: the patient ID for a stay
(``admission`` 1) and the record number for a visit (``admission`` 0). Only filters and projections are used,
so they can be pushed down to the scan and also work on streaming DataFrames.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collate

from cohortlab.config import StudyConfig
from cohortlab.functions.dates import timestamp_ntz_literal
from cohortlab.functions.text import all_of, any_of, contains_any, starts_with_any
from cohortlab.sources.rules import Period


def _collated_column(column: str, config: StudyConfig) -> Column:
    return collate(column, "UTF8_LCASE") if config.ignore_case else col(column)


def in_study_period(column: str, config: StudyConfig) -> Column:
    return col(column) >= timestamp_ntz_literal(config.start_date)


def has_study_code(column: str, config: StudyConfig) -> Column:
    return starts_with_any(_collated_column(column, config), config.code_prefixes)


def _period_conditions(timestamp: Column, period: Period) -> Iterable[Column]:
    if period.valid_from is not None:
        start = timestamp_ntz_literal(period.valid_from)
        yield timestamp >= start if period.from_inclusive else timestamp > start
    if period.valid_to is not None:
        end = timestamp_ntz_literal(period.valid_to)
        yield timestamp <= end if period.to_inclusive else timestamp < end


def in_study_unit(unit_rules: Iterable[tuple[str, Period]]) -> Column:
    """Return a predicate for stays admitted to a unit during a period when all of its stays are eligible."""
    units_by_period = defaultdict(list)
    for name, period in unit_rules:
        units_by_period[period].append(name)
    unit = col("unit")
    admitted_at = col("admitted_at")
    return any_of(
        all_of([unit.isin(names), *_period_conditions(admitted_at, period)])
        for period, names in units_by_period.items()
    )


def build_visit_filters(config: StudyConfig) -> dict[str, Column]:
    """Return the ordered eligibility filters for emergency visits, keyed by name. Null values never pass."""
    disposition = _collated_column("disposition", config)
    return {
        "date": in_study_period("arrived_at", config),
        "diagnosis": has_study_code("codes", config),
        "disposition": ~contains_any(disposition, config.excluded_disposition_parts)
        & ~disposition.isin(list(config.excluded_dispositions)),
        "site": ~contains_any(
            _collated_column("site", config), config.excluded_site_parts
        ),
        "room": ~contains_any(
            _collated_column("room", config), config.excluded_room_parts
        ),
    }


def filter_eligible_visits(visits: DataFrame, config: StudyConfig) -> DataFrame:
    return visits.filter(all_of(build_visit_filters(config).values()))


def select_emergency_encounters(visits: DataFrame, config: StudyConfig) -> DataFrame:
    """Select eligible visits. ``code`` holds the full code list, but only the first code determines eligibility."""
    return filter_eligible_visits(visits, config).selectExpr(
        "encounter_id",
        "record_no AS chart_key",
        "date(arrived_at) AS contact_date",
        "date(left_at) AS discharge_date",
        "disposition",
        "codes AS code",
        "diagnosis",
        "0 AS admission",
        "1 AS ed",
        "1L AS copies",
    )


def select_inpatient_encounters(
    stays: DataFrame, config: StudyConfig, unit_rules: Iterable[tuple[str, Period]]
) -> DataFrame:
    """Select stays eligible by diagnosis or unit. Callers must deduplicate the result so each stay counts once."""
    is_eligible = in_study_period("admitted_at", config) & (
        has_study_code("code", config) | in_study_unit(unit_rules)
    )
    return stays.filter(is_eligible).selectExpr(
        "encounter_id",
        "patient_id AS chart_key",
        "date(birth_date) AS noted_birth_date",
        "date(admitted_at) AS contact_date",
        "code",
        "diagnosis",
        "1 AS admission",
        "0 AS ed",
        "1L AS copies",
    )
