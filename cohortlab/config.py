"""Study configuration: population, encounter inclusion criteria and geography."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date


@dataclass(frozen=True)
class StudyConfig:
    """Study parameters. Longer, manually maintained lists are stored in the ``site_rules`` table."""

    # Population. Counts below the suppression limit are published as the suppression marker.
    district: str = "Metro"
    suppression_marker: str = "< 10"
    suppression_limit: int = 10
    strict_strata: bool = False
    school_affixes: tuple[str, ...] = (" School", " HS")

    # Cohorts. The prefixes are the ICD-10 ranges for mental disorders and for emotional symptoms;
    # the exclusions filter out urgent-care locations and patients who were never seen.
    start_date: date = date(2019, 1, 1)
    code_prefixes: tuple[str, ...] = ("F", "R45")
    excluded_dispositions: tuple[str, ...] = ("ED Dismiss - Never Arrived",)
    excluded_disposition_parts: tuple[str, ...] = ("LWBS",)
    excluded_site_parts: tuple[str, ...] = ("URGENT",)
    excluded_room_parts: tuple[str, ...] = ("URG", "MAS", "UC", "AND", "GRN")
    ignore_case: bool = False

    # Encounters outside this range are clamped to the first or last school year.
    school_years: tuple[int, int] = (2018, 2023)

    # Geography. The excluded prefix is an agency's address, which does not indicate where a child lives;
    # the dwelling markers identify the start of the apartment or unit suffix in a street address.
    excluded_street_prefixes: tuple[str, ...] = ("222 ",)
    dwelling_markers: tuple[str, ...] = ("Apt ", "#", "Unit ", "Fl ")
    state_code: str = "VX"
    county: str = "Tarnwick"
    vintage: int = 2021
    core_city: str = "Kelvarra"
    municipal_affixes: tuple[str, ...] = (" city", " village", "The Village of ")

    # Input file layouts, with 1-based column indexes: district, school and first grade in enrollment workbooks;
    # patient id, school and student number in roster workbooks; school and type in school lists.
    enrollment_sheet: str = "buildings"
    enrollment_columns: tuple[int, int, int] = (2, 4, 6)
    roster_columns: tuple[int, int, int] = (1, 2, 3)
    school_list_columns: tuple[int, int] = (2, 3)
    school_list_separator: str = "\t"

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> StudyConfig:
        """Parse a JSON object of study parameters, using the defaults for any that are omitted."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if "start_date" in values:
            values["start_date"] = date.fromisoformat(values["start_date"])
        defaults = asdict(cls())
        for name, value in values.items():
            if name not in defaults:
                raise ValueError(f"unknown study parameter {name!r}")
            if type(value) is not type(defaults[name]):
                raise ValueError(
                    f"study parameter {name!r} should look like {defaults[name]!r}, not {value!r}"
                )
        return cls(**values)


DEFAULTS = StudyConfig()
