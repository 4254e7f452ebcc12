"""Schema definitions for all source tables."""

from cohortlab.functions.dates import GRADES

GRADE_COLUMNS = {grade: f"grade_{grade.lower()}" for grade in GRADES}
COUNT_COLUMNS = (
    *GRADE_COLUMNS.values(),
    "grade_other",
    "female",
    "male",
    "black",
    "hispanic",
    "multiracial",
)

SCHEMAS = {
    "visits": (
        "encounter_id bigint, record_no string, arrived_at timestamp_ntz, left_at timestamp_ntz, disposition string,"
        " site string, room string, codes string, diagnosis string, loaded_at timestamp_ntz"
    ),
    "stays": (
        "encounter_id bigint, patient_id string, birth_date timestamp_ntz, admitted_at timestamp_ntz, unit string,"
        " code string, diagnosis string, loaded_at timestamp_ntz"
    ),
    "patients": (
        "patient_id string, record_no string, gender string, birth_date timestamp_ntz, street string,"
        " street_2 string, city string, state_code string, zip string"
    ),
    "demographics": "patient_id string, ethnicity string, race string",
    "categories": "code string, category string",
    "roster": "patient_id string, school string, student_no string",
    "enrollment": ", ".join(
        f"{name} string" for name in ("district", "school", *COUNT_COLUMNS)
    ),
    "school_types": "school string, school_type string",
    "gazetteer": "provider string, street string, city string, state_code string, zip5 string, lon double, lat double",
    "boundaries": (
        "feature_id bigint, layer string, state_code string, county string, vintage int, area_name string,"
        " crs string, geom array<array<array<struct<x: double, y: double>>>>"
    ),
    "site_rules": (
        "seq bigint, rule_list string, match_text string, result_text string, valid_from timestamp_ntz,"
        " from_inclusive boolean, valid_to timestamp_ntz, to_inclusive boolean"
    ),
    "source_files": "file_path string, received_at timestamp_ntz, file_bytes binary",
    "area_population": "block_id bigint, feature_id bigint, students bigint",
}
