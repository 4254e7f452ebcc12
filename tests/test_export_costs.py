"""Test that the export processes only the patient charts it needs and compresses large outputs."""

import gzip
from datetime import datetime
from pathlib import Path

from cohortlab.plans.reports import person_level_export
from cohortlab.plans.study import Study
from cohortlab.storage.outputs import OutputStore
from tests.support import assert_same_rows, session_settings, write_sources

DAY = datetime(2021, 5, 1)
STAY = {
    "admitted_at": DAY,
    "birth_date": datetime(2012, 1, 1),
    "code": "F10",
    "loaded_at": DAY,
}
VISIT = {
    "arrived_at": DAY,
    "codes": "F10",
    "disposition": "Home",
    "site": "Main",
    "room": "1",
    "loaded_at": DAY,
}


def make_single_school_sources(num_patients: int) -> dict[str, list[dict]]:
    """The sources for a school whose students are all patients, made up for the test."""
    address = {"street": "1 Elm St", "city": "Elm", "state_code": "VX", "zip": "00001"}
    patient_fields = {"gender": "Male", "birth_date": STAY["birth_date"], **address}
    counts = {
        "grade_3": "40",
        "female": "20",
        "male": "20",
        "black": "10",
        "hispanic": "10",
        "multiracial": "0",
    }
    return {
        "patients": [
            {"patient_id": f"P{n}", "record_no": f"R{n}", **patient_fields}
            for n in range(num_patients)
        ],
        "demographics": [{"patient_id": f"P{n}"} for n in range(num_patients)],
        "roster": [
            {"patient_id": f"P{n}", "school": "Oak"} for n in range(num_patients)
        ],
        "enrollment": [{"district": "Metro", "school": "Oak", **counts}],
        "school_types": [{"school": "Oak", "school_type": 'Arts, "Magnet"'}],
    }


def test_only_charts_with_an_encounter_are_geocoded(spark, tmp_path):
    sources = make_single_school_sources(5)
    sources["patients"] += [
        {"patient_id": "P2", "record_no": "other"},
        {"patient_id": "P1"},
    ]
    stays = [{"encounter_id": 1, "patient_id": "P1", **STAY}]
    visits = [{"encounter_id": 2, "record_no": "R2", **VISIT}]
    study = Study(spark, write_sources(tmp_path, **sources, stays=stays, visits=visits))
    assert_same_rows(
        study.located_charts.select("patient_id", "record_no"),
        [("P1", "R1"), ("P1", None), ("P2", "R2")],
    )


def test_large_export_is_gzipped_with_same_content(spark, tmp_path):
    data_dir = write_sources(
        tmp_path / "in",
        **make_single_school_sources(2),
        stays=[{"encounter_id": 1, "patient_id": "P1", **STAY}],
    )
    export = OutputStore(spark, tmp_path).csv("person_level_export")

    def read_lines(pattern: str, decode) -> set[bytes]:
        return {
            line
            for part in Path(*export.folders).glob(pattern)
            for line in decode(part.read_bytes()).splitlines()
        }

    export_df = person_level_export(spark, data_dir, output_dir=tmp_path)
    uncompressed_lines = read_lines("*.csv", bytes)
    with session_settings(spark, {"spark.cohortlab.export.plainRows": "39"}):
        person_level_export(spark, data_dir, output_dir=tmp_path)
    assert (
        len(uncompressed_lines) == 41
        and read_lines("*.csv.gz", gzip.decompress) == uncompressed_lines
    )
    assert_same_rows(export.read(), export_df)
