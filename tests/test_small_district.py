"""A district small enough to work out by hand. All people and schools in it are made up for the test."""

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from cohortlab.config import DEFAULTS
from cohortlab.operators.enrollment import StratumError
from cohortlab.plans import population, reports
from cohortlab.storage.outputs import OutputStore
from tests.support import assert_same_rows, write_sources

BLACK = "Black or African American"
LOADED = datetime(2025, 2, 1)
CUTOVER = datetime(2020, 5, 10)

PATIENTS = [
    ("P1", "Oak HS", "Male", "Hispanic", "White", "2007-03-15"),
    ("P2", "Oak HS", "Male", "Hispanic", BLACK, "2007-01-10"),
    ("P3", "Elm School", "Female", "Non-Hispanic", BLACK, "2013-09-01"),
    ("P4", "Elm School", "Male", None, None, "2016-02-01"),
    ("P5", "Oak HS", "Female", "Non-Hispanic", "White", "2003-05-05"),
    ("P6", "Ash School", "Male", "Non-Hispanic", BLACK, "2015-06-01"),
]


def school(name, female, male, black, hispanic, district="Metro", **grades):
    counts = {
        "female": female,
        "male": male,
        "black": black,
        "hispanic": hispanic,
        **grades,
    }
    return {
        "district": district,
        "school": name,
        **{column: str(count) for column, count in counts.items()},
    }


def make_stay(encounter_id, patient_id, admitted_at, **overrides):
    row = {
        "encounter_id": encounter_id,
        "patient_id": patient_id,
        "admitted_at": datetime.fromisoformat(admitted_at),
    }
    birth_date = next(
        datetime.fromisoformat(patient[-1])
        for patient in PATIENTS
        if patient[0] == patient_id
    )
    return {
        **row,
        "birth_date": birth_date,
        "code": "F32.9",
        "loaded_at": LOADED,
        **overrides,
    }


def make_visit(encounter_id, patient_id, arrived_at, **overrides):
    row = {
        "encounter_id": encounter_id,
        "record_no": f"0{patient_id}",
        "loaded_at": LOADED,
    }
    eligible_defaults = {
        "disposition": "Home",
        "site": "MAIN",
        "room": "A1",
        "codes": "F32.9",
    }
    return {
        **row,
        "arrived_at": datetime.fromisoformat(arrived_at),
        **eligible_defaults,
        **overrides,
    }


def make_rule(seq, rule_list, match_text, result_text="", **validity_period):
    row = {
        "seq": seq,
        "rule_list": rule_list,
        "match_text": match_text,
        "result_text": result_text,
    }
    return {**row, "from_inclusive": False, "to_inclusive": False, **validity_period}


@pytest.fixture(scope="module")
def district(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("district"),
        enrollment=[
            school("J. Oak High School", 44, 56, 25, "< 10", grade_9=50, grade_10=50),
            school(
                "Elm School", 20, 20, 10, 10, grade_k=20, grade_1=15, grade_2="< 10"
            ),
            school("Ash School", 10, 10, 10, 10, grade_k=20),
            school("Fir School", 30, 30, 10, 10, district="Rural", grade_k=60),
        ],
        school_types=[
            {"school": "Oak HS", "school_type": 'Magnet, "pilot"'},
            {"school": "Elm School"},
        ],
        site_rules=[
            make_rule(3, "school_alias", "J Oak HS", "Oak HS"),
            make_rule(2, "school_edit", "."),
            make_rule(1, "school_edit", "High School", "HS"),
            make_rule(4, "unit", "BEFORE", valid_to=CUTOVER),
            make_rule(5, "unit", "THROUGH", valid_to=CUTOVER, to_inclusive=True),
            make_rule(6, "unit", "AFTER", valid_from=CUTOVER),
        ],
        patients=[
            {
                "patient_id": patient_id,
                "record_no": f"0{patient_id}",
                "gender": gender,
                "birth_date": datetime.fromisoformat(birth_date),
            }
            for patient_id, _, gender, _, _, birth_date in PATIENTS
        ],
        demographics=[
            {"patient_id": patient[0], "ethnicity": patient[3], "race": patient[4]}
            for patient in PATIENTS
        ],
        roster=[
            {"patient_id": patient[0], "school": patient[1]} for patient in PATIENTS
        ],
        categories=[{"code": "F32.9", "category": " Depression,\nunspecified"}],
        stays=[
            make_stay(1, "P1", "2021-10-05"),
            make_stay(4, "P3", "2019-09-01"),
            *[make_stay(7, "P6", "2019-02-01")] * 2,
        ],
        visits=[
            make_visit(1, "P1", "2021-10-04"),
            make_visit(2, "P1", "2022-09-01"),
            make_visit(3, "P2", "2022-08-31"),
            *[make_visit(5, "P4", "2025-01-10")] * 2,
            make_visit(6, "P5", "2022-01-01"),
        ],
    )


def read_csv_parts(spark, output_dir, name) -> list[list[list[str]]]:
    (csv_dir,) = OutputStore(spark, output_dir).csv(name).folders
    return [
        list(csv.reader(part.read_text().splitlines(keepends=True)))
        for part in sorted(Path(csv_dir).glob("*.csv"))
    ]


def test_grade_report(spark, district, tmp_path):
    reports.grade_rate_report(
        spark, district, config=replace(DEFAULTS, district="Rural"), output_dir=tmp_path
    )
    report_df = reports.grade_rate_report(spark, district, output_dir=tmp_path)
    empty_grades = [
        (str(grade), *[None] * 4, 0, *[None] * 3, grade + 1)
        for grade in (3, 4, 5, 6, 7, 8, 11, 12)
    ]
    populated_grades = [
        ("K", 2, 2, 0, 2, 40, 50.0, 50.0, 50.0, 1),
        ("1", None, None, None, None, 15, None, None, None, 2),
        ("2", 1, 0, 2, 2, 0, None, None, None, 3),
        ("9", 2, 1, 2, 2, 50, 40.0, 20.0, 40.0, 10),
        ("10", 1, 0, 1, 1, 50, 20.0, 0.0, 20.0, 11),
    ]
    assert_same_rows(report_df, populated_grades + empty_grades)

    ((header, *lines),) = read_csv_parts(spark, tmp_path, "grade_rate_report")
    assert header == report_df.columns
    assert [line[-1] for line in lines] == [str(number) for number in range(1, 14)]
    assert lines[1] == ["1", "NA", "NA", "NA", "NA", "15", "NA", "NA", "NA", "2"]


def test_strata_are_rounded_up_in_double_precision(spark, district):
    oak_df = (
        population.strata_allocate(spark, district)
        .filter("school = 'Oak HS'")
        .drop("school")
    )
    male_strata = [
        ("Black", "Male", 15),
        ("Hispanic", "Male", 1),
        ("Other", "Male", 42),
    ]
    assert_same_rows(
        oak_df,
        male_strata
        + [("Black", "Female", 11), ("Hispanic", "Female", 1), ("Other", "Female", 33)],
    )


def test_stratum_report(spark, district):
    report_rows = reports.stratum_rate_report(spark, district).collect()
    assert len(report_rows) == 12
    assert_same_rows(
        [row for row in report_rows if row.patients],
        [
            ("Oak", "Hispanic", "Male", 1, 1, 2, 1000.0, 2000.0),
            ("Oak", "Other", "Female", 33, 1, 1, 1000 / 33, 1000 / 33),
            ("Elm", "Black", "Female", 5, 1, 1, 200.0, 200.0),
            ("Elm", "Other", "Male", 10, 1, 1, 100.0, 100.0),
        ],
    )


def test_person_level_export(spark, district, tmp_path):
    export_df = reports.person_level_export(spark, district, output_dir=tmp_path)
    assert (export_df.count(), export_df.filter("patient_id IS NOT NULL").count()) == (
        145,
        6,
    )

    expected = [
        tuple("NA" if value is None else str(value) for value in row)
        for row in export_df.collect()
    ]
    assert_same_rows(
        [
            line
            for part in read_csv_parts(spark, tmp_path, "person_level_export")
            for line in part[1:]
        ],
        expected,
    )
    unassigned_df = OutputStore(spark, tmp_path).table("unseated_patients").read()
    assert_same_rows(unassigned_df, [("Oak HS", "Hispanic", "Male", "P2", 2, 1)])


def test_schools_with_same_short_name_are_aggregated_with_distinct_patient_count(
    spark, district, tmp_path
):
    school_names = ["Pine School", "Pine HS"]
    data_dir = write_sources(
        tmp_path,
        district,
        enrollment=[school(name, 10, 10, 0, 20) for name in school_names],
        school_types=[{"school": name} for name in school_names],
        roster=[{"patient_id": "P1", "school": name} for name in school_names],
    )
    report_df = reports.stratum_rate_report(spark, data_dir).filter("gender = 'Male'")
    assert_same_rows(
        report_df.select("school", "students", "patients", "admissions"),
        [("Pine", 19, 1, 2)],
    )


def test_invalid_strata_are_quarantined_or_raise_in_strict_mode(
    spark, district, tmp_path
):
    rows = [school("Hidden", 10, 10, "< 10", 10), school("Overfull", 10, 10, 30, 10)]
    data_dir = write_sources(tmp_path / "in", district, enrollment=rows)
    assert population.strata_allocate(spark, data_dir, output_dir=tmp_path).count() == 6
    quarantined_df = (
        OutputStore(spark, tmp_path)
        .quarantine("strata")
        .read()
        .select("school", "race", "reason")
        .distinct()
    )
    missing_count_rows = [
        ("Hidden", "Black", "missing_count"),
        ("Hidden", "Other", "missing_count"),
    ]
    assert_same_rows(
        quarantined_df, [*missing_count_rows, ("Overfull", "Other", "negative_count")]
    )
    with pytest.raises(StratumError, match="missing_count"):
        population.student_slots(
            spark, data_dir, config=replace(DEFAULTS, strict_strata=True)
        )
