"""Reports whose figures are worked out by hand. All people, schools and places here are made up for the test."""

import hmac
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count_distinct

from cohortlab.catalog import JOBS
from cohortlab.operators.surges import poisson_tail
from cohortlab.storage.outputs import OutputStore
from tests.support import assert_same_rows, write_sources
from tests.test_small_district import (
    BLACK,
    read_csv_parts,
    make_rule,
    school,
    make_stay,
    make_visit,
)

# Twenty boys, all in grade 9 in 2021. Each school enrolls ten Black boys, twenty Hispanic boys and thirty other boys.
GROUPS = [
    ("Oak", BLACK, 10),
    ("Oak", "White", 3),
    ("Elm", BLACK, 1),
    ("Elm", "White", 6),
]
MALE_PATIENTS = [(name, race) for name, race, count in GROUPS for _ in range(count)]
STREETS = {0: "1 Main St", 1: "2 Mian St", 2: "15 High St", 3: "7 Mian St"}
GAZETTEER = [
    ("primary", "1 Main St", 0.5, 0.0),
    ("secondary", "1 Main St", 1.5, 0.0),
    ("secondary", "2 Main St", 1.25, 0.5),
    ("primary", "10 High St", 0.1, 0.2),
    ("primary", "30 High St", 0.5, 0.6),
]


def make_town_feature(feature_id: int, name: str, min_lon: float) -> dict:
    corners = [
        (min_lon, -1),
        (min_lon + 1, -1),
        (min_lon + 1, 1),
        (min_lon, 1),
        (min_lon, -1),
    ]
    layer = {
        "layer": "municipality",
        "state_code": "VX",
        "county": "Tarnwick",
        "vintage": 2021,
        "crs": "EPSG:4269",
    }
    return {
        **layer,
        "feature_id": feature_id,
        "area_name": name,
        "geom": [[[{"x": x, "y": y} for x, y in corners]]],
    }


def chart(number: int) -> dict:
    address = {
        "street": STREETS.get(number),
        "city": "Kelvarra",
        "state_code": "VX",
        "zip": "00100",
    }
    ids = {"patient_id": f"P{number}", "record_no": f"0P{number}"}
    return {**ids, **address, "gender": "Male", "birth_date": datetime(2007, 3, 15)}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Write the source tables and return a function that runs a job against them.

    Every patient has a visit on 4 October 2021, and P1 is admitted that day.
    P0 has four more visits, one in the next school year. P20 attends another district and has a duplicate visit.
    P18 and P19 are duplicate patient records for the same child.
    """
    return_dates = ["2021-10-20", "2021-12-01", "2021-12-31", "2022-10-05"]
    source_dir = write_sources(
        tmp_path_factory.mktemp("worked"),
        enrollment=[
            *(
                school(name, 60, 60, 20, 40, grade_9=100, grade_10=20)
                for name in ("Oak", "Elm")
            ),
            school("Fir", 25, 25, 10, 10, district="Rural", grade_9=50),
        ],
        school_types=[
            {"school": "Oak", "school_type": "Magnet"},
            {"school": "Elm", "school_type": "Local"},
        ],
        patients=list(map(chart, range(21))),
        demographics=[
            {"patient_id": f"P{n}", "race": race}
            for n, (_, race) in enumerate([*MALE_PATIENTS, ("Fir", None)])
        ],
        roster=[
            {
                "patient_id": f"P{n}",
                "school": name,
                "student_no": str(18 if n == 19 else n),
            }
            for n, (name, _) in enumerate([*MALE_PATIENTS, ("Fir", None)])
        ],
        categories=[{"code": "F32.9", "category": "Depression"}],
        stays=[make_stay(1, "P1", "2021-10-04")],
        visits=[
            *(make_visit(n, f"P{n}", "2021-10-04") for n in [*range(21), 20]),
            *(
                make_visit(100 + n, "P0", visit_date)
                for n, visit_date in enumerate(return_dates)
            ),
        ],
        gazetteer=[
            dict(
                zip(("provider", "street", "lon", "lat"), point),
                city="Kelvarra",
                state_code="VX",
                zip5="00100",
            )
            for point in GAZETTEER
        ],
        boundaries=[
            make_town_feature(1, "West", 0),
            make_town_feature(2, "East", 1),
            make_town_feature(3, "Far", 2),
        ],
        site_rules=[
            make_rule(1, "street_fix", "Mian", "Main"),
            make_rule(2, "street_fix", "High", "Hill"),
        ],
        area_population=[
            dict(zip(("block_id", "feature_id", "students"), row))
            for row in [
                (1, 1, 30),
                (1, 1, 30),
                (2, 1, 20),
                (3, 1, -999),
                (4, 2, 200),
                (5, 3, None),
                (6, 9, 70),
            ]
        ],
    )
    return lambda job, **options: JOBS[job](spark, source_dir, **options)


def test_overused_records(run):
    assert_same_rows(
        run("overused_records", monthly_limit=2),
        [("0P0", 5, date(2021, 10, 1), 2, 1, 1)],
    )


def test_grade_rate_sensitivity(run):
    steps_df = run("grade_rate_sensitivity", monthly_limit=2).filter("grade = '9'")
    expected = [
        (1, 21, 25, 125.0),
        (2, 21, 24, 120.0),
        (3, 20, 23, 115.0),
        (4, 19, 23, 115.0),
        (5, 18, 19, 95.0),
    ]
    assert_same_rows(
        steps_df.select("step_no", "patients", "encounters", "encounter_rate"), expected
    )


def test_street_fix_yield(run):
    assert_same_rows(
        run("street_fix_yield"),
        [(1, "Mian", "Main", 0, 1, 1), (2, "High", "Hill", 0, 0, 1)],
    )


def test_provider_disagreement(run):
    (row,) = run("provider_disagreement").collect()
    meters_per_degree_at_equator = pytest.approx(111_250, rel=1e-3)
    assert row == (
        "1 Main St",
        "Kelvarra",
        "VX",
        "00100",
        "West",
        "East",
        meters_per_degree_at_equator,
    )


def test_geocode_interpolate(run):
    assert_same_rows(
        run("geocode_interpolate"),
        [("15 High St", "Kelvarra", "VX", "00100", 10, 30, 0.2, 0.3)],
    )


def test_dashboard_rate_cube(run):
    cube_df = run("dashboard_rate_cube").filter("totalled IN (3, 7)")
    cube_df = cube_df.select(
        "totalled", "school_type", "students", "patients", "encounters", "admissions"
    )
    assert_same_rows(
        cube_df,
        [
            (3, "Magnet", 120, 13, 17, 1),
            (3, "Local", 120, 7, 7, 0),
            (7, None, 240, 20, 24, 1),
        ],
    )


def test_race_rate_ratios(run):
    ratio = (11 / 20) / (9 / 60)
    error_factor = math.exp(1.96 * math.sqrt(1 / 11 - 1 / 20 + 1 / 9 - 1 / 60))
    adjusted_ratio = (10 * 30 / 40 + 1 * 30 / 40) / (3 * 10 / 40 + 6 * 10 / 40)
    expected = (
        "Black",
        "Male",
        11,
        20,
        9,
        60,
        ratio,
        ratio / error_factor,
        ratio * error_factor,
        adjusted_ratio,
    )
    assert_same_rows(run("race_rate_ratios").filter("patients > 0"), [expected])


def test_school_standardized_ratios(run):
    assert_same_rows(
        run("school_standardized_ratios"),
        [("Oak", 120, 13, 10.0, 1.3), ("Elm", 120, 7, 10.0, 0.7)],
    )


def test_suppressed_stratum_release(run):
    stratum_df = (
        run("suppressed_stratum_release")
        .filter("race = 'Black' AND gender = 'Male'")
        .drop("race", "gender")
    )
    assert_same_rows(
        stratum_df,
        [
            ("Oak", "10", "10", "14", 1000.0, 1400.0),
            ("Elm", "10", "< 10", None, None, None),
        ],
    )


def test_annual_grade_rates(run):
    expected = [
        (2021, "9", 21, 21, 24, 1, 200, 105.0, 120.0),
        (2022, "10", 1, 0, 1, 0, 40, 25.0, 25.0),
    ]
    assert_same_rows(run("annual_grade_rates").filter("patients > 0"), expected)


def test_district_grade_rates(run):
    metro_rows = [
        ("Metro", "9", 200, 20, 23, 100.0, 115.0),
        ("Metro", "10", 40, 1, 1, 25.0, 25.0),
    ]
    assert_same_rows(
        run("district_grade_rates").filter("patients > 0"),
        [*metro_rows, ("Rural", "9", 50, 1, 1, 20.0, 20.0)],
    )


def test_monthly_encounter_trend(run):
    monthly_metrics = [
        row[2:]
        for row in run("monthly_encounter_trend").orderBy("month_start").collect()
    ]
    empty_month = (0, 0, None, None)
    assert monthly_metrics == [
        (22, 21, None, None),
        empty_month,
        (2, 1, None, None),
        *[empty_month] * 8,
        (0, 0, None, 24),
        (1, 1, 22, 3),
    ]


def test_return_within_30_days(run):
    contacts_df = (
        run("return_within_30_days")
        .filter("patient_id IN ('P0', 'P1')")
        .orderBy("patient_id", "contact_date")
    )
    expected = [
        (0, 16, True),
        (0, 42, False),
        (0, 30, True),
        (0, 278, False),
        (0, None, None),
        (1, None, False),
    ]
    assert (
        contacts_df.select("admission", "days_to_next", "returned").collect()
        == expected
    )


def test_frequent_patients(run):
    assert_same_rows(
        run("frequent_patients"), [("P0", 5, 4, date(2021, 12, 31), date(2021, 12, 31))]
    )


def test_neighborhood_rates(run):
    rows_with_rates = [
        ("West", 50, 1, 5, 0, 20.0, 100.0, 0.0),
        ("East", 200, 1, 1, 1, 5.0, 5.0, 5.0),
    ]
    rows_without_rates = [
        ("Far", None, 0, 0, 0, None, None, None),
        ("Unknown", None, 19, 19, 0, None, None, None),
    ]
    assert_same_rows(run("neighborhood_rates"), rows_with_rates + rows_without_rates)


def test_school_surge_alerts(run):
    # Oak had 16 of 24 patients in the preceding 52 weeks and has the only patient in the current week.
    expected = ("Oak", date(2022, 10, 3), 1, 16, 17 / 25, 1 - math.exp(-17 / 25), False)
    assert_same_rows(run("school_surge_alerts"), [expected])


def test_poisson_tail_precision(spark):
    cases = [
        (count, mean)
        for count in (1, 2, 20, 21, 150, 5_000)
        for mean in (1e-6, 0.9, 20.0, 140.5, 5_000.0)
    ]
    tails_df = spark.createDataFrame(cases, "k long, mean double").select(
        "*", poisson_tail(col("k"), col("mean"))
    )
    for count, mean, tail_probability in tails_df.collect():
        terms = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(count, 7_000)
        )
        assert tail_probability == pytest.approx(math.fsum(terms), rel=1e-9, abs=1e-300)


@pytest.mark.parametrize(
    ("smallest_group", "withheld", "groups"),
    [
        (
            4,
            3,
            [
                ("Oak", "Unknown", "Black", 0, 8),
                ("Elm", "Unknown", "Other", 0, 6),
                (None, None, "Other", 2, 4),
            ],
        ),
        (10, 1, [("Oak", None, "Black", 1, 10), (None, None, "Other", 2, 10)]),
        (12, 0, [(None, None, None, 3, 21)]),
    ],
)
def test_pseudonymized_case_release(
    spark, run, tmp_path, smallest_group, withheld, groups
):
    secret = "made up for the test" * (smallest_group // 3)
    release_df = run(
        "pseudonymized_case_release",
        secret=secret,
        smallest_group=smallest_group,
        output_dir=tmp_path,
    )
    grouped_release = release_df.groupBy("school", "neighborhood", "race", "mask_level")
    assert_same_rows(grouped_release.agg(count_distinct("patient_token")), groups)
    assert_same_rows(
        OutputStore(spark, tmp_path).table("withheld_patients").read(), [(withheld,)]
    )

    first_patient_df = release_df.filter(
        release_df.patient_token
        == hmac.new(secret.encode(), b"P0", "sha256").hexdigest()
    )
    # With a minimum group size of 4, P0 is withheld because his classmates are released at an earlier mask level.
    assert_same_rows(
        first_patient_df.select("contact_year"),
        [] if smallest_group == 4 else [*[(2021,)] * 4, (2022,)],
    )
    csv_parts = read_csv_parts(spark, tmp_path, "pseudonymized_case_release")
    expected_csv_rows = [
        tuple("NA" if value is None else str(value) for value in row)
        for row in release_df.collect()
    ]
    assert_same_rows([row for part in csv_parts for row in part[1:]], expected_csv_rows)
