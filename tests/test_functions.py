import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cohortlab.functions import dates, text
from cohortlab.functions.counts import parse_count, rate_per_thousand
from cohortlab.functions.projections import to_lon_lat


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a single-column function to each value and return the results as a list."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_title_case_breaks_at_unicode_word_boundaries(spark):
    values = ["5TH O'DEL-RO,APT", "McOak-ELM township", "ÉDO ST #4b", "", None]
    expected = ["5th O'del-Ro,Apt", "Mcoak-Elm Township", "Édo St #4b", "", None]
    assert evaluate(spark, text.title_case, values) == expected


def test_title_case_treats_underscore_as_word_character(spark):
    values = ["_ab", "A_B __CD", "ELM_0 _0x", "_'a"]
    assert evaluate(spark, text.title_case, values) == [
        "_ab",
        "A_b __cd",
        "Elm_0 _0x",
        "_'A",
    ]


def test_truncates_at_markers_in_order_without_trimming(spark):
    values = ["12 Elm St Apt 3", "12 Elm #4 Unit B", "Aptos Way", "Apt 3", None]
    truncated = evaluate(
        spark,
        lambda value: text.truncate_at_markers(value, ["Apt ", "", "#", "Unit "]),
        values,
    )
    assert truncated == ["12 Elm St ", "12 Elm ", "Aptos Way", "", None]


EDGE_CASE_TEXTS = st.text(alphabet="ab.$\\'\"é😀\n ", max_size=3)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), max_size=5),
    st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4),
)
def test_edits_replace_first_literal_occurrence_in_order(spark, edits, substrings):
    substrings += [old for old, _ in edits]
    values = [first + second + first for first in substrings for second in substrings]

    def apply_reference_edits(value):
        applied = []
        for edit_no, (old, new) in enumerate(edits, 1):
            if old and old != new and old in value:
                value = value.replace(old, new, 1)
                applied.append(edit_no)
        return value, applied

    actual = evaluate(
        spark, lambda value: text.apply_tracked_edits(value, edits), [*values, None]
    )
    assert actual == [*map(apply_reference_edits, values), (None, [])]


def test_recode_applies_first_matching_alias_without_chaining(spark):
    aliases = [("a", "b"), ("b", "c"), ("a", "z")]
    assert evaluate(
        spark, lambda value: text.recode(value, aliases), ["a", "b", "A", None]
    ) == ["b", "c", "A", None]


def test_keyword_label_prioritizes_list_order_over_match_position(spark):
    keywords = [("Elm", "West"), ("Oak", "East")]
    labels = evaluate(
        spark,
        lambda value: text.keyword_label(value, keywords),
        ["Oak Elmer", "Oaks", "elm", None],
    )
    assert labels == ["West", "East", None, None]


def test_starts_with_any_handles_large_prefix_list(spark):
    prefixes = [f"{number}." for number in range(1500)]
    assert evaluate(
        spark, lambda value: text.starts_with_any(value, prefixes), ["1499.1", "1500."]
    ) == [True, False]


def test_stable_id_distinguishes_nulls_and_column_positions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
        (None, None),
    ]
    ids_df = spark.createDataFrame(pairs * 2, "x string, y string").select(
        text.stable_id("x", "y")
    )
    assert ids_df.dropna().distinct().count() == len(pairs)


def test_parse_count_accepts_only_one_to_nine_ascii_digits(spark):
    cells = [
        " 41 ",
        "007",
        "999999999",
        "1000000000",
        "< 10",
        "41*",
        "-1",
        "4.0",
        "41\n",
        "٤١",
        "",
        None,
    ]
    assert evaluate(spark, parse_count, cells) == [41, 7, 999999999] + [None] * 9


def test_parse_count_returns_null_for_numeric_suppression_marker(spark):
    assert evaluate(spark, lambda cell: parse_count(cell, "0"), ["0", " 0", "10"]) == [
        None,
        None,
        10,
    ]


def test_rate_is_null_for_zero_or_null_population(spark):
    assert evaluate(
        spark,
        lambda students: rate_per_thousand(lit(2), students),
        [40, 0, None],
        "long",
    ) == [50, None, None]


def test_school_year_starts_in_september_and_clamps_to_range(spark):
    days = [
        date(2021, 8, 31),
        date(2021, 9, 1),
        date(2010, 1, 1),
        date(2025, 1, 10),
        None,
    ]
    assert evaluate(spark, dates.school_year, days, "date") == [
        2020,
        2021,
        2009,
        2024,
        None,
    ]
    clamped = evaluate(
        spark, lambda day: dates.school_year(day, (2018, 2023)), days, "date"
    )
    assert clamped == [2020, 2021, 2018, 2023, 2018]


def test_school_age_can_be_five_on_sixth_birthday(spark):
    birth_dates = [date(2013, 9, 1), date(2013, 8, 31), date(2019, 9, 2), None]
    assert evaluate(
        spark,
        lambda birth_date: dates.school_age(birth_date, lit(2019)),
        birth_dates,
        "date",
    ) == [5, 6, -1, None]


def test_maps_age_to_grade_and_grade_to_ordinal(spark):
    assert evaluate(spark, dates.grade_for_age, [-1, 5, 6, 20, None], "int") == [
        "K",
        "K",
        "1",
        "15",
        None,
    ]
    assert evaluate(spark, dates.grade_number, dates.GRADES) == list(range(1, 14))


def test_minutes_between_uses_wall_clock_time_across_dst_start(spark):
    start = dates.timestamp_ntz_literal(datetime(2021, 3, 14, 1, 30))
    end_times = [datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 3, 30, 59, 999999)]
    assert evaluate(
        spark, lambda end: dates.minutes_between(start, end), end_times, "timestamp_ntz"
    ) == [60, 120]


def mercator(lon: float, lat: float) -> tuple[float, float]:
    return 6378137 * math.radians(lon), 6378137 * math.log(
        math.tan(math.radians(45 + lat / 2))
    )


def albers(lon: float, lat: float) -> tuple[float, float]:
    e = 0.0818191910428158
    sines = [math.sin(math.radians(degrees)) for degrees in (lat, 23, 29.5, 45.5)]
    q, q0, q1, q2 = (
        (1 - e * e) * (s / (1 - (e * s) ** 2) + math.atanh(e * s) / e) for s in sines
    )
    m1, m2 = ((1 - s * s) / (1 - (e * s) ** 2) for s in sines[2:])
    n = (m1 - m2) / (q2 - q1)
    rho, rho0 = (
        6378137 * math.sqrt(m1 + n * (q1 - q_value)) / n for q_value in (q, q0)
    )
    theta = n * math.radians(lon + 96)
    return rho * math.sin(theta), rho0 - rho * math.cos(theta)


@pytest.mark.parametrize(
    ("crs", "project"), [("EPSG:3857", mercator), ("EPSG:5070", albers)]
)
def test_projected_coordinates_round_trip_exactly(spark, crs, project):
    points = [
        (round(-125 + i * 0.587123, 6), round(15 + i * 0.553917, 6)) for i in range(100)
    ]
    projected = [project(*point) for point in points]
    assert (
        evaluate(
            spark,
            lambda v: to_lon_lat(v, lit(crs)),
            projected,
            "struct<x: double, y: double>",
        )
        == points
    )
