"""Verify that similarity joins return exactly the same matches as a brute-force all-pairs comparison."""

import random

import pytest

from cohortlab.operators.enrollment import with_canonical_school
from cohortlab.operators.similarity import (
    find_best_matches,
    join_on_signatures,
    build_trigram_sets,
    edit_distance_join,
)
from cohortlab.plans.study import Study
from tests.support import assert_same_rows, assert_scalable_plan

ALPHABET = "abcÉ😀 "


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("direct_comparisons", [0, 1000])
def test_edit_distance_join_matches_brute_force(spark, direct_comparisons):
    rng = random.Random(2)
    stems = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in (0, 1, 2, 5, 9, 30, 63, 65, 67, 90)
    ]
    queries, references = (
        {
            (rng.choice("xy"), add_typos(stem, rng.randint(0, 2), rng))
            for stem in stems * 8
        }
        for _ in range(2)
    )
    dfs = (
        spark.createDataFrame([*rows, *rows, (None, "a")], "zip string, text string")
        for rows in (queries, references)
    )
    actual_df = edit_distance_join(*dfs, ["zip"], "text", 2, direct_comparisons)
    expected = [
        (block_key, text, candidate, distance)
        for block_key, text in queries
        for candidate_block_key, candidate in references
        if block_key == candidate_block_key
        and (distance := edit_distance(text, candidate)) in (1, 2)
    ]
    assert len(expected) > 100
    assert_same_rows(actual_df, expected)
    assert_scalable_plan(actual_df)


def jaccard(a: str, b: str) -> float:
    x, y = (
        {name.lower()[pos : pos + 3] for pos in range(len(name) - 2)} for name in (a, b)
    )
    return len(x & y) / len(x | y) if x and y else 0.0


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.9])
def test_trigram_join_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    stems = ["".join(rng.choices("abcdefgÉ", k=rng.randint(1, 9))) for _ in range(60)]
    references = {
        stem + rng.choice(["", " HS", " Elementary School"]) for stem in stems * 3
    } | {"vwxyz1"}
    queries = {
        add_typos(name, rng.randint(1, 3), rng) for name in sorted(references)
    } | {"VWXYZ2", "VWXYZ1", "", "ab"}
    dfs = (
        spark.createDataFrame([(name,) for name in (*names, None)], "name string")
        for names in (queries, references)
    )

    best_matches = [
        (name, min(references, key=lambda match: (-jaccard(name, match), match)))
        for name in queries
    ]
    expected = [
        (name, match, jaccard(name, match))
        for name, match in best_matches
        if jaccard(name, match) >= threshold
    ]
    assert_same_rows(find_best_matches(*dfs, threshold), expected)


def test_candidate_pairs_per_query_stay_bounded_as_data_grows(spark, data_root):
    pairs_per_query = []
    for scale in ("sf0.01", "sf0.1"):
        study = Study(spark, data_root / scale)
        reference_df = with_canonical_school(
            study.sources["enrollment"].select("school"), study.rules
        )
        query_df = study.sources["roster"].select("school").subtract(reference_df)
        names_df = query_df.selectExpr("school AS name", "false AS is_known").union(
            reference_df.selectExpr("school", "true")
        )
        trigrams_df = build_trigram_sets(names_df.distinct()).checkpoint()
        pairs_df = join_on_signatures(
            trigrams_df.filter("NOT is_known"),
            trigrams_df.filter("is_known"),
            0.75 - 1e-9,
        )
        pairs_per_query.append(pairs_df.count() / query_df.count())
    assert pairs_per_query[1] < 2 * pairs_per_query[0]
