import re
from itertools import combinations

import numpy as np
import pytest

from cohortlab.llm.hyperminhash import (
    Banding,
    estimate_jaccard,
    sketch,
    leading_zero_probabilities,
)
from cohortlab.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import documents, mutate_text, prose, reference_components
from tests.support import assert_same_rows


def brute_force_deduplicate(texts: list[str], width: int, percent: int) -> list[tuple]:
    tokenized = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    component = reference_components(range(len(shingles)), edges)
    return [
        (index, len(shingles[index]), component[index], component[index] == index)
        for index in component
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_documents"), [(3, 85, 1024), (3, 85, 12), (5, 80, 12)]
)
def test_components_match_brute_force_for_any_block_size(
    spark, width, percent, block_documents
):
    base = prose(0, 150)
    passage = prose(1, 120)
    chain = [prose(2, 200)]
    cluster = [mutate_text(base, seed, 1 + seed % 7) for seed in range(120)]
    # Each of these matches only one outlying cluster member, so finding them requires cross-block comparisons.
    outliers = [
        mutate_text(text, 500 + seed, 1)
        for seed, text in enumerate(cluster)
        if seed % 7 > 3
    ]
    for seed in range(25):
        chain.append(mutate_text(chain[-1], 900 + seed, 3))
    boilerplate = [
        f"{passage} {prose(seed, 5 + seed % 30)}" for seed in range(100, 160)
    ]
    texts = [
        *outliers,
        *cluster,
        *reversed(chain),
        *boilerplate,
        *[base.upper()] * 30,
        *map(prose, range(200, 230)),
    ]
    result_df = find_near_duplicates(
        documents(spark, texts),
        width=width,
        threshold=percent / 100,
        block_documents=block_documents,
    )
    assert_same_rows(result_df, brute_force_deduplicate(texts, width, percent))


def test_handles_edge_case_documents(spark):
    base = " ".join(f"w{i}" for i in range(22))
    long_text = prose(3, 120_000)
    texts = [
        "",
        " \t\r\n",
        "One",
        "oNE\v",
        "one two",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "a b",
        "x " * 50,
        "x x x",
    ]
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 20 is below it.
    texts += [
        base,
        base.rsplit(" ", 3)[0],
        base.split(" ", 4)[4],
        long_text,
        f"{long_text} more",
        prose(4),
    ]
    expected = brute_force_deduplicate(texts, 3, 85)
    assert [row[2] for row in expected[11:16]] == [11, 11, 13, 14, 14]
    rows = [
        *enumerate(texts),
        (16, texts[16]),
        (17, None),
        (18, None),
        (None, "One"),
        (None, None),
    ]
    expected += [
        expected[16],
        (17, 0, 17, True),
        (18, 0, 18, True),
        (None, 1, None, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), width=3, threshold=0.85), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, prose(1)),
        (2, prose(1)),
        (2, prose(1)),
        (3, f"{prose(1)} more"),
        (4, None),
        (None, prose(1)),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, [rows[1], *rows[4:]]),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [10, 300, 20_000])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size):
    errors = []
    probabilities = leading_zero_probabilities(np.array([size] * 3))
    for seed in range(200):
        hashes = np.random.default_rng(seed).integers(0, 2**63, 3 * size, np.uint64)
        query, *candidates = sketch(
            [hashes[:size], hashes[size // 5 : size + size // 5], hashes[-size:]]
        )
        errors.append(
            estimate_jaccard(
                query, np.array(candidates), probabilities[0], probabilities[1:]
            )
            - [2 / 3, 0]
        )
    assert (np.abs(np.mean(errors, axis=0)) < [0.007, 0.0003]).all()
    assert np.std(errors, axis=0)[0] < 0.035


def test_banding_meets_target_miss_rate_or_raises():
    banding = Banding.tuned(0.85, 1e-6)
    assert (1 - 0.85**banding.rows) ** banding.bands <= 1e-6 and banding.rows >= 7
    with pytest.raises(ValueError, match="miss rate"):
        Banding.tuned(0.01, 1e-6)
