"""Toxicity and quality. The insults and the junk are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest

from cohortlab.llm.quality import FeatureGrid, fit_quality, non_negative_risk
from cohortlab.llm.toxicity import fit_toxicity, maximal_segments
from tests.llm.corpus import documents, prose

INSULTS = ("grumblewort", "snarkface", "dolthead")


def make_abusive_text(seed: int) -> str:
    return " ".join(
        f"{prose(seed + index, 20)} {insult}" for index, insult in enumerate(INSULTS)
    )


def junk(seed: int) -> str:
    words = prose(seed).split()
    return ("### ".join(words), " ".join(words).upper(), " ".join(words[:3] * 25))[
        seed % 3
    ]


def reference_max_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties), recurse on both sides."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in product(range(start, end + 1), repeat=2)
        if a < b
    ]
    score, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *reference_max_segments(scores, start, a),
            (a, b, score),
            *reference_max_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        scores = [rng.randint(-4, 4) for _ in range(rng.randrange(25))]
        assert maximal_segments(np.array(scores)) == reference_max_segments(
            scores, 0, len(scores)
        )


def test_detects_toxic_passages_at_any_position(spark):
    texts = [
        make_abusive_text(seed) if seed % 8 == 0 else prose(seed) for seed in range(400)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (400, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, [*texts, None]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )

    toxic_text = "Snarkface, you “DOLTHEADS”…grumblewort"
    long_text = prose(999, 60_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                prose(998),
                long_text,
                f"é😀 {toxic_text}! {long_text} {toxic_text}",
            ]
        ),
        *[(None, make_abusive_text(997))] * 2,
    ]
    scored = model.score(documents(spark, rows)).collect()
    assert [row.score >= 0.5 for row in scored] == [False] * 4 + [True] * 3
    assert (
        scored[0].score == scored[1].score == min(row.score for row in scored)
        and scored[5] == scored[6]
    )
    assert [
        scored[4].text[passage.start : passage.end] for passage in scored[4].passages
    ] == [toxic_text] * 2


@pytest.mark.parametrize("good_share", [0.5, 0.85])
def test_learns_quality_and_class_prior_without_negative_labels(spark, good_share):
    num_good = round(900 * good_share)
    texts = [
        *map(prose, range(num_good)),
        *map(junk, range(num_good, 900)),
        *[junk(1)] * 450,
        None,
        "",
    ]
    positives_df = spark.createDataFrame(
        [(id_,) for id_ in [*range(0, num_good, 3), 0, None, 10**6]], "doc_id long"
    )
    model = fit_quality(documents(spark, texts), positives_df)
    assert model.prior == pytest.approx(good_share, abs=0.06)

    good = [
        *map(prose, range(1000, 1050)),
        "Short.",
        prose(1, 3_000),
        (None, prose(2)),
        (None, prose(2)),
    ]
    bad = [*map(junk, range(1050, 1100)), None, "", " \n", junk(2) * 3_000]
    scores = [
        row.score
        for row in model.score(documents(spark, good + bad)).select("score").collect()
    ]
    assert [score >= 0.3 for score in scores] == [True] * len(good) + [False] * len(bad)


def test_risk_is_non_negative_and_gradient_matches_finite_difference():
    grid = FeatureGrid(
        np.array([[2.0, 1], [1, 1], [-1, 1], [-2, 1]]),
        np.array([1, 1, 0, 0]),
        np.array([1, 1, 2, 2]),
    )
    assert non_negative_risk(np.array([9.0, 0]), grid, 0.9)[0] >= 0
    weights = np.array([0.7, -0.2])
    step = np.array([1e-6, 2e-6])
    (risk, gradient), (perturbed_risk, _) = (
        non_negative_risk(w, grid, 0.4) for w in (weights, weights + step)
    )
    assert perturbed_risk - risk == pytest.approx(gradient @ step, rel=1e-3)


def test_empty_training_data_yields_neutral_models(spark):
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    for model, score in (
        (fit_toxicity(empty_df, labels_df), 0.018),
        (fit_quality(empty_df, labels_df), 0.5),
    ):
        assert model.score(empty_df).collect() == []
        assert model.score(
            documents(spark, [make_abusive_text(1)])
        ).first().score == pytest.approx(score, abs=0.001)
