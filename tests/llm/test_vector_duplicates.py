import math

import numpy as np
import pytest

from cohortlab.llm.vector_duplicates import (
    find_nearby_block_pairs,
    find_vector_duplicates,
)
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_same_rows


def embeddings(spark, rows: list, element_type: str = "float"):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, f"vec_id long, embedding array<{element_type}>, label int"
        ).coalesce(2)
    )


@pytest.mark.parametrize(("length", "block_values"), [(4, 4 * 16), (24, 1 << 18)])
def test_neighbor_counts_and_components_match_brute_force(spark, length, block_values):
    rng = np.random.default_rng(length)
    random_vectors = rng.normal(size=(500, length))
    dense_cluster = random_vectors[0] + rng.normal(size=(350, length)) * 0.28
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            random_vectors[:60] * 3,
            [random_vectors[1]] * 90,
        ]
    ).astype(np.float32)
    labels = np.where(
        rng.random(len(vectors)) < 0.8, 0, rng.integers(1, 4, len(vectors))
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = embeddings(
        spark, list(zip(components, vectors.tolist(), labels.tolist()))
    )
    result_df = find_vector_duplicates(
        embeddings_df, label_col="label", block_values=block_values
    )
    assert_same_rows(
        result_df,
        [
            (i, int(adjacency[i].sum()), root, root == i)
            for i, root in components.items()
        ],
    )


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (31, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (32, [1.0, 0.1], 1),
        (32, [1.0, 0.1], 1),
    ]
    rows += [(40, [0.0, 0.0, 1.0, 0.0], 1), (41, [0.0, 0.0, 1.0, 0.2], 1)]
    expected += [(30, 3, 30, True), (31, 3, 30, False), *[(32, 3, 30, False)] * 2]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert_same_rows(
        find_vector_duplicates(embeddings(spark, rows, "double"), label_col="label"),
        expected,
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    embeddings_df = embeddings(
        spark, [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 2), (3, [3.0, -4.001], 3)]
    )
    assert_same_rows(
        find_vector_duplicates(embeddings_df, threshold=0.6),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_vector_duplicates(embeddings(spark, [])).collect() == []


def test_prunes_distant_block_pairs(spark):
    bounds_df = spark.range(300).selectExpr(
        "0 space", "1 length", "id place", "array(id) low", "array(id + 0.9D) high"
    )
    expected_pairs = [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert_same_rows(
        find_nearby_block_pairs(bounds_df, 1, 0.5).select("a", "b"), expected_pairs
    )
