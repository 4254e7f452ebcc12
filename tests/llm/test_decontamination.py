import re

import pytest

from cohortlab.llm.decontamination import find_contained_items, drop_contaminated
from tests.llm.corpus import documents, mutate_text, prose, with_conflicting_columns
from tests.support import assert_same_rows, recorded_plans


def benchmark(spark, rows: list):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string").coalesce(1)
    )


def containment(item: str, text: str) -> float:
    item_words, doc_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (item, text)
    )
    n = min(len(item_words), 5)
    item_ngrams, doc_ngrams = (
        {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        for words in (item_words, doc_words)
    )
    return len(item_ngrams & doc_ngrams) / len(item_ngrams)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_containment_matches_brute_force_without_python_udfs(spark, threshold):
    items = [
        prose(seed, num_words)
        for seed, num_words in enumerate([3, 5, 6, 9, 14, 14, 24, 40, 70, 150, 600])
    ]
    texts = [
        prose(99, 40_000) + " " + items[4].upper().replace(" ", "!! "),
        items[4].rsplit(" ", 2)[0],
    ]
    for seed in range(150):
        leak = mutate_text(items[seed % len(items)], seed, seed % 4)
        texts.append(
            f"{prose(100 + seed, seed * 5)} {leak} {leak if seed % 5 else ''} {prose(400 + seed, seed % 9)}"
        )
    scores = [
        (i, j, containment(item, text))
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    ]
    assert (1, 4, 0.8) in scores and any(0 < score < threshold for *_, score in scores)

    with recorded_plans(spark) as plans:
        matches_df = find_contained_items(
            documents(spark, texts),
            benchmark(spark, list(enumerate(items))),
            threshold=threshold,
        )
        assert_same_rows(
            matches_df.checkpoint(), [row for row in scores if row[2] >= threshold]
        )
    assert len(plans) > 3 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_handles_null_empty_and_duplicate_rows(spark):
    item = prose(1, 20)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    clean = [(1, None), (2, ""), (3, "?!"), (None, item)]
    docs = documents(spark, [*clean, (4, item), (4, item)])
    assert_same_rows(
        find_contained_items(docs, benchmark_df), [(4, 1, 1.0), (4, None, 1.0)]
    )
    assert_same_rows(drop_contaminated(docs, benchmark_df), documents(spark, clean))


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a b c")]), (["a b c"], [])])
def test_empty_input_returns_no_matches(spark, texts, items):
    assert (
        find_contained_items(documents(spark, texts), benchmark(spark, items)).collect()
        == []
    )
