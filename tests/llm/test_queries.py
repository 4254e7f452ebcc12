"""Validate the queries on the sample tables against reference SQL, the tokenizers library and held-out labels."""

import hashlib
import html
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import queries
from cohortlab.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from tests.llm.test_pii import reference_spans
from tests.support import assert_same_rows, assert_scalable_plan, recorded_plans


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "benchmark_contamination",
        "embedding_components",
        "document_components",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection, recorded_plans(spark) as plans:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        result_df = getattr(queries, name)(spark, small_dir)
        assert_same_rows(
            result_df,
            connection.sql(queries.load_sql_definition(name)).to_arrow_table(),
        )
    assert_scalable_plan(result_df, plans)


def test_page_texts_match_article_content(spark, small_dir):
    expected = []
    for page_id, page in column_by_id(small_dir, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, small_dir).select("page_id", "text", "n_chars"),
        expected,
    )


def test_token_queries_match_reference_tokenizer(spark, small_dir):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    digests, counts = [], []
    for doc_id, text in column_by_id(small_dir, "documents", "text").items():
        ids = reference.encode(text).ids
        spans = sorted(reference_spans(text), key=lambda span: -span[1])
        digests.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
        for kind, start, end in spans:
            text = f"{text[:start]}[{kind.upper()}]{text[end:]}"
        counts.append(
            (
                doc_id,
                len(ids),
                len(spans),
                len(reference.encode(text) if spans else ids),
            )
        )
    assert_same_rows(queries.token_digests(spark, small_dir), digests)
    assert_same_rows(
        queries.redacted_token_counts(spark, small_dir).drop("reencoded_chars"), counts
    )


def test_personal_data_includes_every_pattern_match(spark, small_dir):
    texts = column_by_id(small_dir, "documents", "text")
    for row in queries.personal_data(spark, small_dir).collect():
        text = texts.pop(row.doc_id)
        spans = [
            ":".join(map(str, span))
            for span in sorted(reference_spans(text), key=lambda span: span[1])
        ]
        counts = tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row[1:6] == (*counts, sha256(",".join(spans))) and set(spans) <= set(
            row.spans.split(",")
        )
        assert re.search("[0-9]", text) or not row.spans
    assert not texts


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.9),
        (queries.quality_scores, "quality", 0, 0.97),
    ],
)
def test_classifiers_meet_minimum_f1_on_held_out_documents(
    spark, data_root, query, label, rare, least_f1
):
    data_dir = str(data_root / "sf0.1")
    labels = column_by_id(data_dir, "labels", label)
    rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    predicted_ids = {row.doc_id for row in held_out if row.predicted == rare}
    expected_ids = {row.doc_id for row in held_out if labels[row.doc_id] == rare}
    assert (
        2 * len(predicted_ids & expected_ids) / (len(predicted_ids) + len(expected_ids))
        >= least_f1
    )


def test_training_labels_exclude_held_out_documents(spark, small_dir):
    assert all(
        zlib.crc32(b"%d" % row.doc_id) % 5
        for row in queries.training_labels(spark, small_dir).collect()
    )
