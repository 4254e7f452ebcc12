"""End-to-end pipeline tests on a corpus seeded with cases for each stage. The email address is synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from cohortlab.storage.outputs import OutputStore
from tests.llm.corpus import documents, mutate_text, prose
from tests.llm.test_classifiers import junk
from tests.support import assert_same_rows

BENCHMARK_ITEM = prose(5_000, 25)


def make_documents_with_length(spark, rows: list[tuple]):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    make_documents_with_length(spark, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.range(0, 300, 2).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = [
        *enumerate(map(prose, range(300))),
        (None, prose(300)),
        (301, prose(301, 8_000)),
    ]
    low_quality = [
        *((400 + seed, junk(seed)) for seed in range(60)),
        (470, None),
        (471, ""),
    ]
    duplicates = [clean[1], (500, prose(2)), (501, mutate_text(prose(3), 1, 1))]
    contaminated = [(600, f"{prose(600)} {BENCHMARK_ITEM} {prose(601)}")]
    pii, redacted = (
        [(700, f"{prose(700, 200)} {email} {prose(701)}")]
        for email in ("jo@example.org", "[EMAIL]")
    )
    data_dir = write_corpus(
        spark, tmp_path / "in", clean + low_quality + duplicates + contaminated + pii
    )

    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    expected = [
        clean + duplicates + contaminated + pii,
        clean + contaminated + pii,
        clean + pii,
        clean + redacted,
    ]
    for (name, _), rows in zip(corpus_pipeline.STAGES, expected):
        assert_same_rows(
            OutputStore(spark, tmp_path / "out").table(name).read(),
            make_documents_with_length(spark, rows),
        )
    assert_same_rows(
        tokens_df.filter("n_tokens > 0").select("doc_id", "text"), clean + redacted
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, None)]])
def test_every_stage_handles_empty_tables_and_null_texts(spark, tmp_path, rows):
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(rows)] * 4]
