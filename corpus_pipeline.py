"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT

``INPUT`` contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Each stage reads the full
persisted output of the previous stage. All stages except the last preserve their input columns, regardless of
column names, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from cohortlab import build_session
from cohortlab.llm import bpe
from cohortlab.llm.decontamination import drop_contaminated
from cohortlab.llm.near_duplicates import drop_near_duplicates
from cohortlab.llm.pii import fit_pii
from cohortlab.llm.quality import fit_quality
from cohortlab.llm.queries import QUALITY_CUTOFF, read_table, training_labels
from cohortlab.llm.tokenizer import ByteTokenizer
from cohortlab.storage.outputs import OutputStore


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score at or above the cutoff. Texts that are null or have no words are dropped."""
    model = fit_quality(docs, training_labels(spark, sf_dir).filter("quality = 1"))
    scored = model.score(docs.select(struct("*").alias("document"), "text"))
    return scored.filter(col("score") >= QUALITY_CUTOFF).select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (80% Jaccard similarity on five-word shingles).

    Rows with a null id, null text or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents containing at least 80% of a benchmark item. Rows with a null id or text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII, including null texts, are unchanged."""
    redacted = fit_pii(docs).redact(docs.select(struct("*").alias("document"), "text"))
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = expr(
            "if(text <=> document.text, document.n_chars, length(text))"
        )
    return redacted.select(
        *(updates.get(name, col("document")[name]).alias(name) for name in docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded ``text`` (empty for null text) for each row."""
    encoded = bpe.encode(docs, ByteTokenizer(spark), round_trip=True)
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "decoded AS text"
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``output_dir`` or the shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    store = OutputStore(spark, output_dir)
    for name, stage in STAGES:
        docs = spark.read.parquet(
            *store.table(name).replace(stage(spark, docs, sf_dir)).folders
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with the source tables")
    parser.add_argument("output_dir", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output_dir)
    print(
        "{} documents, {} tokens".format(
            *tokens.selectExpr("count(*)", "coalesce(sum(n_tokens), 0)").first()
        )
    )
