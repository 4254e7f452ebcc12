"""Queries that apply each operator to the corpus tables in a directory, returning one row per input row.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    explode,
    expr,
    length,
    lit,
    sha2,
    transform,
)

from cohortlab.llm import bpe
from cohortlab.llm.decontamination import find_contained_items
from cohortlab.llm.extraction import fit_extractor, label_by_landmarks
from cohortlab.llm.near_duplicates import find_near_duplicates
from cohortlab.llm.pii import fit_pii, with_pattern_edits
from cohortlab.llm.pii_patterns import BASE_KINDS
from cohortlab.llm.quality import fit_quality
from cohortlab.llm.token_counts import apply_edits, add_token_counts
from cohortlab.llm.tokenizer import ByteTokenizer
from cohortlab.llm.toxicity import fit_toxicity
from cohortlab.llm.url_filter import apply_url_rules
from cohortlab.llm.vector_duplicates import find_vector_duplicates

QUALITY_CUTOFF = 0.3
TOXICITY_CUTOFF = 0.5
# URL filter rules for the crawl: (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def load_sql_definition(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for a query that has a definition in the ``sql`` directory."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _predictions(scored: DataFrame, cutoff: float, *extra_cols: str) -> DataFrame:
    predicted = (col("score") >= cutoff).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = fit_extractor(label_by_landmarks(pages)).extract(pages)
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def redacted_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after redacting emails, IP addresses, card and phone numbers."""
    tokenizer = ByteTokenizer(spark, tokenizer_file)
    with_counts = add_token_counts(
        with_pattern_edits(read_table(spark, data_dir, "documents")), tokenizer
    )
    redacted = apply_edits(
        with_counts.withColumn("n_before", col("n_tokens")), tokenizer
    )
    return redacted.selectExpr(
        "doc_id",
        "n_before AS n_tokens",
        "size(edits) AS n_edits",
        "n_tokens AS n_tokens_redacted",
        "reencoded_chars",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by ``SITE_RULES``, falling back to the blocklist's ``url`` column if no rule matches."""
    rules = spark.range(1).select(
        explode(lit([list(rule) for rule in SITE_RULES])).alias("rule")
    )
    rules = rules.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules, blocklist)


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    tokenizer = ByteTokenizer(spark, tokenizer_file)
    return bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    return _predictions(model.score(documents), TOXICITY_CUTOFF, "passages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive labels; negative labels aren't used."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, training_labels(spark, data_dir).filter("quality = 1")
    )
    return _predictions(model.score(documents), QUALITY_CUTOFF)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contained_items(
        documents, read_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    matches = matches.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    doc_stats = (
        documents.select("doc_id")
        .join(matches, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return doc_stats.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the strict pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    documents = read_table(spark, data_dir, "documents")
    with_spans = (
        fit_pii(documents)
        .find(documents)
        .withColumn("base", expr("filter(spans, x -> NOT x.learned)"))
    )
    return with_spans.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(base, x -> x.kind = '{kind}'))) AS n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(col("base")), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings linked by a cosine similarity of at least 0.93."""
    return find_vector_duplicates(
        read_table(spark, data_dir, "embeddings"), label_col="label", threshold=0.93
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by sharing at least 85% of their three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )
