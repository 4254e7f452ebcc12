"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so fixed-length signatures would miss it.
Instead, a set's signature consists of its smallest shingle hashes, up to a cutoff that depends on item size:

1. Items are partitioned by shingle count, in powers of two.
2. A document that meets the containment threshold lacks at most ``slack`` of an item's shingles, so it has one of
   the ``slack + 1`` smallest hashes. Each partition's *ceiling* is the lowest hash value that covers these for all
   its items. The signatures of those items, and of documents compared with them, are the hashes up to the ceiling.
3. A document is compared only with partitions whose items it is long enough to match. It becomes a candidate for
   an item if at most ``slack`` values of the item's signature are missing from its own. This has no false negatives.
4. Candidates are verified by exact shingle comparison.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    col,
    count_distinct,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlab.llm.batches import text_or_empty
from cohortlab.llm.bloom import bloom_filtered_join
from cohortlab.llm.groups import SaltedGroups
from cohortlab.operators.joins import broadcast_if_few_rows
from cohortlab.storage.scratch import materialize

WORD = r"[\p{L}\p{N}\p{M}]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once so the optimizer can't recompute it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD), 0)


def _shingles(width: Column) -> Column:
    def build_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, greatest(F.size(words) - width + 1, lit(0)))
        return transform(
            start_words,
            lambda _, index: array_join(F.slice(words, index + 1, width), " "),
        )

    return _let(_words(), build_shingles)


def _partition_items_by_size(
    items: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each item's shingles, sorted hashes, minimum overlap (``needed``) and size ``partition``."""
    with_width = (
        items.distinct()
        .withColumn("width", least(F.size(_words()), lit(width)))
        .filter("width > 0")
    )
    min_overlap = f"(size(shingles) * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator}"
    return with_width.withColumn(
        "shingles", array_distinct(_shingles(col("width")))
    ).selectExpr(
        "item_id",
        "xxhash64(item_id, text) AS item",
        "width",
        "shingles",
        "array_sort(transform(shingles, shingle -> xxhash64(split(shingle, ' ')))) AS hashes",
        f"{min_overlap} AS needed",
        "int(log2(size(shingles))) AS partition",
    )


def _signatures(documents: DataFrame, partitions: list[Row]) -> DataFrame:
    """Return each document's shingle hashes up to the highest ceiling of the partitions it is long enough to match."""

    def hash_shingles(words: Column, width: int) -> Column:
        def hash_shingle_at(word: Column, index: Column) -> Column:
            return xxhash64(
                word, *(get(words, index + offset) for offset in range(1, width))
            )

        size = greatest(F.size(words) - width + 1, lit(0))
        ceilings = (
            when(size >= row.least_needed, lit(row.ceiling))
            for row in partitions
            if row.width == width
        )
        ceiling = array_max(array(*ceilings)).cast("long")
        return struct(
            ceiling.alias("ceiling"),
            size.alias("size"),
            transform(words, hash_shingle_at).alias("hashes"),
        )

    widths = sorted({partition.width for partition in partitions}) or [1]
    hash_sets = _let(
        _words(),
        lambda words: array(*(hash_shingles(words, width) for width in widths)),
    )
    hashes = documents.select("id", inline(hash_sets)).selectExpr(
        "*", "posexplode(hashes) AS (place, minimum)"
    )
    return hashes.filter("place < size AND minimum <= ceiling").select("id", "minimum")


def candidate_pairs(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return the (``id``, ``item``) pairs that could meet the containment threshold, based on their signatures."""
    hash_cutoff = expr("hashes[size(hashes) - needed]")
    partitions = items.groupBy("width", "partition").agg(
        F.max(hash_cutoff).alias("ceiling"), F.min("needed").alias("least_needed")
    )
    # Safe to broadcast and collect: at most 31 power-of-two partitions, plus one for each shorter shingle width.
    item_signatures = items.join(
        broadcast(partitions), ["width", "partition"]
    ).selectExpr(
        "item",
        "size(hashes) - needed AS slack",
        "array_distinct(filter(hashes, x -> x <= ceiling)) AS signature",
    )
    index = item_signatures.selectExpr(
        "explode(signature) AS minimum",
        "item",
        "size(signature) - slack AS least_matches",
    )
    doc_signatures = _signatures(documents, partitions.collect())
    matches = bloom_filtered_join(
        doc_signatures, materialize(index), "minimum"
    ).groupBy("id", "item", "least_matches")
    match_counts = matches.agg(count_distinct("minimum").alias("matches"))
    return match_counts.filter("matches >= least_matches").select("id", "item")


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the document id, ``item_id`` and ``containment`` of each pair with containment of at least ``threshold``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Containment is the fraction of the item's distinct
    ``width``-word shingles that occur anywhere in the document, ignoring case and punctuation. An item shorter than
    ``width`` words must appear in full.

    Documents and items whose text is null or has no words never match, and documents with a null id are skipped.
    Duplicate rows and ids are deduplicated to one row per pair, keeping the highest containment. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    documents = documents.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    items = benchmark.select("item_id", text_or_empty("text").alias("text"))
    items = materialize(
        _partition_items_by_size(
            items, width, Fraction(threshold).limit_denominator(10**6)
        )
    )
    candidates = materialize(candidate_pairs(documents, items))

    candidate_docs = bloom_filtered_join(
        documents, candidates.select("id").distinct(), "id", "left_semi"
    )
    item_groups = SaltedGroups(candidates, ["item"], "id")
    candidate_items = item_groups.members(item_groups.summary().join(items, "item"))
    overlap = F.size(array_intersect(_shingles(col("width")), "shingles"))
    containment = _let(
        overlap, lambda count: when(count >= col("needed"), count / F.size("shingles"))
    )
    pairs = candidate_docs.join(candidate_items, "id").groupBy(
        col("id").alias(id_col), "item_id"
    )
    return pairs.agg(F.max(containment).alias("containment")).filter(
        "containment IS NOT NULL"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Drop documents whose id is flagged by ``find_contained_items``, preserving all columns."""
    matches = find_contained_items(documents, benchmark, id_col, text_col, **options)
    contaminated_ids = broadcast_if_few_rows(
        materialize(matches.select(id_col).distinct())
    )
    return documents.join(contaminated_ids, id_col, "left_anti").to(documents.schema)
