"""Exact similarity joins on text. Signatures prune candidate pairs without introducing false negatives."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.skew import target_parallelism
from cohortlab.storage.scratch import materialize

MAX_DIRECT_COMPARISONS = 200
LONG_TEXT_LENGTH = 64
HIGH_SIMILARITY_THRESHOLD = 0.75
BAND_RATIO = 1.1
ROUNDING_TOLERANCE = 1e-9


def _deletion_signatures(text: Column, max_edits: int) -> Column:
    """Hash every variant of the text with up to ``max_edits`` deletions. Strings within that distance share a hash."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, 1)
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = flatten(transform(variants, delete_one_char))
    return array_distinct(transform(variants, lambda variant: xxhash64(variant)))


def _segment_signatures(text_col: str, max_edits: int) -> Column:
    """Hash a reference string's ``max_edits + 1`` segments, or all candidate segments of a query (``is_wanted``).

    After ``max_edits`` edits, at least one segment is intact and has shifted by at most ``max_edits``
    positions (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    shifts = (
        f"sequence(-int(is_wanted) * {max_edits:d}, int(is_wanted) * {max_edits:d})"
    )
    size = f"int((length({text_col}) + longer) div {max_edits + 1:d})"
    segment = f"xxhash64(length({text_col}) + longer, part, substring({text_col}, 1 + part * {size} + moved, {size}))"
    segments = f"flatten(transform(sequence(0, {max_edits:d}), part -> transform({shifts}, moved -> {segment})))"
    return expr(f"array_distinct(flatten(transform({shifts}, longer -> {segments})))")


def edit_distance_join(
    queries: DataFrame,
    references: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    max_direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Pair each distinct query string with every reference ``candidate`` in its block 1 to ``max_edits`` edits away.

    Blocks with few strings on either side are compared pairwise, at a cost of at most
    ``max_direct_comparisons`` per string. Larger blocks are joined on deletion signatures. These are too
    expensive for the occasional long string, which uses segment signatures instead.
    """
    texts = materialize(
        queries.selectExpr(*blocking_keys, text_col, "true AS is_wanted")
        .union(references.selectExpr(*blocking_keys, text_col, "false AS is_wanted"))
        .dropna()
        .distinct()
    )
    block_sizes = (
        texts.groupBy(*blocking_keys)
        .agg(
            expr("least(count_if(is_wanted), count_if(NOT is_wanted)) AS smaller_side")
        )
        .filter("smaller_side > 0")
    )
    length = F.length(text_col)
    empty_array = array()
    signatures = when(
        col("smaller_side") <= max_direct_comparisons, expr("array(0L)")
    ).otherwise(
        concat(
            when(
                length <= LONG_TEXT_LENGTH + max_edits,
                _deletion_signatures(col(text_col), max_edits),
            ).otherwise(empty_array),
            when(
                length > LONG_TEXT_LENGTH, _segment_signatures(text_col, max_edits)
            ).otherwise(empty_array),
        )
    )
    # Repartition by text first, so that signature generation for a large block is distributed across all tasks.
    blocked_texts = materialize(
        null_safe_join(texts, block_sizes).repartition(
            target_parallelism(texts.sparkSession), text_col
        )
    )
    text_signatures = blocked_texts.select(
        *blocking_keys, text_col, "is_wanted", explode(signatures).alias("signature")
    )
    candidates = text_signatures.filter("NOT is_wanted").selectExpr(
        *blocking_keys, "signature", f"{text_col} AS candidate"
    )
    return (
        text_signatures.filter("is_wanted")
        .join(candidates.hint("merge"), ["signature", *blocking_keys])
        .select(
            *blocking_keys,
            text_col,
            "candidate",
            levenshtein(text_col, "candidate", max_edits).alias("edits"),
        )
        .filter("edits > 0")
        .distinct()
    )


def build_trigram_sets(names: DataFrame) -> DataFrame:
    """Return each ``name`` with its trigrams (``grams``), by ascending reference frequency, and a ``parity`` bitmap.

    Each trigram flips one bit of ``parity``. The Hamming distance between two bitmaps is a lower bound on
    the number of differing trigrams, which prunes most pairs cheaply (Sandes et al., "Bitmap Filter", 2020).
    """
    num_partitions = target_parallelism(names.sparkSession)
    trigrams = (
        names.repartition(num_partitions, "name")
        .withColumn("folded", lower("name"))
        .filter("length(folded) >= 3")
        .selectExpr(
            "name",
            "is_known",
            "explode(array_distinct(transform(sequence(1, length(folded) - 2), i -> substring(folded, i, 3)))) AS gram",
        )
    )
    frequencies = trigrams.groupBy("gram").agg(count_if("is_known").alias("frequency"))
    packed_trigram = " | ".join(
        f"shiftleft(bigint(ascii(substring(gram, {i + 1}, 1))), {21 * i})"
        for i in range(3)
    )
    return (
        null_safe_join(trigrams, frequencies)
        .repartition(num_partitions, "name")
        .groupBy("name", "is_known")
        .agg(
            expr(
                f"sort_array(collect_list(struct(frequency, {packed_trigram} AS code))).code AS grams"
            ),
            expr("bit_xor(shiftleft(1L, pmod(hash(gram), 64))) AS parity"),
        )
    )


def _prefix_signatures(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Hash every pair of a set's rarest trigrams, for each size band that could contain a match.

    Sets that share ``needed`` trigrams share two of their first ``n - needed + 2`` (Wang, Li and Feng, "Can we beat
    the prefix filtering?", 2012). When an overlap of one may be enough, each trigram is also paired with itself.
    """

    def band_sql(size: str) -> str:
        return f"int(log({BAND_RATIO}D, greatest({size}, 1)))"

    match_bands = (
        f"sequence({band_sql(f'n * {threshold}D')}, {band_sql(f'n / {threshold}D')})"
    )
    min_match_size = f"greatest(pow({BAND_RATIO}D, partner_band), n * {threshold}D)"
    return (
        trigram_sets.selectExpr(
            "name",
            "grams",
            "parity",
            "size(grams) AS n",
            f"{band_sql('size(grams)')} AS band",
        )
        .withColumn("partner_band", explode(expr(match_bands)))
        .withColumn(
            "needed",
            expr(f"int(ceil((n + {min_match_size}) * {threshold / (1 + threshold)}D))"),
        )
        .selectExpr("*", "posexplode(slice(grams, 1, n - needed + 2)) AS (place, gram)")
        .selectExpr("*", "explode(slice(grams, 1, place + int(needed <= 1))) AS rarer")
        .selectExpr(
            "name",
            "n",
            "parity",
            "band",
            "partner_band",
            "xxhash64(rarer, gram) AS pair",
        )
    )


def join_on_signatures(
    queries: DataFrame, references: DataFrame, threshold: float
) -> DataFrame:
    """Join trigram sets on shared signatures. Every ``name`` and ``match`` pair meeting the threshold is included."""
    candidates = _prefix_signatures(references, threshold).toDF(
        "match", "match_n", "match_parity", "partner_band", "band", "pair"
    )
    return _prefix_signatures(queries, threshold).join(
        candidates.hint("merge"), ["pair", "band", "partner_band"]
    )


def _best_matches_at_threshold(
    queries: DataFrame, references: DataFrame, threshold: float
) -> DataFrame:
    relaxed_threshold = threshold - ROUNDING_TOLERANCE
    max_overlap = "(n + match_n - bit_count(parity ^ match_parity)) div 2"
    return (
        join_on_signatures(queries, references, relaxed_threshold)
        .filter(
            f"{max_overlap} >= (n + match_n) * {relaxed_threshold / (1 + relaxed_threshold)}D"
        )
        .select("name", "match", "n", "match_n")
        .distinct()
        .join(queries.select("name", "grams"), "name")
        .join(references.selectExpr("name AS match", "grams AS match_grams"), "match")
        .withColumn("shared", expr("size(array_intersect(grams, match_grams))"))
        .withColumn("similarity", expr("shared / (n + match_n - shared)"))
        .filter(col("similarity") >= threshold)
        .groupBy("name")
        .agg(
            expr("min_by(match, struct(-similarity, match)) AS match"),
            expr("max(similarity) AS similarity"),
        )
    )


def find_best_matches(
    queries: DataFrame, references: DataFrame, threshold: float
) -> DataFrame:
    """Return the best reference ``match`` for each query ``name``, if its ``similarity`` is at least ``threshold``.

    Both inputs have a single column of names. Similarity is the Jaccard index of the lowercase trigram sets;
    ties go to the name that sorts first. A high threshold is much cheaper to search, so that pass runs
    first, and only the unmatched names are searched at the lower threshold.
    """
    if not ROUNDING_TOLERANCE < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    names = queries.withColumn("is_known", lit(False)).union(
        references.withColumn("is_known", lit(True))
    )
    trigram_sets = materialize(
        build_trigram_sets(names.toDF("name", "is_known").distinct())
    )
    unmatched = trigram_sets.filter("NOT is_known")
    matches = []
    if threshold < HIGH_SIMILARITY_THRESHOLD:
        matches.append(
            materialize(
                _best_matches_at_threshold(
                    unmatched,
                    trigram_sets.filter("is_known"),
                    HIGH_SIMILARITY_THRESHOLD,
                )
            )
        )
        unmatched = unmatched.join(matches[0], "name", "left_anti")
    return reduce(
        DataFrame.union,
        [
            *matches,
            _best_matches_at_threshold(
                unmatched, trigram_sets.filter("is_known"), threshold
            ),
        ],
    )
