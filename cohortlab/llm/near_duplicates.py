"""Near-duplicate document detection with HyperMinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are reduced to one representative, so exact duplicates are never compared.
2. Representatives that match in a band share an LSH bucket. Buckets with the same minimum id are merged into a
   candidate group (the ``circle`` column), so a cluster of near-duplicates is shuffled a few times, not once per band.
3. Each group is split into blocks of bounded size. Within a block, pairs that share a band are filtered by
   estimated similarity, then verified on their full shingle sets. Only a spanning forest is emitted.
4. In a multi-block group, a few pivots are replicated to every block and connect most members into a core component,
   whose internal pairs need no comparison. Other members with too many unique shingles provably cannot match and
   are pruned; the rest are compared with every block, one tile (pair of blocks) at a time. Bucket size is not capped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    struct,
    when,
)

from cohortlab.llm.batches import (
    add_arrow_columns,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    text_or_empty,
)
from cohortlab.llm.bloom import bloom_filtered_join
from cohortlab.llm.groups import SaltedGroups
from cohortlab.llm.hyperminhash import (
    BUCKETS,
    REGISTER_DTYPE,
    Banding,
    estimate_jaccard,
    sketch,
    leading_zero_probabilities,
)
from cohortlab.llm.words import Words
from cohortlab.operators.components import connected_components
from cohortlab.operators.joins import broadcast_if_few_rows
from cohortlab.operators.skew import target_parallelism
from cohortlab.storage.scratch import materialize

BLOCK_DOCUMENTS = 1024
SHINGLES_PER_DOCUMENT = 512
PIVOTS = 16


@dataclass(frozen=True)
class Matcher:
    """Executor-side logic for sketching texts and finding connected components within a tile."""

    width: int
    threshold: Fraction
    banding: Banding

    def sets(self, texts: pa.Array, exact: bool = False) -> list[np.ndarray]:
        return Words.split(pc.ascii_lower(texts)).shingle_sets(self.width, exact)

    def with_sketches(self, df: DataFrame) -> DataFrame:
        def compute_sketches(texts: pa.Array):
            shingle_sets = self.sets(texts)
            registers = sketch(shingle_sets).view(np.uint8)
            packed = from_byte_buffer(
                registers.ravel(),
                np.arange(len(shingle_sets) + 1) * registers.shape[1],
                pa.binary(),
            )
            return (
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                packed,
            )

        return add_arrow_columns(
            df,
            compute_sketches,
            "n_shingles long, digest binary, registers binary",
            "text",
        )

    def with_shingles(self, df: DataFrame) -> DataFrame:
        def compute_shingles(texts: pa.Array):
            return [[shingles.view(np.int64) for shingles in self.sets(texts)]]

        return add_arrow_columns(df, compute_shingles, "shingles array<long>", "text")

    def reaches(self, overlap, total_size):
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            total_size - overlap
        )

    def join_up(self, tile: pa.Table) -> pa.Table:
        """Set each row's ``root`` to the first member of its connected component.

        Input rows that share a ``root`` are already known to be connected.
        """
        tile = tile.sort_by([("pivot", "descending"), ("id", "ascending")])
        registers = (
            to_byte_buffer(tile["registers"].combine_chunks())[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, BUCKETS)
        )
        shingle_sets = self.sets(tile["text"].combine_chunks(), exact=True)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        doc_freq = np.bincount(np.concatenate(shingle_sets))
        shingle_sets = [shingles[doc_freq[shingles] > 1] for shingles in shingle_sets]
        shared_counts = np.array([len(shingles) for shingles in shingle_sets])
        band_keys = self.banding.keys(registers)
        zero_probs = leading_zero_probabilities(sizes)
        in_query = np.zeros(len(doc_freq), bool)
        root = pc.index_in(tile["root"], value_set=tile["root"]).to_numpy().copy()

        for i in range(len(shingle_sets) - 1):
            candidates = i + np.flatnonzero(root[i:] != root[i])
            candidates = candidates[
                self.reaches(
                    np.minimum(shared_counts[i], shared_counts[candidates]),
                    sizes[i] + sizes[candidates],
                )
            ]
            candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
            estimates = estimate_jaccard(
                registers[i],
                registers[candidates],
                zero_probs[i],
                zero_probs[candidates],
            )
            candidates = candidates[estimates >= self.banding.least_estimate]
            if len(candidates):
                in_query[shingle_sets[i]] = True
                hits = in_query[np.concatenate([shingle_sets[j] for j in candidates])]
                in_query[shingle_sets[i]] = False
                overlaps = np.add.reduceat(
                    hits,
                    lengths_to_offsets(shared_counts[candidates])[:-1],
                    dtype=np.int64,
                )
                matched_roots = root[
                    np.append(
                        candidates[
                            self.reaches(overlaps, sizes[i] + sizes[candidates])
                        ],
                        i,
                    )
                ]
                root[np.isin(root, matched_roots)] = matched_roots.min()
        return tile.select(["circle", "blocks", "id", "n_shingles"]).append_column(
            "root", tile["id"].take(root)
        )


def _build_spanning_forests(
    assignments: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Join texts and sketches to their tile assignments and build a spanning forest for each tile."""
    tile_rows = assignments.join(texts.select("id", "text", "registers"), "id")
    schema = tile_rows.select(
        "circle", "blocks", "id", "n_shingles", "root"
    ).schema.toNullable()
    tiles = tile_rows.repartition(
        target_parallelism(assignments.sparkSession), "circle", "tile"
    ).groupBy("circle", "tile")
    return tiles.applyInArrow(lambda tile: matcher.join_up(tile), schema)


def _block_count(block_documents: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks a group needs, counting a long document as several."""
    weight = ceil(col("n_shingles") / SHINGLES_PER_DOCUMENT)
    return ceil(
        F.sum(weight if condition is None else when(condition, weight).otherwise(0))
        / block_documents
    )


def _build_candidate_groups(
    representatives: DataFrame, banding: Banding, block_documents: int
) -> DataFrame:
    """Return the members of each candidate group, with the group's ``size`` and number of ``blocks``."""
    band_bytes = banding.rows * REGISTER_DTYPE.itemsize
    band_hashes = ", ".join(
        f"xxhash64({i}, substring(registers, {1 + i * band_bytes}, {band_bytes}))"
        for i in range(banding.bands)
    )
    buckets = SaltedGroups(
        representatives.selectExpr(
            "id", "n_shingles", f"explode(array({band_hashes})) AS bucket"
        ),
        ["bucket"],
        "id",
    )
    shared_buckets = buckets.summary(circle=F.min("id"), size=count("*")).filter(
        "size > 1"
    )
    groups = SaltedGroups(
        buckets.members(shared_buckets).select("circle", "id", "n_shingles").distinct(),
        ["circle"],
        "id",
    )
    return groups.members(
        groups.summary(size=count("*"), blocks=_block_count(block_documents))
    )


def _assign_within_block_tiles(members: DataFrame) -> DataFrame:
    with_pivots = members.withColumns(
        {"pivot": expr(f"pmod(xxhash64(id), size) < {PIVOTS}"), "root": col("id")}
    )
    tiles = expr(
        "if(pivot, sequence(0, blocks - 1), array(pmod(xxhash64(circle, id), blocks)))"
    )
    return with_pivots.withColumn("tile", explode(tiles))


def _prune_unmatchable_texts(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Drop texts that share too few shingles with all other texts combined to meet the threshold."""
    shingles = matcher.with_shingles(texts).select(
        "id", "n_shingles", explode("shingles").alias("shingle")
    )
    doc_freq = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("id").alias("id")
    )
    unique_counts = (
        doc_freq.filter("holders = 1").groupBy("id").agg(count("*").alias("own"))
    )
    sizes = texts.groupBy("id").agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
    )
    shared_count = col("total") - col("own")
    unmatchable = unique_counts.join(sizes, "id").filter(
        ~matcher.reaches(shared_count, shared_count + col("least"))
    )
    return texts.join(unmatchable, "id", "left_anti")


def _assign_cross_block_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Assign tiles that pair each block outside a group's core (largest component) with every block in the group."""
    component_sizes = members.groupBy("circle", "root").count()
    cores = component_sizes.groupBy("circle").agg(
        F.max(struct("count", "root"))["root"].alias("core")
    )
    groups = SaltedGroups(members, ["circle"], "id")
    groups = SaltedGroups(
        groups.members(groups.summary().join(cores, "circle")), ["circle"], "id"
    )
    in_core = col("root") == col("core")
    block_counts = groups.summary(
        loose=_block_count(block_documents, ~in_core),
        firm=_block_count(block_documents, in_core),
    )
    assignments = groups.members(block_counts).selectExpr(
        "*",
        "false AS pivot",
        "loose + firm AS blocks",
        "if(root = core, loose + pmod(xxhash64(id), firm), pmod(xxhash64(id), loose)) AS block",
    )
    partner_blocks = expr("sequence(0, if(root = core, loose, blocks) - 1)")
    block_pairs = assignments.filter("loose > 0").withColumn(
        "partner", explode(partner_blocks)
    )
    return block_pairs.withColumn(
        "tile", expr("least(block, partner) * blocks + greatest(block, partner)")
    )


def _find_duplicate_edges(
    documents: DataFrame,
    representatives: DataFrame,
    matcher: Matcher,
    block_documents: int,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full set of matching pairs."""
    members = materialize(
        _build_candidate_groups(representatives, matcher.banding, block_documents)
    )
    texts = bloom_filtered_join(
        documents, members.select("id").distinct(), "id", "left_semi"
    ).distinct()
    texts = materialize(matcher.with_sketches(texts))
    forest = materialize(
        _build_spanning_forests(_assign_within_block_tiles(members), texts, matcher)
    )
    multi_block = forest.filter("blocks > 1")
    if not multi_block.isEmpty():
        texts = materialize(
            _prune_unmatchable_texts(
                texts.join(multi_block, "id", "left_semi"), matcher
            )
        )
        multi_block = multi_block.join(texts, "id", "left_semi").groupBy(
            "id", "circle", "n_shingles"
        )
        multi_block = materialize(multi_block.agg(F.min("root").alias("root")))
        forest = forest.unionByName(
            _build_spanning_forests(
                _assign_cross_block_tiles(multi_block, block_documents), texts, matcher
            )
        )
    return forest.filter("id <> root").selectExpr("id AS a", "root AS b")


def find_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents match if their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``threshold`` (inclusive). ``component_id`` is the minimum id in
    the row's connected component of matches. There are no false positives. The false negative rate is ``miss_rate``
    exactly at the threshold and much lower for more similar pairs.

    A text with fewer than ``width`` words is one shingle. A null or blank text has no shingles and never matches.
    A row with a null id never matches either, and is kept with a null component. Texts are never truncated. Rows
    with the same id are all returned, in one component. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    matcher = Matcher(
        width,
        Fraction(threshold).limit_denominator(10**6),
        Banding.tuned(threshold, miss_rate),
    )
    documents = documents.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sketches = materialize(matcher.with_sketches(documents).drop("text"))
    dedup_key = when(col("id").isNotNull() & (col("n_shingles") > 0), col("digest"))
    digest_groups = SaltedGroups(
        sketches.withColumn("digest", dedup_key), ["digest"], "id"
    )
    representatives = digest_groups.summary(
        id=F.min("id"), n_shingles=first("n_shingles"), registers=first("registers")
    )
    representatives = materialize(representatives.filter("digest IS NOT NULL"))

    components = connected_components(
        _find_duplicate_edges(documents, representatives, matcher, block_documents)
    )
    with_components = representatives.join(components, col("id") == col("node"), "left")
    clustered = digest_groups.members(
        with_components.select(
            "digest", "salt", coalesce("component", "id").alias("component")
        ),
        "left",
    )
    component = coalesce("component", "id")
    is_canonical = component.eqNullSafe(col("id"))
    return clustered.select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the minimum id in each ``find_near_duplicates`` component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    id_counts = (
        find_near_duplicates(documents, id_col, text_col, **options)
        .groupBy(id_col, "kept")
        .count()
    )
    affected = materialize(id_counts.filter("NOT kept OR count > 1"))
    unaffected = documents.join(
        broadcast_if_few_rows(affected.select(id_col)), id_col, "left_anti"
    )
    duplicate_id_rows = bloom_filtered_join(
        documents, affected.filter("kept").select(id_col), id_col, "left_semi"
    )
    return unaffected.unionByName(
        duplicate_id_rows.dropDuplicates([id_col, text_col])
    ).to(documents.schema)
