"""Near-duplicate embedding detection using the epsilon grid order join (Boehm, Braunmueller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``t`` are within distance ``epsilon = sqrt(2 - 2t)``, and
projecting onto the leading principal axes cannot increase that distance. Vectors are sorted by their cell
in an epsilon-wide grid on those axes, then self-joined: a pair of intervals is pruned if their bounding
boxes are more than epsilon apart, and is split otherwise. Spark prunes down to bounded-size blocks using
only the bounding boxes, and tasks continue the recursion within each remaining block pair. The result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    mode,
    monotonically_increasing_id,
    shiftright,
    size,
    when,
)

from cohortlab.llm.batches import add_arrow_columns, map_batches, to_python_strings
from cohortlab.llm.groups import SaltedGroups
from cohortlab.operators.components import connected_components
from cohortlab.operators.skew import target_parallelism
from cohortlab.storage.scratch import materialize

BLOCK_VALUES = 1 << 18
LEAF_VECTORS = 256
FAN_OUT_BITS = 4
ROUNDING_TOLERANCE = 1e-7
MEMBER_COLUMNS = ["id", "copies", "point", "vector"]


def _normalize_vectors(vectors: pa.Array, length: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad to ``length``. Resizing never increases pairwise distances."""
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    values = vectors.flatten().to_numpy().astype(float)
    row_idx = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[row_idx]
    col_idx = np.arange(len(values)) - offsets[row_idx]
    matrix = np.zeros((len(vectors), length))
    in_bounds = col_idx < length
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top ``num_axes`` principal axes of the unit vectors as columns, using the moments of all rows."""
    length = vectors.agg(mode("length", deterministic=True)).first()[0] or 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _normalize_vectors(batch["vector"], length)]
            )
            total += rows.T @ rows
        if total[0, 0]:
            yield pa.record_batch({"line": np.arange(length + 1), "sums": list(total)})

    def merge_moments(partials: pa.Table) -> pa.Table:
        sums = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table({"line": partials["line"][:1], "sums": [sums]})

    schema = "line long, sums array<double>"
    moments = np.zeros((length + 1, length + 1))
    partial_moments = vectors.select("vector").mapInArrow(
        compute_partial_moments, schema
    )
    for row_idx, sums in (
        partial_moments.groupBy("line").applyInArrow(merge_moments, schema).collect()
    ):
        moments[row_idx] = sums
    moments /= max(moments[0, 0], 1)
    return np.linalg.eigh(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]))[
        1
    ][:, ::-1][:, :num_axes]


def _build_sorted_blocks(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_values: int
) -> DataFrame:
    """Sort vectors in grid order and pack them into one row per block, with its position (``place``) and bounding box."""

    def project(column: pa.Array):
        points = _normalize_vectors(column, len(axes)) @ axes
        return list(points), list(np.floor(points / epsilon).astype(np.int64))

    def pack_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = batch["length"].to_numpy()
        points = np.stack(to_python_strings(batch["point"]))
        group_keys = np.stack(
            [batch["space"].dictionary_encode().indices.to_numpy(), lengths]
        )
        starts = []
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0)), len(batch)]
        ):
            num_blocks = min(
                end - start, math.ceil((end - start) * lengths[start] / block_values)
            )
            starts.extend(start + np.arange(num_blocks) * (end - start) // num_blocks)
        members = pa.ListArray.from_arrays(
            [*starts, len(batch)], batch.select(MEMBER_COLUMNS).to_struct_array()
        )
        bounds = (
            list(ufunc.reduceat(points, starts)) for ufunc in (np.minimum, np.maximum)
        )
        return pa.record_batch(
            [batch["space"].take(starts), lengths[starts], members, *bounds],
            names=schema.names,
        )

    sort_cols = ("space", "length", "cell", "point", "id")
    projected = add_arrow_columns(
        vectors, project, "point array<double>, cell array<long>", "vector"
    )
    ordered = (
        projected.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("cell")
    )
    block_exprs = (
        "space",
        "length",
        f"array(struct({', '.join(MEMBER_COLUMNS)})) AS members",
        "point AS low",
        "point AS high",
    )
    schema = projected.selectExpr(*block_exprs).schema.toNullable()
    packed = ordered.mapInArrow(
        lambda batches: map_batches(pack_blocks, batches), schema
    )
    # Checkpoint to keep the IDs stable. The upper 31 bits are the range partition ID and the lower 33 the row index in it.
    blocks = materialize(packed.withColumn("place", monotonically_increasing_id()))
    row_in_partition = col("place") % (1 << 33)
    stride = 1 + (blocks.agg(F.max(row_in_partition)).first()[0] or 0)
    return blocks.withColumn(
        "place", shiftright("place", 33) * stride + row_in_partition
    )


def _bounding_box_aggs(num_axes: int) -> list[Column]:
    return [
        array(*(F.min(col("low")[axis]) for axis in range(num_axes))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(num_axes))).alias("high"),
    ]


def find_nearby_block_pairs(
    boxes: DataFrame, num_axes: int, epsilon: float
) -> DataFrame:
    """Return block positions ``a <= b`` whose bounding boxes are within epsilon, splitting intervals top-down."""
    max_position = boxes.agg(F.max("place")).first()[0] or 0
    squared_gaps = (
        f"pow(greatest(0, a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}]), 2)"
        for i in range(num_axes)
    )
    within_epsilon = expr(" + ".join(squared_gaps)) <= epsilon**2
    pairs = boxes.selectExpr("space", "length", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, max(max_position.bit_length(), 1), FAN_OUT_BITS)):
        intervals = boxes.groupBy(
            "space", "length", shiftright("place", shift).alias("part")
        )
        intervals = intervals.agg(*_bounding_box_aggs(num_axes))
        for side in "ab":
            renamed = intervals.withColumnsRenamed(
                {"low": f"{side}_low", "high": f"{side}_high"}
            )
            split = pairs.join(
                renamed.withColumn(side, shiftright("part", FAN_OUT_BITS)),
                ["space", "length", side],
            )
            pairs = split.drop(side).withColumnRenamed("part", side)
        pairs = pairs.filter((col("a") <= col("b")) & within_epsilon).select(
            "space", "length", "a", "b"
        )
    return pairs


@dataclass
class Tile:
    """In-memory similarity join over one or two blocks, tracking link counts and connected components."""

    points: np.ndarray
    vectors: np.ndarray
    copies: np.ndarray
    threshold: float
    epsilon: float

    def __post_init__(self):
        # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
        self.vectors = np.ldexp(
            self.vectors, -np.frexp(np.abs(self.vectors).max(axis=1, keepdims=True))[1]
        )
        self.squares = (self.vectors * self.vectors).sum(axis=1)
        self.links, self.root = np.zeros(len(self.copies), np.int64), np.arange(
            len(self.copies)
        )

    def join(self, a: slice, b: slice) -> None:
        """Link each vector in interval ``a`` to similar vectors in ``b`` that follow it in sort order."""
        a_points = self.points[a]
        b_points = self.points[b]
        gap = np.maximum(
            0,
            np.maximum(
                a_points.min(axis=0) - b_points.max(axis=0),
                b_points.min(axis=0) - a_points.max(axis=0),
            ),
        )
        if a.start >= b.stop or gap @ gap > self.epsilon**2:
            return
        if len(a_points) > max(LEAF_VECTORS, len(b_points)):
            for half in _split_interval(a):
                self.join(half, b)
        elif len(b_points) > LEAF_VECTORS:
            for half in _split_interval(b):
                self.join(a, half)
        else:
            cosines = (
                self.vectors[a]
                @ self.vectors[b].T
                / np.sqrt(np.outer(self.squares[a], self.squares[b]))
            )
            a_idx, b_idx = np.nonzero(cosines >= self.threshold)
            is_ordered = a_idx + a.start < b_idx + b.start
            self._link(a_idx[is_ordered] + a.start, b_idx[is_ordered] + b.start)

    def _link(self, a_idx: np.ndarray, b_idx: np.ndarray) -> None:
        np.add.at(self.links, a_idx, self.copies[b_idx])
        np.add.at(self.links, b_idx, self.copies[a_idx])
        while ((a_roots := self.root[a_idx]) != (b_roots := self.root[b_idx])).any():
            np.minimum.at(
                self.root, np.maximum(a_roots, b_roots), np.minimum(a_roots, b_roots)
            )
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _find_tile_links(
    pairs: DataFrame, blocks: DataFrame, threshold: float, epsilon: float
) -> DataFrame:
    """Return each linked vector's link count (``links``) and component ``root`` within each block pair."""

    def join_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("place")["members"].combine_chunks()
        members = block_pair.flatten()
        points, vectors = (
            np.stack(to_python_strings(members.field(name))).astype(float)
            for name in ("point", "vector")
        )
        tile = Tile(
            points, vectors, members.field("copies").to_numpy(), threshold, epsilon
        )
        tile.join(
            slice(0, len(block_pair[0])),
            slice(len(members) - len(block_pair[-1]), len(members)),
        )
        ids = members.field("id")
        linked = np.flatnonzero(tile.links)
        return pa.table(
            {
                "id": ids.take(linked),
                "links": tile.links[linked],
                "root": ids.take(tile.root[linked]),
            }
        )

    exploded_pairs = pairs.withColumn("place", explode(array_distinct(array("a", "b"))))
    tile_blocks = exploded_pairs.join(
        blocks.drop("low", "high"), ["space", "length", "place"]
    )
    tile_key = ("space", "length", "a", "b")
    id_type = (
        blocks.schema["members"].dataType.elementType["id"].dataType.simpleString()
    )
    tiles = tile_blocks.repartition(
        target_parallelism(pairs.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return tiles.applyInArrow(join_blocks, f"id {id_type}, links long, root {id_type}")


def find_vector_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    *,
    threshold: float = 0.93,
    grid_axes: int = 8,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each row's ID, ``n_links``, ``component_id`` (the smallest ID in its connected component) and ``kept``.

    Two rows are linked if they have the same vector length, the same label (if ``label_col`` is set) and a
    double-precision cosine similarity of at least ``threshold``. Identical vectors are deduplicated and
    counted before the join.

    A row has no links if its ID or label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows are all returned and count as links of one another. Other columns are
    ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    epsilon = math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE
    label = col(label_col) if label_col else lit(0)
    df = vectors.select(
        col(id_col).alias("id"), label.alias("space"), col(vector_col).alias("vector")
    )
    is_valid = expr(
        "id IS NOT NULL AND space IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    df = df.withColumn(
        "digest",
        when(is_valid, expr("struct(xxhash64(1, vector), xxhash64(2, vector))")),
    )
    digest_groups = SaltedGroups(df, ["space", "digest"], "id")
    unique_vectors = digest_groups.summary(
        id=F.min("id"), copies=count("*"), vector=first("vector")
    )
    unique_vectors = materialize(
        unique_vectors.filter("digest IS NOT NULL").withColumn("length", size("vector"))
    )

    axes = principal_axes(unique_vectors, grid_axes)
    blocks = _build_sorted_blocks(
        unique_vectors.drop("digest", "salt"), axes, epsilon, block_values
    )
    pairs = find_nearby_block_pairs(
        materialize(blocks.drop("members")), axes.shape[1], epsilon
    )
    tile_links = materialize(_find_tile_links(pairs, blocks, threshold, epsilon))

    components = connected_components(
        tile_links.filter("id <> root").selectExpr("id AS a", "root AS b")
    )
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    group_results = unique_vectors.join(link_counts, "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    group_results = group_results.selectExpr(
        "space",
        "digest",
        "salt",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(component, id) AS component",
    )
    component = coalesce("component", "id")
    return digest_groups.members(group_results, "left").select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )
