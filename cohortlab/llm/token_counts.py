"""Incremental token counts that avoid re-encoding a whole document after an edit.

Each document stores a segment tree whose leaves are short runs of whole pre-tokens. Every node holds the
character and token counts of its subtree. An edit locates the affected leaves by character offset, re-encodes
only those and any adjacent leaf it could merge with, and propagates the new sums up to the root.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.batches import (
    add_arrow_columns,
    lengths_to_offsets,
    to_python_strings,
    text_or_empty,
)
from cohortlab.llm.tokenizer import ByteTokenizer, split_pieces

PIECES_PER_LEAF = 8
TREE_SCHEMA = "char_sums array<int>, token_sums array<int>, n_tokens long"
CHARS, TOKENS = 0, 1


def _compute_prefix_sums(
    tokenizer: ByteTokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix sums of character and token counts over all pieces, and each text's piece offsets."""
    pieces, text_offsets = split_pieces(texts)
    return (
        np.stack(
            [
                lengths_to_offsets(pc.utf8_length(pieces).to_numpy()),
                lengths_to_offsets(tokenizer.count_pieces(pieces)),
            ]
        ),
        text_offsets,
    )


def _build_leaves(prefix_sums: np.ndarray, n_leaves: int) -> np.ndarray:
    """Split the pieces evenly into ``n_leaves`` leaves and return each leaf's character and token counts."""
    boundaries = prefix_sums[
        :, np.arange(n_leaves + 1) * (prefix_sums.shape[1] - 1) // n_leaves
    ]
    return boundaries[:, 1:] - boundaries[:, :-1]


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree._write(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    def _write(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves starting at index ``first`` and recompute their ancestors' sums."""
        low = self.width + first
        high = self.width + first + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = (
                self.sums[:, 2 * low : 2 * high : 2]
                + self.sums[:, 2 * low + 1 : 2 * high : 2]
            )

    def _locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end offset of the leaf containing ``position``, clamped to the text."""
        char_sums, node, start = self.sums[CHARS], 1, 0
        position = min(max(position, 0), char_sums[1] - 1)
        while node < self.width:
            node *= 2
            if position >= start + char_sums[node]:
                start = start + int(char_sums[node])
                node = node + 1
        return node - self.width, start, start + int(char_sums[node])

    def edit(
        self,
        tokenizer: ByteTokenizer,
        text: str,
        start: int,
        end: int,
        replacement: str,
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and return the new text and the number of re-encoded characters.

        The re-encoded region covers at least one extra character on each side, so its piece boundaries stay valid.
        """
        (first, region_start, _), (last, _, region_end) = self._locate(
            start - 1
        ), self._locate(end)
        region = text[region_start:start] + replacement + text[end:region_end]
        prefix_sums, (_, n_pieces) = _compute_prefix_sums(tokenizer, pa.array([region]))
        if n_pieces <= 2 * PIECES_PER_LEAF * (last + 1 - first):
            self._write(first, _build_leaves(prefix_sums, last + 1 - first))
        else:
            old_leaves = self.sums[:, self.width :]
            new_leaves = np.hstack(
                [
                    old_leaves[:, :first],
                    _build_leaves(prefix_sums, n_pieces // PIECES_PER_LEAF),
                    old_leaves[:, last + 1 :],
                ]
            )
            self.sums = self.over(new_leaves[:, new_leaves[CHARS] > 0]).sums
        return text[:start] + replacement + text[end:], len(region)


def add_token_counts(
    documents: DataFrame, tokenizer: ByteTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums``.

    Persist these columns to update the counts later with ``apply_edits``. Null or empty text has zero tokens,
    and long text is never truncated. Rows are processed independently, so duplicates and null ids are preserved.
    Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
    """

    def build_trees(texts: pa.Array):
        prefix_sums, text_offsets = _compute_prefix_sums(tokenizer, texts)
        trees = [
            SegmentTree.over(
                _build_leaves(
                    prefix_sums[:, start : end + 1],
                    1 + (end - start) // PIECES_PER_LEAF,
                )
            ).sums
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return (
            [tree[CHARS] for tree in trees],
            [tree[TOKENS] for tree in trees],
            [tree[TOKENS, 1] for tree in trees],
        )

    return add_arrow_columns(
        documents, build_trees, TREE_SCHEMA, text_or_empty(text_col)
    )


def apply_edits(
    counted_df: DataFrame,
    tokenizer: ByteTokenizer,
    edits_col: str = "edits",
    text_col: str = "text",
) -> DataFrame:
    """Edit the output of ``add_token_counts``, update its trees and ``n_tokens``, and add ``reencoded_chars``.

    ``edits_col`` is an array of structs with ``start``, ``end`` (code points, end exclusive) and ``replacement``.
    Edits are applied sequentially, each to the result of the previous one. Offsets are clamped to the text, and
    ``end`` to at least ``start``. A null ``start`` skips the edit, a null ``end`` inserts, and a null
    ``replacement`` deletes. Null text is treated as an empty string. The result can be edited again.
    """

    def edit_batch(
        texts: pa.Array, char_sums: pa.Array, token_sums: pa.Array, edits: pa.Array
    ):
        texts, char_sums, token_sums = (
            to_python_strings(texts),
            to_python_strings(char_sums),
            to_python_strings(token_sums),
        )
        reencoded_chars = np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(edits.value_lengths().fill_null(0).to_numpy()):
            tree = SegmentTree(np.stack([char_sums[row], token_sums[row]]))
            if tree.sums[CHARS, 1] != len(texts[row]):
                raise ValueError("a text was changed after its tokens were counted")
            for edit in edits[row].as_py():
                start = min(max(edit["start"], 0), len(texts[row]))
                end = min(max(edit["end"] or 0, start), len(texts[row]))
                texts[row], n_reencoded = tree.edit(
                    tokenizer, texts[row], start, end, edit["replacement"] or ""
                )
                reencoded_chars[row] += n_reencoded
            char_sums[row], token_sums[row] = tree.sums
        return (
            texts,
            char_sums,
            token_sums,
            [sums[1] for sums in token_sums],
            reencoded_chars,
        )

    valid_edits = F.filter(edits_col, lambda edit: edit["start"].isNotNull())
    schema = f"`{text_col}` string, {TREE_SCHEMA}, reencoded_chars long"
    return add_arrow_columns(
        counted_df,
        edit_batch,
        schema,
        text_or_empty(text_col),
        "char_sums",
        "token_sums",
        valid_edits,
    )
