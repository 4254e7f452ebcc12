"""BPE encoding by tree merge, and decoding.

A long text is repeatedly halved into short chunks, whose boundaries may fall anywhere, even inside a word. The
chunks are encoded in parallel and merged pairwise. Each merge re-encodes a window around the boundary, doubling
it until the tokens at both ends match the original encodings.

This check guarantees correctness. A token sequence is the encoding of its text if and only if every adjacent pair
is, and pre-token boundaries depend only on a few surrounding characters. Every adjacent pair in the merged
sequence comes from a single encoding that had enough context on both sides.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, md5, octet_length

from cohortlab.llm.batches import add_arrow_columns, to_python_strings, text_or_empty
from cohortlab.llm.tokenizer import ByteTokenizer
from cohortlab.operators.expansion import replicate_rows
from cohortlab.operators.skew import target_parallelism

LEAF_CHARS = 1 << 15
# A pre-token boundary depends on five characters of up to four bytes each.
CONTEXT_BYTES = 20


def merge_encodings(
    tokenizer: ByteTokenizer, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation."""
    margin = CONTEXT_BYTES + tokenizer.longest_added + 1
    ids = np.concatenate([left, right])
    radius = 2 * margin

    def splits_character(index: int) -> bool:
        return (
            0 < index < len(ids)
            and tokenizer.token_bytes(ids[index : index + 1])[0][0] & 0xC0 == 0x80
        )

    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        old_ids = ids[start:end]
        new_ids = tokenizer.encode_text(str(tokenizer.token_bytes(old_ids)[0], "utf-8"))
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        radius *= 2


def tree_merge_encodings(
    tokenizer: ByteTokenizer, leaves: list[np.ndarray]
) -> np.ndarray:
    """Recursively merge the encodings of consecutive chunks into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    halves = leaves[: len(leaves) // 2], leaves[len(leaves) // 2 :]
    return merge_encodings(
        tokenizer, *(tree_merge_encodings(tokenizer, half) for half in halves)
    )


def _encode_short(
    df: DataFrame, tokenizer: ByteTokenizer, round_trip: bool
) -> DataFrame:
    def encode_texts(texts: pa.Array):
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return add_arrow_columns(df, encode_texts, schema, "text").drop("text")


def _encode_long(
    df: DataFrame, tokenizer: ByteTokenizer, leaf_chars: int, round_trip: bool
) -> DataFrame:
    def merge_leaves(leaves: pa.Table) -> pa.Table:
        merged_ids = tree_merge_encodings(
            tokenizer,
            to_python_strings(leaves.sort_by("place")["ids"].combine_chunks()),
        )
        ids = pa.array([merged_ids], pa.list_(pa.int32()))
        row = leaves.select(["id", "count"])[:1].append_column("ids", ids)
        return (
            row.append_column("decoded", pa.array(tokenizer.decode(ids)))
            if round_trip
            else row
        )

    chunk_size = f"ceil(length(text) / pow(2, ceil(log2(length(text) / {leaf_chars}))))"
    chunks = f"regexp_extract_all(text, concat('(?s).{{1,', {chunk_size}, '}}+'), 0)"
    leaves = df.withColumn("digest", md5("text")).selectExpr(
        "id", "digest", f"posexplode({chunks}) AS (place, text)"
    )
    repartitioned = leaves.repartition(
        target_parallelism(df.sparkSession), "id", "digest", "place"
    )
    encoded = _encode_short(
        repartitioned.groupBy(*leaves.columns).count(), tokenizer, round_trip=False
    )
    schema = encoded.select("id", "count", "ids").schema.toNullable()
    if round_trip:
        schema = schema.add("decoded", "string")
    merged = encoded.groupBy("id", "digest").applyInArrow(merge_leaves, schema)
    return replicate_rows(merged.withColumnRenamed("count", "copies"))


def encode(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, matching the ``tokenizers`` library's output.

    Special tokens are not added, but any that appear in the text are mapped to their ids. Texts of up to
    ``leaf_chars`` characters are encoded map-side; only longer ones are shuffled. Null or empty text yields no
    tokens. Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.

    ``round_trip`` adds the output column of ``decode`` in the same pass, to avoid sending the ids to Python again.
    """
    texts = documents.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    encoded_short = _encode_short(texts.filter(~is_long), tokenizer, round_trip)
    encoded_long = _encode_long(
        texts.filter(is_long), tokenizer, leaf_chars, round_trip
    )
    return encoded_short.unionByName(encoded_long).withColumnRenamed("id", id_col)


def decode(df: DataFrame, tokenizer: ByteTokenizer, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with each row's decoded text, including special tokens. Null ids yield no text."""
    return add_arrow_columns(
        df, lambda token_ids: [tokenizer.decode(token_ids)], "decoded string", ids_col
    )
