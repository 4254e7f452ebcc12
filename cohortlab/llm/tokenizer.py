"""Batch encoding and decoding with a byte-level BPE tokenizer.

A pre-token never continues from a non-whitespace character into whitespace, so text can be split at those
boundaries into *pieces* that encode independently. Most pieces repeat, so they are deduplicated per batch. Ordinary
words are encoded with ``tiktoken``, which applies the same merges several times faster; the rest fall back to
``tokenizers``.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortlab.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    to_python_strings,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex for byte-level BPE.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Both libraries tokenize short runs of Latin, Greek and Cyrillic identically, regardless of their Unicode version.
UNUSUAL_CHARACTER = r"[^\n -~\x{A1}-\x{4FF}\x{2010}-\x{2027}]"
ORDINARY_BYTES = 64
SEPARATOR = "\0"

# Vocabulary files store these bytes unchanged and map the others to code points starting at 256.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The last two UTF-8 bytes of each non-ASCII whitespace character.
WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return the flattened pieces in order, with each text's offsets into them."""
    data, text_offsets = to_byte_buffer(texts)
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data[space_positions - 1]
    prev_two_bytes = (
        data[np.maximum(space_positions - 2, 0)].astype(np.int32) << 8 | prev_byte
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_positions[
            (prev_byte > ord(" ")) & ~np.isin(prev_two_bytes, WIDE_SPACE_ENDS)
        ]
    ] = True
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def _check_byte_level(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_standard_bpe = model.get("type") == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "ignore_merges",
            "end_of_word_suffix",
            "continuing_subword_prefix",
        )
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in spec["added_tokens"]
    )
    alters_text = spec.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if alters_text or not (
        is_byte_level and is_standard_bpe and added_tokens_supported
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that neither normalizes text nor adds to it"
        )


def _token_bytes(spec: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
    code_point_to_byte = dict(enumerate(remapped_bytes, start=256))
    vocabulary = spec["model"]["vocab"]
    bytes_by_id = {
        id_: token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token, id_ in vocabulary.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]


def _build_tiktoken_encoder(
    spec: dict, hf_tokenizer: Tokenizer, token_bytes: list[bytes]
) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoder with token ids as merge ranks, or return None if it may not be equivalent.

    Equivalence requires that all 256 bytes have a token, ids follow merge order, and each token encodes to itself.
    """
    vocabulary = spec["model"]["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in spec["model"]["merges"]]
    merged_ids = [vocabulary[token] for token in merged_tokens]
    byte_ids = [id_ for token, id_ in vocabulary.items() if len(token) == 1]
    if (
        len(byte_ids) != 256
        or merged_ids != sorted(set(merged_ids))
        or any(len(hf_tokenizer.model.tokenize(x)) > 1 for x in merged_tokens)
    ):
        return None
    ranks = {token_bytes[id_]: id_ for id_ in byte_ids + merged_ids}
    return tiktoken.Encoding(
        "",
        pat_str=PRE_TOKEN,
        mergeable_ranks=ranks,
        special_tokens={SEPARATOR: len(token_bytes)},
    )


class ByteTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file on the driver and broadcast, with no truncation or padding.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text(encoding="utf-8")
        )
        _check_byte_level(spec)
        hf_tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"truncation": None, "padding": None})
        )
        self.longest_added = max(
            (len(token["content"].encode()) for token in spec["added_tokens"]),
            default=0,
        )
        self._unusual = "|".join(
            [
                UNUSUAL_CHARACTER,
                *(re.escape(token["content"]) for token in spec["added_tokens"]),
            ]
        )
        token_bytes = _token_bytes(spec)
        self._library = spark.sparkContext.broadcast(hf_tokenizer)
        self._ranked = spark.sparkContext.broadcast(
            (_build_tiktoken_encoder(spec, hf_tokenizer, token_bytes), len(token_bytes))
        )
        self._decoder = spark.sparkContext.broadcast(pa.array(token_bytes, pa.binary()))

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._library.value.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _encode_ordinary(self, pieces: pa.Array) -> pa.ListArray:
        """Encode all pieces in a single ``tiktoken`` call by appending a separator to each."""
        encoder, separator_id = self._ranked.value
        joined = SEPARATOR.join([*to_python_strings(pieces), ""])
        ids = (
            encoder.encode_to_numpy(joined, allowed_special="all")
            if joined
            else np.zeros(0)
        )
        end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(pieces))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[ids != separator_id].astype(np.int32)
        )

    def _encode_distinct(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of the distinct pieces, and each input piece's index into them."""
        dict_array = pieces.dictionary_encode()
        needs_fallback = pc.match_substring_regex(
            dict_array.dictionary, self._unusual
        ).to_numpy(zero_copy_only=False)
        needs_fallback |= (
            pc.binary_length(dict_array.dictionary).to_numpy() > ORDINARY_BYTES
        ) | (self._ranked.value[0] is None)
        fallback_ids = pa.array(
            list(
                map(
                    self.encode_text,
                    to_python_strings(dict_array.dictionary.filter(needs_fallback)),
                )
            ),
            pa.list_(pa.int32()),
        )
        encoded = pa.concat_arrays(
            [
                fallback_ids,
                self._encode_ordinary(dict_array.dictionary.filter(~needs_fallback)),
            ]
        )
        positions = (
            np.where(
                needs_fallback,
                np.cumsum(needs_fallback),
                len(fallback_ids) + np.cumsum(~needs_fallback),
            )
            - 1
        )
        return encoded, positions[dict_array.indices.to_numpy()]

    def count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        distinct_encodings, indices = self._encode_distinct(pieces)
        return np.diff(distinct_encodings.offsets.to_numpy())[indices]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = split_pieces(texts)
        distinct_encodings, indices = self._encode_distinct(pieces)
        encoded = distinct_encodings.take(indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.to_numpy()[text_offsets], encoded.values
        )

    def token_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given tokens, and each token's byte offsets."""
        return to_byte_buffer(self._decoder.value.take(ids))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode token ids, skipping unknown and null ids. Invalid UTF-8 becomes U+FFFD, as in ``tokenizers``."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._decoder.value))
        data, token_offsets = self.token_bytes(ids[is_valid])
        text_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        text_offsets = token_offsets[
            text_offsets - np.searchsorted(np.flatnonzero(~is_valid), text_offsets)
        ]
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
