"""Vectorized word tokenization and shingling for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortlab.llm.batches import lengths_to_offsets, to_python_strings


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingle_sets(self, width: int, exact: bool = False) -> list[np.ndarray]:
        """Return each text's distinct ``width``-word shingles. A shorter text yields one, or none if it has no words.

        By default, shingles are 64-bit hashes that are comparable across batches. With ``exact`` they are
        small collision-free integer IDs that are only comparable within this batch.
        """
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        shingle_offsets = lengths_to_offsets(shingle_counts)
        # Pad each text so that one shorter than the width still forms a complete shingle.
        pad_offsets = np.arange(len(shingle_counts)) * width
        padded = np.zeros(
            len(self.ids) + len(shingle_counts) * width,
            np.int64 if exact else np.uint64,
        )
        positions = np.arange(len(self.ids)) + np.repeat(pad_offsets, self.counts)
        padded[positions] = (
            self.ids + 1 if exact else hash_strings(self.vocabulary)[self.ids]
        )
        starts = np.arange(shingle_offsets[-1]) + np.repeat(
            self.offsets[:-1] + pad_offsets - shingle_offsets[:-1], shingle_counts
        )
        shingles = padded[starts]
        for step in range(1, width):
            if exact:
                pairs = shingles * (len(self.vocabulary) + 1) + padded[starts + step]
                shingles = np.unique(pairs, return_inverse=True)[1]
            else:
                shingles = mix64(shingles) + padded[starts + step]
        return [
            distinct(shingles[start:end])
            for start, end in zip(shingle_offsets, shingle_offsets[1:])
        ]
