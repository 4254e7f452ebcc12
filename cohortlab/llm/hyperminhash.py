"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with each minimum stored as a compact floating-point number."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from cohortlab.llm.words import mix64

BUCKETS = 256
MANTISSA_BITS = 10
HASH_BITS = 52
REGISTER_DTYPE = np.dtype("<u2")
EMPTY_BUCKET = np.uint64(1 << HASH_BITS)


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set of hashes: the leading-zero count and next ten bits of each bucket's minimum.

    Small sets leave buckets empty, which would make their bands collide. To densify the sketch, elements are
    rehashed into the remaining empty buckets, doubling the number of hash functions each round. Two sets then
    match in each bucket with probability equal to their Jaccard similarity, regardless of their sizes.
    """
    hashes = np.concatenate(hash_sets)
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    minima = np.full((len(hash_sets), BUCKETS), EMPTY_BUCKET)
    n_seeds = 1
    while len(hashes):
        rehashed = mix64(
            hashes[:, None] ^ mix64(np.arange(n_seeds, 2 * n_seeds, dtype=np.uint64))
        )
        buckets = set_ids[:, None] * BUCKETS + (
            rehashed & np.uint64(BUCKETS - 1)
        ).astype(np.int64)
        round_minima = np.full(minima.size, EMPTY_BUCKET)
        np.minimum.at(
            round_minima, buckets.ravel(), rehashed.ravel() >> np.uint64(64 - HASH_BITS)
        )
        minima = np.where(
            minima == EMPTY_BUCKET, round_minima.reshape(minima.shape), minima
        )
        needs_rehash = (minima == EMPTY_BUCKET).any(axis=1)[set_ids]
        hashes = hashes[needs_rehash]
        set_ids = set_ids[needs_rehash]
        n_seeds = 2 * n_seeds
    fraction, exponent = np.frexp(
        (np.minimum(minima, EMPTY_BUCKET - np.uint64(1)) + 0.5) / float(EMPTY_BUCKET)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (-exponent << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    load_factor = np.maximum(sizes, 1)[:, None] / BUCKETS
    return -np.diff(
        np.expm1(-load_factor * 0.5 ** np.arange(33)) / np.expm1(-load_factor)
    )


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_probs: np.ndarray,
    candidate_probs: np.ndarray,
):
    """Estimate the Jaccard similarity of the query sketch to each candidate, correcting for random collisions."""
    collision_rate = candidate_probs @ query_probs / (1 << MANTISSA_BITS)
    return ((candidates == query).sum(axis=1) / BUCKETS - collision_rate) / (
        1 - collision_rate
    )


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` registers, and the minimum similarity estimate to verify a pair."""

    bands: int
    rows: int
    least_estimate: float

    @classmethod
    def tuned(cls, threshold: float, miss_rate: float) -> "Banding":
        """Return the most selective banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        match_probs = (
            math.comb(BUCKETS, k) * threshold**k * (1 - threshold) ** (BUCKETS - k)
            for k in range(BUCKETS)
        )
        min_matches = sum(cdf <= miss_rate / 20 for cdf in accumulate(match_probs))
        for rows in range(BUCKETS, 0, -1):
            for bands in range(1, BUCKETS // rows + 1):
                if (1 - threshold**rows) ** bands <= miss_rate * 19 / 20:
                    return cls(bands, rows, (min_matches - 1) / BUCKETS)
        raise ValueError(
            f"{BUCKETS} registers can't find similarity {threshold} with a miss rate of {miss_rate}"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash key per sketch and band. Identical bands have equal keys."""
        banded = registers[:, : self.bands * self.rows].reshape(
            len(registers), self.bands, self.rows
        )
        return banded.astype(np.uint64) @ mix64(
            np.arange(1, self.rows + 1, dtype=np.uint64)
        )
