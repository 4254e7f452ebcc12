"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

The corpus is a mixture of high-quality text (positives), with proportion ``prior``, and low-quality text (negatives).
Negatives have no labels, so their risk is the risk on the corpus minus ``prior`` times that on trusted text. Training
minimizes this unbiased risk, with the negative-class term clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The class prior comes from best bin estimation (Garg et al., 2021): the bin that a classifier ranks most similar to
the trusted documents contains only positives, so its fraction of the corpus is ``prior`` times its fraction of the
trusted documents.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from cohortlab.llm.batches import (
    add_arrow_columns,
    lengths_to_offsets,
    to_byte_buffer,
    text_or_empty,
)
from cohortlab.llm.learning import minimize, sigmoid
from cohortlab.llm.words import Words

WINDOW_WORDS = 128
LEVELS = 6
RANKING_RIDGE = 2e-4
RIDGE = 4e-6
PRIOR_ERROR_RATE = 0.1
# Width of the softplus approximation to max(0, risk), which keeps the objective smooth.
CORNER = 0.005

PROSE_MARKS = ".,;:'\"()-?"
IS_SYMBOL = np.array(
    [
        chr(byte) in string.punctuation and chr(byte) not in PROSE_MARKS
        for byte in range(256)
    ]
)
# Each signal yields two features: the fraction of words flagged in the whole text, and the maximum over its windows.
WORD_SIGNALS = (
    "shouted",
    "has_symbol",
    "has_digit",
    "letterless",
    "overlong",
    "stuttered",
    "echoed",
)
N_FEATURES = 2 * len(WORD_SIGNALS)


def _compute_word_signals(words: Words) -> list[np.ndarray]:
    """Return a boolean mask over the words for each of ``WORD_SIGNALS``."""
    data, byte_offsets = to_byte_buffer(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def any_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(byte_mask)[byte_offsets]) > 0

    vocab_signals = [
        pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        & (lengths > 2),
        any_per_word(IS_SYMBOL[data]),
        any_per_word((data >= ord("0")) & (data <= ord("9"))),
        ~any_per_word(
            ((data | 32) >= ord("a")) & ((data | 32) <= ord("z")) | (data > 127)
        ),
        lengths > 30,
    ]
    ids = words.ids.astype(np.int64)
    doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    positions = np.arange(len(ids)) - words.offsets[doc_indices]
    repeats_previous = (ids == np.roll(ids, 1)) & (positions > 0)
    # Flag words that end a trigram seen earlier in the same text.
    bigrams = (
        pa.array(np.roll(ids, 2) * len(lengths) + np.roll(ids, 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    trigrams = np.where(
        positions > 1,
        (bigrams * np.int64(len(lengths)) + ids) * len(words.counts) + doc_indices,
        -1,
    )
    trigram_ids = pa.array(trigrams).dictionary_encode().indices.to_numpy()
    repeats_trigram = (
        trigram_ids <= np.roll(np.maximum.accumulate(trigram_ids), 1)
    ) & (positions > 1)
    return [
        *(signal[words.ids] for signal in vocab_signals),
        repeats_previous,
        repeats_trigram,
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``N_FEATURES`` word fractions per text. Works for any language with space-delimited words."""
    words = Words.split(texts)
    features = np.zeros((len(texts), N_FEATURES))
    has_words = words.counts > 0
    counts = words.counts[has_words]
    starts = words.offsets[:-1][has_words]
    n_windows = np.maximum(counts // WINDOW_WORDS, 1)
    doc_indices = np.repeat(np.arange(len(counts)), n_windows)
    first_windows = lengths_to_offsets(n_windows)[:-1]
    window_starts = (
        starts[doc_indices]
        + (np.arange(len(doc_indices)) - first_windows[doc_indices])
        * counts[doc_indices]
        // n_windows[doc_indices]
    )
    for index, signal in enumerate(_compute_word_signals(words)):
        hits = np.add.reduceat(signal, window_starts, dtype=np.int64)
        # Add one to each denominator so that a single flagged word doesn't over-penalize a very short text.
        features[has_words, 2 * index] = np.add.reduceat(hits, first_windows) / (
            counts + 1
        )
        features[has_words, 2 * index + 1] = np.maximum.reduceat(
            hits / (np.diff(window_starts, append=len(signal)) + 1), first_windows
        )
    return features


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model. The last weight is the intercept, and ``prior`` is the estimated fraction of positives."""

    weights: np.ndarray
    prior: float = 1.0

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score`` for each full text, from 0 (low quality) to 1 (similar to the trusted documents).

        Null or blank text scores 0. Rows are scored independently, so identical texts get the same score,
        duplicates and null ids pass through, and empty input gives empty output.
        """

        def score_batch(texts: pa.Array):
            has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
            return [
                sigmoid(
                    (text_features(texts) * self.weights[:-1]).sum(axis=1)
                    + self.weights[-1]
                )
                * has_words
            ]

        return add_arrow_columns(
            documents, score_batch, "score double", text_or_empty(text_col)
        )


@dataclass(frozen=True)
class FeatureGrid:
    """The binned corpus. Per cell: mean ``features`` plus an intercept term, and trusted and total document counts."""

    features: np.ndarray
    trusted: np.ndarray
    corpus: np.ndarray

    def mean(
        self, counts: np.ndarray, values: np.ndarray, derivatives: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the count-weighted mean of a function of the score, and its gradient with respect to the weights."""
        fractions = counts / counts.sum()
        return fractions @ values, (fractions * derivatives) @ self.features


def _fit_trusted_classifier(grid: FeatureGrid) -> np.ndarray:
    """Fit a class-balanced logistic regression that separates trusted text from the corpus."""

    def loss_and_grad(weights: np.ndarray):
        logits = grid.features @ weights
        trusted_loss, trusted_grad = grid.mean(
            grid.trusted, np.logaddexp(0, -logits), -sigmoid(-logits)
        )
        corpus_loss, corpus_grad = grid.mean(
            grid.corpus, np.logaddexp(0, logits), sigmoid(logits)
        )
        return (
            trusted_loss + corpus_loss + RANKING_RIDGE * weights @ weights / 2,
            trusted_grad + corpus_grad + RANKING_RIDGE * weights,
        )

    return minimize(loss_and_grad, np.zeros(N_FEATURES + 1))


def estimate_prior(grid: FeatureGrid, ranking_weights: np.ndarray) -> float:
    """Estimate the positive class prior from the top-ranked bin that minimizes its upper confidence bound."""
    order = np.argsort(-grid.features @ ranking_weights, kind="stable")
    trusted, corpus = np.cumsum(grid.trusted[order]), np.cumsum(grid.corpus[order])
    margin = sum(
        math.sqrt(math.log(4 / PRIOR_ERROR_RATE) / (2 * counts[-1]))
        for counts in (trusted, corpus)
    )
    trusted, corpus = [counts[trusted > 0] / counts[-1] for counts in (trusted, corpus)]
    best_bin = np.argmin((corpus + margin) / trusted)
    return min(float(corpus[best_bin] / trusted[best_bin]), 1.0)


def non_negative_risk(
    weights: np.ndarray, grid: FeatureGrid, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient."""
    scores = sigmoid(grid.features @ weights)
    trusted_mean, trusted_grad = grid.mean(grid.trusted, scores, scores * (1 - scores))
    corpus_mean, corpus_grad = grid.mean(grid.corpus, scores, scores * (1 - scores))
    neg_risk = corpus_mean - prior * trusted_mean
    neg_grad = corpus_grad - prior * trusted_grad
    risk = (
        prior * (1 - trusted_mean)
        + CORNER * np.logaddexp(0, neg_risk / CORNER)
        + RIDGE * weights @ weights / 2
    )
    return (
        risk,
        sigmoid(neg_risk / CORNER) * neg_grad - prior * trusted_grad + RIDGE * weights,
    )


def _cells(df: DataFrame) -> FeatureGrid:
    """Aggregate ``features`` and ``trusted`` by binning each signal, with finer bins near zero."""
    bin_exprs = (
        f"floor({LEVELS} * sqrt((features[{i}] + features[{i + 1}]) / 2))"
        for i in range(0, N_FEATURES, 2)
    )
    # Integer sums are order-independent, so the model doesn't depend on the partitioning.
    mean_exprs = (
        f"sum(floor(1e6 * features[{i}])) / 1e6 / count(*)" for i in range(N_FEATURES)
    )
    grid = df.groupBy(*map(expr, bin_exprs)).agg(
        *map(expr, (*mean_exprs, "1", "count_if(trusted)", "count(*)"))
    )
    table = np.array(sorted(grid.collect()), float).reshape(-1, len(grid.columns))
    return FeatureGrid(table[:, len(WORD_SIGNALS) : -2], table[:, -2], table[:, -1])


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model, using the ids in ``trusted`` as positives and all ``documents`` as unlabelled data.

    There is no sampling: every document contributes to the risk through one of at most 6 ** 7 grid cells.
    Texts are deduplicated and blank ones are dropped. With no trusted documents, every non-blank text scores 0.5.
    """
    texts = documents.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).filter(r"text RLIKE '\\S'")
    featurized = add_arrow_columns(
        texts,
        lambda column: [list(text_features(column))],
        "features array<double>",
        "text",
    )
    trusted_ids = trusted.select(
        col(id_col).alias("id"), lit(True).alias("trusted")
    ).distinct()
    labelled = featurized.select(
        "id", xxhash64("text").alias("digest"), "features"
    ).join(trusted_ids, "id", "left")
    grid = _cells(
        labelled.groupBy("digest", "features").agg(
            (count("trusted") > 0).alias("trusted")
        )
    )
    if not grid.trusted.any():
        return QualityModel(np.zeros(N_FEATURES + 1))
    ranking_weights = _fit_trusted_classifier(grid)
    prior = estimate_prior(grid, ranking_weights)
    return QualityModel(
        minimize(
            lambda weights: non_negative_risk(weights, grid, prior), ranking_weights
        ),
        prior,
    )
