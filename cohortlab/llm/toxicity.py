"""Toxic passage detection using maximal-scoring segment search.

Each word is scored by its log-odds of appearing in a toxic document, under a Dirichlet prior centered on the
other words with the same stem. A small per-word penalty makes the cumulative score decrease over clean text, and
the linear-time Ruzzo-Tompa algorithm finds every maximal segment over which it increases.

In clean text of ``n`` words, about ``rate * n * exp(-decay * s)`` segments reach a score ``s`` (the
Karlin-Altschul extreme-value distribution). That number is a passage's E-value. A document's evidence is the sum of
``-ln E`` over its significant passages, so a passage still counts in a long text, but length alone adds no evidence.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    log,
    pmod,
)

from cohortlab.llm.batches import (
    add_arrow_columns,
    from_byte_buffer,
    limit_arrow_batch_size,
    map_batches,
    to_byte_buffer,
    slices_by_size,
    text_or_empty,
)
from cohortlab.llm.bloom import bloom_filtered_join
from cohortlab.llm.learning import minimize, sigmoid
from cohortlab.llm.words import Words, distinct, hash_strings
from cohortlab.storage.scratch import materialize

# Words and stems are hashed into this many slots each, which bounds the lexicon size for any corpus.
HASH_SLOTS = 1 << 24
STEM_CHARS = 5
PRIOR_COUNT = 4.0
# Log-odds up to this threshold reflect language or topic rather than abuse, and are treated as zero.
NEUTRAL_LOG_ODDS = 1.5
WORD_COST = 0.03
FOLDS = 5
EVIDENCE_STEPS = 50

PUNCTUATION_AS_SPACE = np.array(
    [32 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)
WIDE_SEPARATORS = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{1F300}-\x{1FAFF}]"
)
PASSAGES_TYPE = "array<struct<start: int, end: int, score: double, e_value: double>>"


def _blank_punctuation(texts: pa.Array) -> pa.Array:
    """Replace each punctuation mark with a single space, preserving character offsets."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(texts, WIDE_SEPARATORS, " ")
    )
    return from_byte_buffer(PUNCTUATION_AS_SPACE[data], offsets)


def _hash_to_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon slots for each vocabulary entry and for its stem."""
    lowercased = pc.utf8_lower(words.vocabulary)
    stems = pc.utf8_slice_codeunits(lowercased, 0, STEM_CHARS)
    return (hash_strings(lowercased) % HASH_SLOTS).astype(np.int32), (
        hash_strings(stems) % HASH_SLOTS + HASH_SLOTS
    ).astype(np.int32)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal-scoring segment in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each segment points to the nearest earlier one with a lower starting sum, so the backward search skips the rest.
    segments: list[tuple[int, int, float, float, int]] = []
    for position, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= low:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= high:
                break
            (start, _, low, _, back_pointer), segments[prev_idx:] = (
                segments[prev_idx],
                [],
            )
            prev_idx = back_pointer
        segments.append((start, position + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def _word_boundaries(normalized_text: str) -> np.ndarray:
    """Return the start and end offset of every word, in code points."""
    code_points = np.frombuffer(normalized_text.encode("utf-32-le"), np.uint32)
    is_word_char = (code_points != 32) & ((code_points < 9) | (code_points > 13))
    return np.flatnonzero(np.diff(is_word_char, prepend=False, append=False)).reshape(
        -1, 2
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity scorer and its calibration parameters.

    ``lexicon`` holds sorted hash slots and their weights: one column per held-out fold, then one fit on all data.
    """

    lexicon: Broadcast
    rate: float = 1e-3
    decay: float = 1.0
    intercept: float = -4.0
    slope: float = 3.0

    def segments(
        self, normalized_texts: pa.Array, folds: Sequence[int]
    ) -> Iterator[tuple[int, list]]:
        """Yield each text's word count and maximal segments, using the lexicon column given in ``folds``."""
        (slots, weights), words = self.lexicon.value, Words.split(normalized_texts)
        lexicon_indices = np.full(len(words.vocabulary), len(slots) - 1)
        for lookup_slots in reversed(_hash_to_slots(words)):
            positions = np.searchsorted(slots, lookup_slots)
            lexicon_indices = np.where(
                slots[positions] == lookup_slots, positions, lexicon_indices
            )
        scores = weights[lexicon_indices].T.astype(float) - WORD_COST
        for start, end, fold in zip(words.offsets, words.offsets[1:], folds):
            yield end - start, maximal_segments(scores[fold][words.ids[start:end]])

    def _surprise(self, score: float, n_words: int) -> float:
        return self.decay * score - math.log(self.rate * n_words + 1)

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and its ``passages`` with an E-value below 1.

        Passage offsets are in code points, end exclusive, and tied passages are all returned. Null or empty text
        has no passages and gets the lowest score. Rows are processed independently, so duplicates and null ids are
        preserved. Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
        """

        def score_batch(texts: pa.Array):
            normalized_texts = _blank_punctuation(texts)
            evidence = np.zeros(len(texts))
            passages = [[] for _ in range(len(texts))]
            for row, (n_words, segments) in enumerate(
                self.segments(normalized_texts, [FOLDS] * len(texts))
            ):
                significant = [
                    segment
                    for segment in segments
                    if self._surprise(segment[2], n_words) > 0
                ]
                word_spans = (
                    _word_boundaries(normalized_texts[row].as_py())
                    if significant
                    else None
                )
                for start, end, score in significant:
                    evidence[row] += (neg_log_e_value := self._surprise(score, n_words))
                    passages[row].append(
                        (
                            word_spans[start, 0],
                            word_spans[end - 1, 1],
                            score,
                            math.exp(-neg_log_e_value),
                        )
                    )
            return sigmoid(self.intercept + self.slope * np.log1p(evidence)), passages

        return add_arrow_columns(
            documents,
            score_batch,
            f"score double, passages {PASSAGES_TYPE}",
            text_or_empty(text_col),
        )


def _calibrate_model(model: ToxicityModel, labelled_df: DataFrame) -> ToxicityModel:
    """Fit the extreme-value parameters and the logistic calibration curve on out-of-fold scores.

    The model's current parameters act as weak priors, which dominate when there are few or no labels.
    """

    def score_segments(texts: pa.Array, folds: pa.Array):
        results = list(model.segments(_blank_punctuation(texts), folds.to_numpy()))
        return [n_words for n_words, _ in results], [
            [score for *_, score in segments] for _, segments in results
        ]

    scored_df = add_arrow_columns(
        labelled_df, score_segments, "n_words long, peaks array<double>", "text", "fold"
    )
    scored_df = materialize(scored_df.select("toxic", "n_words", "peaks"))
    # Integer sums are order-independent, so the fit doesn't depend on the partitioning.
    agg_exprs = (
        "sum(n_words)",
        "sum(size(peaks))",
        "sum(floor(1e6 * reduce(peaks, 0D, (a, b) -> a + b)))",
    )
    n_words, n_peaks, scaled_score_sum = (
        scored_df.filter("NOT toxic").selectExpr(*agg_exprs).fillna(0).first()
    )
    rate = (n_peaks + 1) / (n_words + 1 / model.rate)
    decay = (n_peaks + 1) / (scaled_score_sum / 1e6 + 1 / model.decay)

    evidence_sql = f"reduce(peaks, 0D, (total, x) -> total + greatest(0, {decay}D * x - ln({rate}D * n_words + 1)))"
    histogram = (
        scored_df.groupBy(
            expr(f"round(log1p({evidence_sql}) * {EVIDENCE_STEPS})"), "toxic"
        )
        .count()
        .collect()
    )
    bins, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.stack([np.ones(len(histogram)), bins / EVIDENCE_STEPS])
    prior = np.array([model.intercept, model.slope])

    def loss_and_gradient(weights: np.ndarray):
        logits = weights @ features
        prior_delta = weights - prior
        loss = (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + prior_delta @ prior_delta / 8
        )
        return loss, features @ (counts * (sigmoid(logits) - labels)) + prior_delta / 4

    intercept, slope = minimize(loss_and_gradient, prior)
    return replace(
        model, rate=rate, decay=decay, intercept=intercept, slope=max(slope, 0.0)
    )


def _word_counts(labelled_df: DataFrame) -> DataFrame:
    """Compute each word's toxic and clean document frequencies, with each fold held out and then over all folds."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.split(_blank_punctuation(batch["text"]))
        (slots, stems), vocab_size = _hash_to_slots(words), max(
            len(words.vocabulary), 1
        )
        doc_indices, word_ids = np.divmod(
            distinct(
                np.repeat(np.arange(len(batch)), words.counts) * vocab_size + words.ids
            ),
            vocab_size,
        )
        cells, counts = np.unique(
            batch["cell"].to_numpy()[doc_indices] * vocab_size + word_ids,
            return_counts=True,
        )
        cells, word_ids = np.divmod(cells, vocab_size)
        return pa.record_batch(
            {
                "stem": stems[word_ids],
                "slot": slots[word_ids],
                "cell": cells,
                "documents": counts,
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map_batches(
            count_batch,
            (
                batch[row_slice]
                for batch in batches
                for row_slice in slices_by_size(batch["text"])
            ),
        )

    limit_arrow_batch_size(labelled_df.sparkSession)
    cells_df = labelled_df.selectExpr("text", "bigint(2 * fold + int(toxic)) AS cell")
    partial_counts_df = cells_df.mapInArrow(
        count_partition, "stem int, slot int, cell long, documents long"
    )
    return partial_counts_df.groupBy("stem", "slot").agg(
        *(
            expr(
                f"sum(if(cell % 2 = {label} AND cell div 2 <> {fold}, documents, 0)) AS {name}_{fold}"
            )
            for fold in range(FOLDS + 1)
            for label, name in enumerate(("clean", "toxic"))
        )
    )


def _build_lexicon(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted lexicon slots and their weights.

    Includes slots that have a positive weight or override a stem that does, then a zero-weight default entry.
    """
    count_cols = counts_df.columns[2:]
    totals = counts_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    ).first()
    stems_df = counts_df.groupBy("stem").agg(
        *(F.sum(name).alias(f"stem_{name}") for name in count_cols)
    )

    def posterior(toxic: Column, clean: Column, prior: Column | float) -> Column:
        return (toxic + PRIOR_COUNT * prior) / (toxic + clean + PRIOR_COUNT)

    word_weights, stem_weights = [], []
    for fold in range(FOLDS + 1):
        toxic_col = f"toxic_{fold}"
        clean_col = f"clean_{fold}"
        base_rate = (totals[toxic_col] + 1) / (
            totals[toxic_col] + totals[clean_col] + 2
        )
        word_prior = posterior(
            expr(f"stem_{toxic_col} - {toxic_col}"),
            expr(f"stem_{clean_col} - {clean_col}"),
            base_rate,
        )
        word_prob = posterior(col(toxic_col), col(clean_col), word_prior)
        stem_prob = posterior(
            col(f"stem_{toxic_col}"), col(f"stem_{clean_col}"), base_rate
        )
        threshold = math.log(base_rate / (1 - base_rate)) + NEUTRAL_LOG_ODDS
        for weights, prob in ((word_weights, word_prob), (stem_weights, stem_prob)):
            weights.append(
                greatest(log(prob / (1 + 1e-12 - prob)) - threshold, lit(0)).cast(
                    "float"
                )
            )

    word_weights = array(*word_weights).alias("gains")
    stem_weights = array(*stem_weights)
    words_df = (
        counts_df.join(stems_df, "stem")
        .filter(array_max(concat(word_weights, stem_weights)) > 0)
        .select("slot", word_weights)
    )
    entries_df = words_df.union(
        stems_df.filter(array_max(stem_weights) > 0).select("stem", stem_weights)
    )
    table = (
        entries_df.groupBy("slot")
        .agg(F.min("gains").alias("gains"))
        .toArrow()
        .sort_by("slot")
    )
    weights = np.append(
        pc.list_flatten(table["gains"]).to_numpy(), np.zeros(FOLDS + 1, np.float32)
    )
    return np.append(table["slot"].to_numpy(), 2 * HASH_SLOTS), weights.reshape(
        -1, FOLDS + 1
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as toxic (1) or clean (0); other labels are ignored.

    Each word is counted once per document, and documents are deduplicated by text and label. Unless both
    classes are present, no word is predictive and every text gets the same score.
    """
    valid_labels_df = labels.filter(col(label_col).cast("int").isin(0, 1))
    valid_labels_df = valid_labels_df.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
    )
    texts_df = documents.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    labelled_df = (
        bloom_filtered_join(texts_df, valid_labels_df, "id")
        .select("text", "toxic")
        .distinct()
    )
    labelled_df = materialize(
        labelled_df.withColumn("fold", pmod(F.hash("text"), FOLDS))
    )
    lexicon = _build_lexicon(materialize(_word_counts(labelled_df)))
    return _calibrate_model(
        ToxicityModel(documents.sparkSession.sparkContext.broadcast(lexicon)),
        labelled_df,
    )
