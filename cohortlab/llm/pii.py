"""Detect personally identifiable information (PII) with weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. No ground truth
is needed: expectation-maximization estimates each labeler's reliability from their agreement across the whole corpus
(Dawid and Skene, 1979). The resulting soft labels train a logistic span classifier, which also uses shape and
context features. Its positive predictions are added to the spans matched by the strict patterns.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, inline

from cohortlab.llm.batches import add_arrow_columns, text_or_empty
from cohortlab.llm.learning import bounded_sample, minimize, sigmoid
from cohortlab.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    Candidate,
    PiiKind,
    find_candidates,
)
from cohortlab.llm.pii_patterns import Span, find_base_spans
from cohortlab.storage.scratch import materialize

SAMPLE_SIZE = 50_000
FEATURE_SLOTS = 1 << 14
# Pseudo-count: a labeler's prior reliability has the weight of this many observed votes.
PRIOR_VOTES = 50
RELIABILITY_RANGE = (0.55, 0.99)
# The log-odds of a span on which every labeler abstains.
NO_VOTE_LOG_ODDS = -3.0

KIND_ORDER = {kind.name: index for index, kind in enumerate(PII_KINDS)}
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, confidence: double, learned: boolean>>"
EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"


def _matching(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str, list[PiiKind]]]:
    """Yield the index, text and kinds to search for of each row that may contain PII. Most rows contain none."""
    row_indices = np.flatnonzero(
        _matching(texts, "|".join(["[0-9]", *(kind.trigger for kind in PII_KINDS)]))
    )
    matched_texts = texts.take(row_indices)
    trigger_mask = np.column_stack(
        [_matching(matched_texts, kind.trigger) for kind in PII_KINDS]
    )
    for row, text, flags in zip(row_indices, matched_texts.to_pylist(), trigger_mask):
        yield row, text, [kind for kind, flag in zip(PII_KINDS, flags) if flag]


def _featurize_candidate(span: Candidate) -> tuple[int, list[int], list[int]]:
    """Return a candidate's kind index, labeler votes and hashed features."""
    shape = re.sub(
        r"(\D)\1+", r"\1", re.sub(r"\d", "9", re.sub(r"[^\W\d]", "a", span.text))
    )
    feature_keys = (
        "kind",
        f"shape {shape}",
        f"before {span.before[-1:]}",
        f"after {span.after}",
        f"opens {span.text[:4]}",
    )
    features = [
        zlib.crc32(f"{span.kind.name} {key}".encode()) % FEATURE_SLOTS
        for key in feature_keys
    ]
    return KIND_ORDER[span.kind.name], [labeler(span) for labeler in LABELERS], features


def _vote_matrix(votes: np.ndarray) -> np.ndarray:
    """Append an indicator column for spans on which every labeler abstains."""
    return np.column_stack([votes, ~votes.any(axis=1)])


def _vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.log(reliabilities / (1 - reliabilities)),
            np.full(len(reliabilities), NO_VOTE_LOG_ODDS),
        ]
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate the probability that a vote is correct, per kind and labeler, from the counts of all vote patterns."""
    priors = np.tile(list(LABELERS.values()), (len(PII_KINDS), 1))
    # Ignore single-vote patterns: they carry no agreement signal and would only slow convergence.
    weights = np.abs(votes) * (counts * (np.abs(votes).sum(axis=1) > 1))[:, None]
    kind_mask = np.arange(len(PII_KINDS))[:, None] == kinds
    current = priors
    while True:
        log_odds = (_vote_weights(current)[kinds] * _vote_matrix(votes)).sum(axis=1)
        n_correct = kind_mask @ (weights * sigmoid(votes * log_odds[:, None]))
        updated = np.clip(
            (n_correct + PRIOR_VOTES * priors) / (kind_mask @ weights + PRIOR_VOTES),
            *RELIABILITY_RANGE,
        )
        if np.abs(updated - current).max() < 1e-8:
            return updated
        current = updated


def placeholder_edits(spans: list[Span]) -> list[tuple[int, int, str]]:
    """Merge overlapping spans and return edits, last to first, that replace each with a tag like ``[EMAIL]``."""
    edits: list[tuple[int, int, str]] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if edits and span.start < edits[-1][1]:
            edits[-1] = (edits[-1][0], max(edits[-1][1], span.end), edits[-1][2])
        else:
            edits.append((span.start, span.end, f"[{span.kind.upper()}]"))
    return edits[::-1]


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier: labeler reliabilities, per-kind vote weights and hashed feature weights."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def log_odds(
        self, kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        return (self.vote_weights[kinds] * _vote_matrix(votes)).sum(
            axis=1
        ) + self.feature_weights[features].sum(axis=1)

    def _spans(self, text: str, kinds: list[PiiKind]) -> list[Span]:
        spans = find_base_spans(text)
        candidates = list(find_candidates(text, kinds))
        if candidates:
            scores = sigmoid(
                self.log_odds(
                    *map(np.array, zip(*map(_featurize_candidate, candidates)))
                )
            )
            covered = np.zeros(len(text), bool)
            for span in spans:
                covered[span.start : span.end] = True
            for span, score in zip(candidates, scores):
                if score > 0.5 and not covered[span.start : span.end].all():
                    spans.append(
                        Span(span.kind.name, span.start, span.end, score, True)
                    )
                    covered[span.start : span.end] = True
        return sorted(
            spans, key=lambda span: (span.start, KIND_ORDER[span.kind], span.end)
        )

    def find(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``spans``: ``kind``, ``start``, ``end`` (code points, exclusive), ``confidence``, ``learned``.

        All strict pattern matches are included; predicted spans are added only if they cover additional characters.
        Spans are sorted by start, then kind. The full text is searched, and null or empty text has no spans.
        Rows are processed independently, so duplicates and null ids pass through, and empty input gives empty output.
        """

        def find_spans(texts: pa.Array):
            spans_by_row = {
                row: self._spans(text, kinds)
                for row, text, kinds in _prefilter_texts(texts)
            }
            return [[spans_by_row.get(row, []) for row in range(len(texts))]]

        return add_arrow_columns(
            documents, find_spans, f"spans {SPANS_TYPE}", text_or_empty(text_col)
        )

    def redact(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the spans that ``find`` detects with tags like ``[EMAIL]``. Null and PII-free texts are unchanged."""

        def redact_batch(texts: pa.Array):
            replace_mask = np.zeros(len(texts), bool)
            redacted_texts = []
            for row, text, kinds in _prefilter_texts(texts.fill_null("")):
                parts, offset = [], 0
                for start, end, tag in reversed(
                    placeholder_edits(self._spans(text, kinds))
                ):
                    parts += text[offset:start], tag
                    offset = end
                replace_mask[row] = True
                redacted_texts.append("".join(parts) + text[offset:])
            return [
                pc.replace_with_mask(
                    texts, replace_mask, pa.array(redacted_texts, texts.type)
                )
            ]

        return add_arrow_columns(
            documents,
            redact_batch,
            f"`{text_col}` string",
            col(text_col).cast("string"),
        )


def with_pattern_edits(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace ``edits``, the redactions for strict pattern matches. No fitted model is required."""

    def compute_edits(texts: pa.Array):
        flags = _matching(texts, "[0-9@]")
        return [
            [
                placeholder_edits(find_base_spans(texts[row].as_py())) if flag else []
                for row, flag in enumerate(flags)
            ]
        ]

    return add_arrow_columns(
        documents, compute_edits, f"edits {EDITS_TYPE}", text_or_empty(text_col)
    )


def _column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1)


def _train_classifier(label_model: PiiModel, examples: pa.Table) -> PiiModel:
    """Fit the classifier to the label model's soft labels.

    The Gaussian prior is centered on half the label model's vote weights, so predictions on unseen cases match
    the label model while leaving a residual for the other features to fit.
    """
    kinds = examples["kind"].to_numpy()
    votes = _column_to_matrix(examples, "votes")
    features = _column_to_matrix(examples, "features")
    targets = sigmoid(label_model.log_odds(kinds, votes, features))
    kind_mask = np.arange(len(PII_KINDS))[:, None] == kinds

    def build_model(delta: np.ndarray) -> PiiModel:
        vote_delta = delta[FEATURE_SLOTS:].reshape(len(PII_KINDS), -1)
        return PiiModel(
            label_model.reliabilities,
            label_model.vote_weights / 2 + vote_delta,
            delta[:FEATURE_SLOTS],
        )

    def loss_and_grad(delta: np.ndarray):
        logits = build_model(delta).log_odds(kinds, votes, features)
        errors = sigmoid(logits) - targets
        feature_grad = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), FEATURE_SLOTS
        )
        vote_grad = kind_mask @ (_vote_matrix(votes) * errors[:, None])
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + delta @ delta / 2
        return loss, np.concatenate([feature_grad, vote_grad.ravel()]) + delta

    return build_model(
        minimize(
            loss_and_grad,
            np.zeros(FEATURE_SLOTS + label_model.vote_weights.size),
            tolerance=1e-7,
        )
    )


def fit_pii(
    documents: DataFrame, text_col: str = "text", *, sample_size: int = SAMPLE_SIZE
) -> PiiModel:
    """Estimate labeler reliabilities from all candidates, then fit the classifier on ``sample_size`` of them.

    Candidates with identical kind, votes and features, such as those from duplicate documents, are deduplicated.
    If there are no candidates, return the label model with the prior reliabilities.
    """

    def featurize_batch(texts: pa.Array):
        features_by_row = {
            row: list(map(_featurize_candidate, find_candidates(text, kinds)))
            for row, text, kinds in _prefilter_texts(texts)
        }
        return [[features_by_row.get(row, []) for row in range(len(texts))]]

    schema = "found array<struct<kind: int, votes: array<int>, features: array<int>>>"
    candidates = add_arrow_columns(
        documents.select(text_col), featurize_batch, schema, text_or_empty(text_col)
    )
    candidates = materialize(
        candidates.select(inline(array_distinct("found"))).distinct()
    )
    vote_patterns = sorted(candidates.groupBy("kind", "votes").count().collect())
    kinds, votes, counts = (
        np.array([pattern[field] for pattern in vote_patterns], int)
        for field in range(3)
    )
    reliabilities = estimate_reliabilities(
        kinds, votes.reshape(-1, len(LABELERS)), counts
    )
    label_model = PiiModel(
        reliabilities, _vote_weights(reliabilities), np.zeros(FEATURE_SLOTS)
    )
    examples = bounded_sample(candidates, sample_size).toArrow()
    return _train_classifier(label_model, examples) if len(examples) else label_model
