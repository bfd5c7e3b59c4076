"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a weighted sum of its text features, and the probability that it is
preferred to another is the sigmoid of their strength difference. Weights are fitted on preference
pairs, then the corpus is filtered at a strength quantile. Null or empty texts are scored normally,
with all-zero features, and tied documents are kept or dropped together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, floor

from payeelink.cluster import checkpoint
from payeelink.llm.batches import to_matrix, map_text_chunks
from payeelink.llm.frames import sample_by_hash
from payeelink.llm.labelled import (
    SAMPLE_PER_CLASS,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
    lookup_texts,
)
from payeelink.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    places,
    build_translation_table,
)

MAX_PAIRS = 100_000

# Byte classes whose relative frequencies are features. Lowercase and non-ASCII letters are omitted.
_BYTE_CLASSES = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"[\r\n]",
    rb"[.,;:]",
    rb"[!?]",
    rb"['\"()\-]",
    rb"[/@_=+]",
    rb"[#$%&*|~^`<>\[\]{}\\]",
    rb"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES]
        for byte in range(256)
    ],
    float,
)
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 5) + 2
_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE)
_STEPS_PER_UNIT = 64


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return a row per text: byte and word ratios, their square roots, and two log lengths."""
    words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
    text_indices = words.owners
    byte_lengths = np.array([len(text) for text in texts])
    word_counts = np.maximum(words.per_text, 1)

    def word_ratio(matched_text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_indices, minlength=len(texts)) / word_counts

    word_keys = text_indices << 32 | words.codes
    sorted_keys = np.sort(word_keys)
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    ratios = np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(byte_lengths, 1)[:, None],
            word_ratio(text_indices[words.lengths <= 3]),
            word_ratio(text_indices[words.lengths > 20]),
            word_ratio(text_indices[1:][sorted_keys[1:] == sorted_keys[:-1]]),
            word_ratio(text_indices[1:][word_keys[1:] == word_keys[:-1]]),
            word_ratio(text_indices[2:][word_keys[2:] == word_keys[:-2]]),
        ]
    )
    log_lengths = np.log1p([words.per_text, byte_lengths / word_counts]).T
    return np.hstack([ratios, np.sqrt(ratios), log_lengths / 10])


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with feature ``weights`` and, if fit on labels, a decision ``boundary``."""

    weights: np.ndarray
    boundary: float = -np.inf

    @classmethod
    def from_preferences(
        cls, documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
    ) -> QualityRanker:
        """Fit on at most ``max_pairs`` rows of ``better`` and ``worse`` document ids.

        Pairs that reference an unknown document are ignored.
        """
        pairs = checkpoint(
            sample_by_hash(preferences.select("better", "worse"), max_pairs)
        )
        pair_docs = pairs.select(
            explode(array("better", "worse")).alias("doc_id")
        ).distinct()
        doc_ids, features = _collect_features(
            lookup_texts(documents, pair_docs), "doc_id"
        )
        pair_indices = np.stack(
            [places(column, doc_ids) for column in pairs.toArrow().columns]
        )
        return cls._fit(features, *pair_indices[:, (pair_indices >= 0).all(axis=0)])

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        per_class: int = SAMPLE_PER_CLASS,
        max_pairs: int = MAX_PAIRS,
    ) -> QualityRanker:
        """Fit on random pairs in which a document with ``label`` 1 is preferred to one with 0.

        At most ``per_class`` documents per label are used. If either class is missing, the
        weights are zero, so all documents tie and are kept.
        """
        targets, features = _collect_features(
            sample_labelled_texts(documents, labels, per_class), "label"
        )
        order = np.lexsort([targets, *features.T])
        is_positive = targets.to_numpy()[order] == 1
        features = features[order]
        positives = np.flatnonzero(is_positive)
        negatives = np.flatnonzero(~is_positive)
        if not len(positives) or not len(negatives):
            return cls(np.zeros(_NUM_FEATURES))
        rng = np.random.default_rng(0)
        n_pairs = min(max_pairs, len(positives) * len(negatives))
        ranker = cls._fit(
            features, rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)
        )
        return replace(
            ranker, boundary=_best_threshold(features @ ranker.weights, is_positive)
        )

    @classmethod
    def _fit(
        cls, features: np.ndarray, better: np.ndarray, worse: np.ndarray
    ) -> QualityRanker:
        differences = features[better] - features[worse]
        return cls(
            fit_logistic(
                differences, np.ones(len(better)), np.zeros(_NUM_FEATURES), ridge=0.1
            )
        )

    def strength(self) -> Column:
        """Return the Bradley-Terry strength of each ``text``. Only differences are meaningful."""

        def rank_quality(texts: list[bytes]) -> pa.Array:
            return pa.array((text_features(texts) * self.weights).sum(axis=1))

        return map_text_chunks(rank_quality, "double")

    def threshold(self, documents: DataFrame, drop_share: float | None = None) -> float:
        """Return the strength threshold that drops at most ``drop_share`` of the documents.

        ``drop_share`` defaults to the fraction of documents below the decision boundary, so nothing
        is dropped from a clean corpus. Strengths are counted in bins of width 1/64 (a few thousand
        at most, since the features are bounded), and the threshold lies midway between two bins.
        """
        if drop_share is not None and not 0 <= drop_share <= 1:
            raise ValueError(f"drop_share must be from 0 to 1, not {drop_share}")
        bin_index = floor(self.strength() * _STEPS_PER_UNIT).alias("step")
        histogram = sorted(
            documents.select(bin_index).groupBy("step").count().collect()
        )
        if not histogram:
            return 0.0
        bins, counts = np.array(histogram).T
        bin_centers = (bins + 0.5) / _STEPS_PER_UNIT
        cdf = np.cumsum(counts) / counts.sum()
        if drop_share is None:
            drop_share = cdf[bin_centers < self.boundary].max(initial=0)
        return float(
            _candidate_thresholds(bin_centers)[
                np.searchsorted(cdf, drop_share, side="right")
            ]
        )


def score_quality(
    documents: DataFrame, ranker: QualityRanker, drop_share: float | None = None
) -> DataFrame:
    """Add ``score``: the probability that a document is preferred to one at the threshold."""
    threshold = ranker.threshold(documents, drop_share)
    return documents.withColumn("score", sigmoid(ranker.strength() - threshold))


def drop_low_quality(
    documents: DataFrame, ranker: QualityRanker, drop_share: float | None = None
) -> DataFrame:
    """Keep documents whose ``score_quality`` is at least 0.5, leaving the schema unchanged."""
    return documents.filter(
        ranker.strength() >= ranker.threshold(documents, drop_share)
    )


def _collect_features(
    sample: DataFrame, passthrough_col: str
) -> tuple[pa.Array, np.ndarray]:
    def extract_features(texts: list[bytes]) -> pa.Array:
        return pa.array(list(text_features(texts)))

    table = sample.select(
        passthrough_col, map_text_chunks(extract_features, "array<double>")
    ).toArrow()
    return table[0].combine_chunks(), to_matrix(table[1], _NUM_FEATURES)


def _candidate_thresholds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the midpoints between consecutive values, plus one threshold beyond each end."""
    padded = np.concatenate(
        [[sorted_values[0] - 1], sorted_values, [sorted_values[-1] + 1]]
    )
    return (padded[:-1] + padded[1:]) / 2


def _best_threshold(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the lowest threshold that misclassifies the fewest labelled documents."""
    unique_strengths, inverse = np.unique(strengths, return_inverse=True)
    errors = np.cumsum(np.bincount(inverse, np.where(is_positive, 1, -1)))
    return float(_candidate_thresholds(unique_strengths)[np.argmin([0, *errors])])
