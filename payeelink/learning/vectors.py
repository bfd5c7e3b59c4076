"""A surrogate for an unavailable embedding model, trained on its precomputed embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payeelink.cluster import checkpoint, spread
from payeelink.columns import EMBEDDING, FEATURES
from payeelink.search.scorers import to_unit_matrix
from payeelink.search.texts import count_trigrams, with_trigrams

# L2 regularization strength; keeps the vectors of rare trigrams small.
_RIDGE = 0.1

_TYPICAL_TRIGRAMS = 20
_VECTOR = pa.list_(pa.float32())


@dataclass(frozen=True)
class TrigramVectors:
    """Embeds a text as the sum of its learned trigram vectors.

    ``weights`` has a row per dimension and a column per trigram. There are at most 79,507 trigrams,
    so the model stays small regardless of training set size.
    """

    trigrams: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, dimensions: int, max_iter: int = 8) -> TrigramVectors:
        """Fit a ridge regression on rows with ``text`` and a valid ``embedding``.

        Uses the conjugate gradient method, with one pass over the data per iteration.
        """
        train_df = checkpoint(
            with_trigrams(spread(df.distinct(), "text"), "text").drop("text")
        )
        counts = count_trigrams(train_df)
        weights = np.zeros((dimensions, len(counts)))
        if counts.empty:
            return cls(counts.index, weights)

        # Diagonal preconditioner: approximates each trigram's total weight across all texts.
        scale = counts.to_numpy() / _TYPICAL_TRIGRAMS + _RIDGE
        residual = cls(counts.index, weights)._sums_by_trigram(train_df, supplied=True)
        direction = residual / scale
        error = (residual**2 / scale).sum()
        for _ in range(max_iter):
            if error < 1e-12:
                break
            matvec = (
                cls(counts.index, direction)._sums_by_trigram(train_df)
                + _RIDGE * direction
            )
            step = error / (direction * matvec).sum()
            weights = weights + step * direction
            residual = residual - step * matvec
            error, prev_error = (residual**2 / scale).sum(), error
            direction = residual / scale + error / prev_error * direction
        return cls(counts.index, weights)

    def embed(self, texts: DataFrame) -> DataFrame:
        """Return a unit-norm ``embedding`` per distinct ``text``; null if no trigram is known."""

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = self._sums_by_text(batch[FEATURES]).T
                norms = np.linalg.norm(sums, axis=1)
                vectors = [
                    row / norm if norm else None for row, norm in zip(sums, norms)
                ]
                yield batch.select(["text"]).append_column(
                    EMBEDDING, pa.array(vectors, _VECTOR)
                )

        trigram_df = with_trigrams(spread(texts, "text"), "text")
        return trigram_df.mapInArrow(
            embed_batches, f"text string, {EMBEDDING} array<float>"
        )

    def _memberships(
        self, features: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text and trigram indices of known trigrams, and a length normalizer per text."""
        sizes = features.value_lengths().to_numpy()
        text_idx = np.repeat(np.arange(len(features)), sizes)
        trigram_idx = self.trigrams.get_indexer(features.flatten().to_numpy())
        return (
            text_idx[trigram_idx >= 0],
            trigram_idx[trigram_idx >= 0],
            sizes.clip(1) ** -0.5,
        )

    def _sums_by_text(self, features: pa.Array) -> np.ndarray:
        text_idx, trigram_idx, scale = self._memberships(features)
        return scale * [
            np.bincount(text_idx, row[trigram_idx], len(features))
            for row in self.weights
        ]

    def _sums_by_trigram(
        self, train_df: DataFrame, supplied: bool = False
    ) -> np.ndarray:
        """Sum text vectors per trigram: input embeddings if ``supplied``, otherwise predictions."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(self.weights)
            for batch in batches:
                features = batch[FEATURES]
                vectors = (
                    to_unit_matrix(batch[EMBEDDING]).T
                    if supplied
                    else self._sums_by_text(features)
                )
                text_idx, trigram_idx, scale = self._memberships(features)
                sums += [
                    np.bincount(trigram_idx, row[text_idx], sums.shape[1])
                    for row in vectors * scale
                ]
            yield pa.record_batch(
                {"dimension": np.arange(len(sums)), "sums": list(sums)}
            )

        input_df = train_df if supplied else train_df.select(FEATURES)
        partial_sums = input_df.mapInArrow(
            sum_partition, "dimension long, sums array<double>"
        )
        total = vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias(
            "sums"
        )
        totals = (
            partial_sums.groupBy("dimension").agg(total).toArrow().sort_by("dimension")
        )
        return np.stack(totals["sums"].to_numpy())
