"""Training utilities for labelled documents: folds, bounded sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp

from payeelink.cluster import checkpoint
from payeelink.llm.frames import sample_by_hash

SAMPLE_PER_CLASS = 5_000


@dataclass(frozen=True)
class Fold:
    """A hash-based split: documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate for membership in this fold. Null ids belong to no fold."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


def lookup_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto ``sample`` by ``doc_id``, taking the minimum if an id has several texts.

    ``sample`` must be small enough to broadcast.
    """
    joined = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` distinct ``text`` values for each ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, documents with
    conflicting labels, and labels of unknown documents are ignored.
    """
    valid = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    valid = checkpoint(valid.select("doc_id", "label"))
    neg, pos = (
        sample_by_hash(valid.filter(col("label") == n), per_class) for n in (0, 1)
    )
    return lookup_texts(documents, neg.union(pos)).select("text", "label").distinct()


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-logit))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit logistic regression weights by damped Newton steps, L2-regularized towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + ridge * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-7 and loss(weights - step) > current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        weights = weights - step
    return weights
