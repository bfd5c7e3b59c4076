"""A log-bilinear trigram language model (Mnih and Hinton 2007).

The two context embeddings are multiplied by their position matrices and summed into a predicted
vector. A word's logit, relative to its unigram probability, is the dot product of that prediction
and its embedding, plus its bias. Training uses noise-contrastive estimation (NCE; Mnih and Teh
2012), which avoids summing over the vocabulary; scoring uses the exact softmax normaliser.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 4096
_NOISE_SAMPLES = 16
_NOISE_GROUP_SIZE = 64
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with its ``parameters`` in a flat vector, so models can be averaged.

    ``shares`` is the unigram distribution. Each token is a row of three ids: the previous word,
    the word before that, and the target word.
    """

    parameters: np.ndarray
    shares: np.ndarray
    contexts: int
    dimensions: int

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, contexts: int, dimensions: int
    ) -> LogBilinear:
        """Create a model that predicts the unigram distribution regardless of context."""
        size = (contexts + 2 * dimensions) * dimensions + len(unigram_probs) * (
            dimensions + 1
        )
        model = cls(np.zeros(size, np.float32), unigram_probs, contexts, dimensions)
        context_vectors, position_weights, _ = model._parts(model.parameters)
        context_vectors[:] = np.random.default_rng(0).normal(
            0, 0.1, context_vectors.shape
        )
        position_weights[:] = np.vstack([np.eye(dimensions)] * 2) / 2
        return model

    def train(
        self, tokens: np.ndarray, sum_sq_grads: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad pass over the shuffled tokens, updating the parameters in place.

        ``sum_sq_grads`` accumulates each parameter's squared gradients across passes.
        """
        padded_length = math.ceil(len(tokens) / _NOISE_GROUP_SIZE) * _NOISE_GROUP_SIZE
        tokens = tokens[np.resize(rng.permutation(len(tokens)), padded_length)]
        noise_cdf = np.cumsum(self.shares)[:-1]
        for start in range(0, len(tokens), _BATCH_SIZE):
            batch = tokens[start : start + _BATCH_SIZE]
            draws = rng.random((len(batch) // _NOISE_GROUP_SIZE, _NOISE_SAMPLES))
            gradient = self.gradient(batch, np.searchsorted(noise_cdf, draws))
            sum_sq_grads += gradient**2
            self.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(sum_sq_grads + 1)

    def gradient(self, tokens: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for target words versus noise words.

        Tokens are split into equal-sized groups, each sharing one row of ``noise``.
        """
        _, position_weights, word_vectors = self._parts(self.parameters)
        inputs, predicted = self._predict(tokens)
        grouped = predicted.reshape(len(noise), -1, self.dimensions + 1)
        pos = word_vectors.take(tokens[:, 2], axis=0)
        neg = word_vectors.take(noise, axis=0)
        noise_log_odds = math.log(noise.shape[1])
        pos_error = _sigmoid(noise_log_odds - np.einsum("ij,ij->i", predicted, pos))[
            :, None
        ]
        neg_error = _sigmoid(grouped @ neg.mT - noise_log_odds)
        grad_prediction = (pos_error * pos - (neg_error @ neg).reshape(pos.shape))[
            :, :-1
        ]

        gradient = np.zeros_like(self.parameters)
        grad_contexts, grad_positions, grad_words = self._parts(gradient)
        grad_positions += inputs.T @ grad_prediction
        _scatter_add_rows(
            grad_contexts, tokens[:, :2], grad_prediction @ position_weights.T
        )
        _scatter_add_rows(grad_words, tokens[:, 2], pos_error * predicted)
        _scatter_add_rows(grad_words, noise, -(neg_error.mT @ grouped))
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the log softmax normaliser for every pair of context words.

        Unnormalised probabilities factor into one term per position, so all the sums reduce to a
        single matrix product, computed in batches over the vocabulary.
        """
        context_vectors, position_weights, word_vectors = self._parts(
            self.parameters.astype(np.float64)
        )
        prev1, prev2 = (
            context_vectors @ matrix for matrix in np.split(position_weights, 2)
        )
        sums = np.zeros((self.contexts, self.contexts))
        for start in range(0, len(word_vectors), 1024):
            words = word_vectors[start : start + 1024].T
            priors = self.shares[start : start + 1024]
            prev1_factor = np.exp(prev1 @ words[:-1] + words[-1]) * priors
            sums += prev1_factor @ np.exp(prev2 @ words[:-1]).T
        return np.log(sums).astype(np.float32)

    def log_probabilities(
        self, tokens: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token given its context."""
        word_vectors = self._parts(self.parameters)[2]
        log_probs = (
            np.log(self.shares)[tokens[:, 2]]
            - log_normalisers[tokens[:, 0], tokens[:, 1]]
        )
        for start in range(0, len(tokens), _BATCH_SIZE):
            batch = tokens[start : start + _BATCH_SIZE]
            targets = word_vectors.take(batch[:, 2], axis=0)
            log_probs[start : start + _BATCH_SIZE] += np.einsum(
                "ij,ij->i", self._predict(batch)[1], targets
            )
        return log_probs

    def _predict(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a 1 appended for bias."""
        context_vectors, position_weights, _ = self._parts(self.parameters)
        inputs = context_vectors.take(tokens[:, :2], axis=0).reshape(len(tokens), -1)
        predicted = np.ones((len(tokens), self.dimensions + 1), inputs.dtype)
        predicted[:, :-1] = inputs @ position_weights
        return inputs, predicted

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of context embeddings, position matrices and word embeddings with biases."""
        dim = self.dimensions
        contexts, positions, words = np.split(
            flat, np.cumsum([self.contexts * dim, 2 * dim**2])
        )
        return (
            contexts.reshape(-1, dim),
            positions.reshape(-1, dim),
            words.reshape(-1, dim + 1),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 50)))


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices.reshape(-1, 1) * table.shape[1] + np.arange(
        table.shape[1]
    )
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
