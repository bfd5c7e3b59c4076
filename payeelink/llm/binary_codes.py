"""Balanced binary codes for vectors, learned by iterative quantisation (Gong and Lazebnik 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_STEPS = 20
_TABLES_PER_ROTATION = 3
_TRIAL_PAIRS = 4_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow. Rows must be non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimizes the binary quantisation error of centred points.

    Starts from a random rotation, then alternates taking signs and solving the Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a unit vector as a binary code, split into one key per Hamming table.

    ``planes`` has shape (dimensions, tables, key bits).
    """

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_tables: int,
        key_bits: int,
        min_cosine: float,
        recall: float,
    ) -> BinaryCoder:
        """Fit the codes on half of a sample of unit vectors and validate them on both halves.

        The leading principal components are rotated from several random initializations until
        there are enough bits for all tables. Keys are then truncated until pairs exactly at
        ``min_cosine`` collide in at least one table with probability ``recall``. The fallback is
        zero-bit keys, which amounts to brute-force comparison.
        """
        rng = np.random.default_rng(0)
        splits = [split for split in (sample[::2], sample[1::2]) if len(split)]
        centre = splits[0].mean(axis=0)
        dimensions = sample.shape[1]
        centred = splits[0] - centre
        num_components = min(dimensions, _TABLES_PER_ROTATION * key_bits)
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -num_components:
        ]
        restarts = range(math.ceil(num_tables * key_bits / num_components))
        planes = np.hstack(
            [components @ learn_rotation(centred @ components, rng) for _ in restarts]
        )
        coder = cls(
            centre,
            planes[:, : num_tables * key_bits].reshape(
                dimensions, num_tables, key_bits
            ),
        )
        num_bits = min(
            coder._safe_bits(split, sample, min_cosine, recall, rng) for split in splits
        )
        return replace(
            coder, planes=coder.planes[:, : num_tables if num_bits else 1, :num_bits]
        )

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes, with shape (vectors, tables, key bits)."""
        return np.tensordot(vectors - self.centre, self.planes, axes=1) > 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's integer hash key for each table."""
        return self.bits(vectors) @ (
            1 << np.arange(self.planes.shape[2], dtype=np.int32)
        )

    def _safe_bits(
        self,
        vectors: np.ndarray,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the maximum key length that achieves ``recall`` at ``min_cosine``.

        Each trial pairs a vector with a copy rotated towards a random vector from ``sample``.
        """
        if vectors.shape[1] == 1:
            return 0
        points, targets = (rng.choice(rows, _TRIAL_PAIRS) for rows in (vectors, sample))
        targets = targets + rng.normal(scale=1e-6, size=targets.shape)
        orthogonal = normalize_rows(
            targets - points * np.sum(targets * points, axis=1, keepdims=True)
        )
        rotated = min_cosine * points + math.sqrt(1 - min_cosine**2) * orthogonal
        prefix_matches = np.cumprod(
            self.bits(points) == self.bits(rotated), axis=2, dtype=np.int8
        )
        return int(
            np.quantile(
                prefix_matches.sum(axis=2).max(axis=1), 1 - recall, method="lower"
            )
        )
