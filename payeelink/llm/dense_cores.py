"""Find dense clusters of near-duplicate vectors, to count their links without pairwise comparison.

By the triangle inequality, all vectors within half the threshold angle of a centre link with each
other, forming that centre's core. The choice of centres affects performance, but not which vectors
truly link.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from payeelink.llm.binary_codes import normalize_rows

NO_CORE = -1

_MIN_CORE_SAMPLES = 8
_BATCH_ROWS = 256
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseCores:
    """Core centres and their membership threshold.

    ``centres`` holds unit vectors, densest first. ``reach`` is the minimum cosine similarity
    between a core member and its centre.
    """

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> DenseCores:
        """Find cores with at least ``_MIN_CORE_SAMPLES`` members in a sample of unit vectors.

        Seeds are picked greedily by descending degree. Each centre is the normalized mean of a
        seed's unassigned neighbours.
        """
        min_core_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
        blocks = np.split(sample, range(_BATCH_ROWS, len(sample), _BATCH_ROWS))
        degrees = np.concatenate(
            [(block @ sample.T >= min_cosine).sum(axis=1) for block in blocks]
        )
        seeds = np.argsort(-degrees, kind="stable")[
            : np.count_nonzero(degrees >= _MIN_CORE_SAMPLES)
        ]
        unassigned = np.ones(len(sample), bool)
        centres = []
        for seed in seeds:
            if unassigned[seed]:
                neighbours = unassigned & (sample @ sample[seed] >= min_cosine)
                centre = normalize_rows(sample[neighbours].sum(axis=0, keepdims=True))[
                    0
                ]
                if (
                    np.count_nonzero(sample[neighbours] @ centre >= min_core_cosine)
                    >= _MIN_CORE_SAMPLES
                ):
                    centres.append(centre)
                unassigned &= ~neighbours
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_core_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each unit vector, or ``NO_CORE``."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CORE)
        in_core = vectors @ self.centres.T >= self.reach
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1), NO_CORE)

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Replace each core's members with its centre, so they don't dominate the sample."""
        return np.vstack([sample[self.of(sample) == NO_CORE], self.centres])
