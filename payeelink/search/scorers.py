"""Executor-side similarity scoring of a query batch against a bounded set of entries."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# Parallel arrays of query indices, entry indices and similarities.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Tolerance for rounding error in bounds, which are computed in single precision.
MARGIN = 2e-5

# Number of entries per matrix multiplication, sized to fit the CPU cache.
_CACHED_ENTRIES = 1024


class Ranker(Protocol):
    """Selects the top entries for a batch of queries preprocessed by its index."""

    def best(self, queries: Any, floors: np.ndarray, k: int) -> Pairs:
        """Return each query's top ``k`` pairs that meet its floor, sorted by query, then rank."""


def concat_pairs(chunks: Iterable[Pairs]) -> Pairs:
    """Concatenate chunks of pairs."""
    empty = np.empty(0, int), np.empty(0, int), np.empty(0)
    return tuple(np.concatenate(values) for values in zip(empty, *chunks))


def top_k_pairs(pairs: Pairs, k: int, decimals: int) -> Pairs:
    """Return each query's top ``k`` distinct pairs, sorted by query, then rank."""
    query_idx, entry_idx, similarity = pairs
    order = np.lexsort((entry_idx, -similarity.round(decimals), query_idx))
    order = order[
        np.diff(query_idx[order], prepend=-1) | np.diff(entry_idx[order], prepend=-1)
        != 0
    ]
    order = order[places(query_idx[order]) < k]
    return tuple(values[order] for values in pairs)


def places(query_idx: np.ndarray) -> np.ndarray:
    """Return each pair's 0-based rank within its query. Pairs must be sorted by query."""
    counts = np.bincount(query_idx)
    return np.arange(len(query_idx)) - (counts.cumsum() - counts)[query_idx]


def raise_floors_in_place(
    floors: np.ndarray,
    query_idx: np.ndarray,
    similarity: ArrayLike,
    k: int,
    decimals: int,
) -> None:
    """Raise each query's floor to just below its ``k``-th ranked similarity, so ties still pass."""
    is_kth = places(query_idx) == k - 1
    new_floors = np.asarray(similarity)[is_kth] - 2 * 10.0**-decimals
    floors[query_idx[is_kth]] = np.maximum(floors[query_idx[is_kth]], new_floors)


def compute_top_k_floors(
    floors: np.ndarray, similarities: np.ndarray, k: int | None
) -> np.ndarray:
    """Return a column vector of floors, each raised to its row's ``k``-th highest similarity."""
    if k is not None and k <= similarities.shape[1]:
        floors = np.maximum(floors, np.partition(similarities, -k, axis=1)[:, -k])
    return (floors - MARGIN).astype(np.float32)[:, None]


class Scorer(ABC):
    """Finds each query's top entries, computing similarities only for viable candidates."""

    # Similarities that are equal at this precision are tied; the lower entry index ranks first.
    decimals: int
    # Lower bound on the similarity of any hit.
    lowest: float
    # Number of queries scored per chunk, which bounds task memory.
    chunk_rows: int

    @abstractmethod
    def __init__(self, entries: pa.Array):
        """Preprocess the entry features. Requires at least one entry."""

    @abstractmethod
    def _score_chunk(
        self, queries: pa.Array, floors: np.ndarray, k: int | None
    ) -> Pairs:
        """Return a superset of the pairs that meet their query's floor and are in its top ``k``."""

    def pairs(
        self, queries: pa.Array, floors: np.ndarray, k: int | None
    ) -> Iterator[Pairs]:
        """For each query chunk, yield the top-``k`` candidate pairs that meet their floor."""
        for start in range(0, len(queries), self.chunk_rows):
            chunk = slice(start, start + self.chunk_rows)
            query_idx, entry_idx, similarity = self._score_chunk(
                queries[chunk], floors[chunk], k
            )
            meets_floor = similarity >= floors[chunk][query_idx]
            yield query_idx[meets_floor] + start, entry_idx[meets_floor], similarity[
                meets_floor
            ]

    def best(self, queries: pa.Array, floors: np.ndarray, k: int) -> Pairs:
        """Return each query's top ``k`` pairs that meet its floor, sorted by query, then rank."""
        chunks = self.pairs(queries, floors, k)
        return concat_pairs(top_k_pairs(chunk, k, self.decimals) for chunk in chunks)


class CosineScorer(Scorer):
    """Scores vectors by cosine similarity.

    Entries are split into fixed-size groups (``bundles``). A float32 matrix multiplication finds
    each group's maximum cosine, and only groups that may contain a hit are rescored in float64.
    """

    decimals = 9
    lowest = -2.0

    def __init__(self, entries: pa.Array):
        self.count = len(entries)
        self.depth = max(1, math.isqrt(len(entries) // 128))
        self.chunk_rows = max(128, 2**18 // self.count)
        padded = np.pad(
            to_unit_matrix(entries),
            [(0, -self.count % self.depth), (0, 0)],
            mode="edge",
        )
        self.bundles = padded.reshape(-1, self.depth, padded.shape[1])
        chunks = np.array_split(self.bundles, math.ceil(self.count / _CACHED_ENTRIES))
        self.rough_pieces = [np.vstack(chunk, dtype=np.float32) for chunk in chunks]

    def _score_chunk(
        self, queries: pa.Array, floors: np.ndarray, k: int | None
    ) -> Pairs:
        vectors = to_unit_matrix(queries)
        vectors_f32 = vectors.astype(np.float32).T
        shape = -1, self.depth, len(queries)
        maxima = [
            (chunk @ vectors_f32).reshape(shape).max(axis=1)
            for chunk in self.rough_pieces
        ]
        group_maxima = np.ascontiguousarray(np.vstack(maxima).T)
        top_k_floors = compute_top_k_floors(floors, group_maxima, k)

        def rescore(candidates: np.ndarray) -> Pairs:
            query_idx, group = np.divmod(candidates, len(self.bundles))
            cosines = np.einsum(
                "ijk,ik->ij", self.bundles[group], vectors[query_idx]
            ).clip(-1, 1)
            entry_idx = group[:, None] * self.depth + np.arange(self.depth)
            mask = (cosines >= top_k_floors[query_idx]) & (entry_idx < self.count)
            return query_idx[np.nonzero(mask)[0]], entry_idx[mask], cosines[mask]

        candidates = np.flatnonzero(group_maxima >= top_k_floors)
        num_chunks = 1 + len(candidates) * self.depth // _CACHED_ENTRIES
        return concat_pairs(map(rescore, np.array_split(candidates, num_chunks)))


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack non-zero vectors of equal dimension into a matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
