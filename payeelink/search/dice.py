"""Compute Dice coefficients between sets of 32-bit hashes within a search task."""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payeelink.search.scorers import (
    MARGIN,
    Pairs,
    Scorer,
    concat_pairs,
    compute_top_k_floors,
)

# Minimum threshold for prefiltering to pay off, and minimum entries for it to use posting lists.
SIFTED_FLOOR, LISTED_ENTRIES = 0.7, 3000


class DiceScorer(Scorer):
    """Scores each query with the cheaper of two exact strategies.

    With a high threshold, entries are prefiltered by bit sketch and the candidates are verified.
    Otherwise, or if too many candidates remain, the query's overlap with every entry is counted.
    """

    decimals = 14
    lowest = 1e-12

    def __init__(self, entries: pa.Array):
        self.positions = np.argsort(entries.value_lengths(), kind="stable")
        self.entries = SketchedSets(entries.take(self.positions))
        self.chunk_rows = min(max(2**22 // len(entries), 32), 256)

    @cached_property
    def _lists(self) -> _InvertedIndex:
        return _InvertedIndex(self.entries)

    @cached_property
    def _tally(self) -> _OverlapCounter:
        return _OverlapCounter(self._lists)

    def _score_chunk(
        self, queries: pa.Array, thresholds: np.ndarray, k: int | None
    ) -> Pairs:
        results, unscored = [], np.arange(len(queries))
        if thresholds.min() >= SIFTED_FLOOR:
            scored_pairs, unscored = self._sift(
                SketchedSets(queries), thresholds - MARGIN
            )
            results.append(scored_pairs)
        if len(unscored):
            query_idx, entry_idx, similarity = self._tally.pairs(
                SketchedSets(queries.take(unscored)), thresholds[unscored], k
            )
            results.append((unscored[query_idx], entry_idx, similarity))
        query_idx, entry_idx, similarity = concat_pairs(results)
        return query_idx, self.positions[entry_idx], similarity

    def _sift(
        self, queries: SketchedSets, thresholds: np.ndarray
    ) -> tuple[Pairs, np.ndarray]:
        """Prefilter pairs by sketch and score the remaining candidates.

        Returns a superset of the pairs that meet their threshold, and the indices of the queries
        that were skipped because overlap counting is faster for them.
        """
        entries = self.entries
        num_entries = len(self.positions)
        if num_entries >= LISTED_ENTRIES:
            query_idx, entry_idx, needs_fallback = self._lists.alike(
                queries, thresholds
            )
        else:
            (query_idx, entry_idx), needs_fallback = (
                _prefilter_by_sketch(queries, entries, thresholds.min()),
                False,
            )

        is_candidate = (
            queries.dice_at_most(query_idx, entries, entry_idx) >= thresholds[query_idx]
        )
        pair_keys = np.unique(
            query_idx[is_candidate] * num_entries + entry_idx[is_candidate]
        )
        needs_fallback |= (
            np.bincount(pair_keys // num_entries, minlength=len(thresholds))
            > 16 + num_entries // 256
        )
        query_idx, entry_idx = np.divmod(
            pair_keys[~needs_fallback[pair_keys // num_entries]], num_entries
        )
        return (
            query_idx,
            entry_idx,
            queries.dice(query_idx, entries, entry_idx),
        ), np.flatnonzero(needs_fallback)


def intersect_rowwise(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and elements of the row-wise intersections, in ``left`` order."""
    (left_rows, left_elements), (right_rows, right_elements) = (
        SketchedSets(left).members(),
        SketchedSets(right).members(),
    )
    left_keys = (left_rows << 32) + left_elements
    right_keys = np.sort((right_rows << 32) + right_elements)
    is_shared = (
        right_keys[right_keys.searchsorted(left_keys).clip(max=len(right_keys) - 1)]
        == left_keys
    )
    return left_rows[is_shared], left_elements[is_shared]


class SketchedSets:
    """Arrow lists of distinct hashes, with their sizes and bit sketches."""

    def __init__(self, arrays: pa.Array):
        self.arrays = arrays
        self.sizes = arrays.value_lengths().to_numpy().astype(float)

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and value of every element."""
        rows = pc.list_parent_indices(self.arrays).to_numpy()
        return rows, self.arrays.flatten().to_numpy().astype(np.int64)

    def dice(
        self, rows: np.ndarray, other: SketchedSets, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the Dice coefficient of each pair of sets at ``rows`` and ``other_rows``."""
        pair_idx, _ = intersect_rowwise(
            self.arrays.take(rows), other.arrays.take(other_rows)
        )
        overlaps = np.bincount(pair_idx, minlength=len(rows))
        return 2 * overlaps / (self.sizes[rows] + other.sizes[other_rows])

    def dice_at_most(
        self, rows: np.ndarray, other: SketchedSets, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return a cheap Dice upper bound: each differing sketch bit implies an unshared element."""
        differing_bits = self.fine_sketches.take(rows, 0) ^ other.fine_sketches.take(
            other_rows, 0
        )
        hamming_distances = np.bitwise_count(differing_bits) @ np.ones(4, np.float32)
        return 1 - hamming_distances / (self.sizes[rows] + other.sizes[other_rows])

    @cached_property
    def fine_sketches(self) -> np.ndarray:
        """A 256-bit sketch of each set (four 64-bit words), in which each element flips one bit."""
        words, (rows, elements) = (
            np.zeros((len(self.sizes), 4), np.uint64),
            self.members(),
        )
        bit_masks = np.uint64(1) << (elements & 63).astype(np.uint64)
        np.bitwise_xor.at(words.ravel(), 4 * rows + (elements >> 6 & 3), bit_masks)
        return words

    @cached_property
    def coarse_sketches(self) -> np.ndarray:
        """The fine sketches, each XOR-folded into one 64-bit word."""
        return np.bitwise_xor.reduce(self.fine_sketches, axis=1)


def _prefilter_by_sketch(
    queries: SketchedSets, entries: SketchedSets, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and entry indices of pairs that may meet the threshold, by coarse sketch."""
    query_tolerance, entry_tolerance = (
        ((1 - threshold) * sets.sizes).clip(max=64) for sets in (queries, entries)
    )
    excess_bits = np.bitwise_count(
        queries.coarse_sketches[:, None] ^ entries.coarse_sketches
    )
    excess_bits = excess_bits.view(np.int8) - entry_tolerance.astype(np.int8)
    return np.divmod(
        np.flatnonzero(
            excess_bits <= np.ceil(query_tolerance).astype(np.int8)[:, None]
        ),
        len(entry_tolerance),
    )


class _InvertedIndex:
    """Posting lists by element. Entries must be sorted by size; each list preserves that order."""

    def __init__(self, entries: SketchedSets):
        self.entries = entries
        entry_idx, elements = entries.members()
        self.postings = np.sort(elements << 32 | entry_idx)
        self.holders = self.postings.astype(np.int32)
        self.elements, self.lengths = np.unique(self.postings >> 32, return_counts=True)
        self.starts = self.lengths.cumsum() - self.lengths

    @cached_property
    def _sketches(self) -> np.ndarray:
        return self.entries.coarse_sketches[self.holders]

    def locate(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's posting list offset in ``holders`` and length (0 if not indexed)."""
        positions = self.elements.searchsorted(elements).clip(
            max=len(self.elements) - 1
        )
        return self.starts[positions], self.lengths[positions] * (
            self.elements[positions] == elements
        )

    def alike(
        self, queries: SketchedSets, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query and entry indices of pairs passing prefix, length and coarse sketch filters.

        Each query probes its posting lists shortest first. An entry first seen in a list can share
        at most the remaining elements, which bounds its size, so only a slice of the list is
        scanned, if any. The third array flags queries skipped because their slices were too long.
        """
        query_idx, elements = queries.members()
        elements = elements[np.argsort(query_idx << 32 | self.locate(elements)[1])]
        query_sizes = queries.sizes[query_idx]
        threshold = thresholds[query_idx]
        remaining = queries.sizes.cumsum()[query_idx] - np.arange(len(query_idx))
        min_size = query_sizes * threshold / (2 - threshold)
        max_size = 2 * remaining / threshold - query_sizes
        max_hamming = (
            ((1 - threshold) * (query_sizes + max_size)).clip(0, 64).astype(np.uint8)
        )

        should_probe = min_size <= max_size
        query_idx, elements, max_hamming = (
            query_idx[should_probe],
            elements[should_probe],
            max_hamming[should_probe],
        )
        start, end = (
            self._from_size(elements, size[should_probe])
            for size in (min_size, max_size)
        )
        needs_fallback = (
            np.bincount(query_idx, end - start, len(thresholds))
            > len(self.entries.sizes) // 2
        )
        end = np.where(needs_fallback[query_idx], start, end)

        length = end - start
        posting_slices = map(slice, [0, *start.tolist()], [0, *end.tolist()])
        differing_bits = np.concatenate(
            [self._sketches[posting_slice] for posting_slice in posting_slices]
        )
        differing_bits ^= np.repeat(queries.coarse_sketches[query_idx], length)
        candidates = np.flatnonzero(
            np.bitwise_count(differing_bits) <= np.repeat(max_hamming, length)
        )
        posting_slice = length.cumsum().searchsorted(candidates, "right")
        return (
            query_idx[posting_slice],
            self.holders[candidates + (end - length.cumsum())[posting_slice]],
            needs_fallback,
        )

    def _from_size(self, elements: np.ndarray, min_sizes: np.ndarray) -> np.ndarray:
        """Return the offset of each element's first posting with at least the given entry size."""
        return self.postings.searchsorted(
            elements << 32 | self.entries.sizes.searchsorted(min_sizes)
        )


class _OverlapCounter:
    """Counts overlaps with all entries, then prunes buckets of entries by their maximum overlap."""

    def __init__(self, index: _InvertedIndex):
        sizes = index.entries.sizes
        self.lists = index
        self.depth = max(1, math.isqrt(len(sizes) // 32))
        padded_sizes = np.pad(sizes, (0, -len(sizes) % self.depth), mode="edge")
        self.sizes = padded_sizes.reshape(-1, self.depth).astype(np.float32)
        # Store each bucket as a column so maxima are reduced across whole rows, which is far faster.
        slots = (
            np.arange(len(padded_sizes), dtype=np.int32)
            .reshape(self.depth, -1)
            .T.ravel()
        )
        self.slots = slots[index.holders]
        # Long posting lists are faster to add as dense indicator vectors.
        self.longest_short = 50 + len(padded_sizes) // 128
        is_long = index.lengths > self.longest_short
        posting_ranges = zip(
            index.starts[is_long].tolist(), index.lengths[is_long].tolist()
        )
        self.rows = {
            start: self._as_row(start, length) for start, length in posting_ranges
        }

    def _as_row(self, start: int, length: int) -> np.ndarray:
        indicator = np.zeros(self.sizes.size, np.uint8)
        indicator[self.slots[start : start + length]] = 1
        return indicator

    def _shared(self, queries: SketchedSets) -> np.ndarray:
        """Return overlap counts indexed by query, position within the bucket, and bucket."""
        query_idx, elements = queries.members()
        start, length = self.lists.locate(elements)
        count_dtype = np.min_scalar_type(int(queries.sizes.max()))
        overlaps = np.zeros((len(queries.sizes), self.sizes.size), count_dtype)
        overlap_rows = list(overlaps)
        is_short = length <= self.longest_short
        for query_row, posting_start in zip(
            query_idx[~is_short].tolist(), start[~is_short].tolist()
        ):
            overlap_rows[query_row] += self.rows[posting_start]

        query_idx = query_idx[is_short]
        start = start[is_short]
        length = length[is_short]
        posting_idx = np.repeat(start + length - length.cumsum(), length) + np.arange(
            length.sum()
        )
        flat_idx = (
            np.repeat(query_idx * self.sizes.size, length) + self.slots[posting_idx]
        )
        np.add.at(overlaps.ravel(), flat_idx, count_dtype.type(1))
        return overlaps.reshape(len(overlaps), self.depth, -1)

    def pairs(
        self, queries: SketchedSets, thresholds: np.ndarray, k: int | None
    ) -> Pairs:
        """Return a superset of each query's top ``k`` pairs that meet its threshold."""
        overlaps = self._shared(queries)
        query_sizes = queries.sizes.astype(np.float32)[:, None]
        max_numerators = overlaps.max(axis=1) * np.float32(2)
        top_k_thresholds = compute_top_k_floors(
            thresholds, max_numerators / (query_sizes + self.sizes[:, -1]), k
        ).clip(DiceScorer.lowest)
        candidate_buckets = np.flatnonzero(
            max_numerators >= top_k_thresholds * (query_sizes + self.sizes[:, 0])
        )
        query_idx, bucket_idx = np.divmod(candidate_buckets, len(self.sizes))

        numerators = overlaps[query_idx, :, bucket_idx] * np.float32(2)
        denominators = query_sizes[query_idx] + self.sizes[bucket_idx]
        rows, member_idx = selected = np.nonzero(
            numerators >= top_k_thresholds[query_idx] * denominators
        )
        similarity = numerators[selected].astype(float) / denominators[selected]
        return query_idx[rows], bucket_idx[rows] * self.depth + member_idx, similarity
