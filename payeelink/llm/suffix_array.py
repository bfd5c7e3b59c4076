"""A word-level suffix array for one shard of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from payeelink.llm.batches import offsets, slices_by_size, concat_ranges
from payeelink.llm.words import TokenizedTexts

NO_WORD = -1

_POSITIONS_PER_BATCH = 2**20
_SEED_WORDS = 16


@dataclass(frozen=True)
class Matches:
    """Matching spans: query offsets (``suffixes``), shard ``positions`` and ``lengths`` in words."""

    suffixes: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """A shard's ``symbols`` and the sorted ``order`` of their suffixes.

    ``starts`` holds the document offsets. Each document ends in a unique sentinel so that matches
    cannot cross document boundaries. Sentinels sort before word codes in the alphabet.
    """

    symbols: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> SuffixArray:
        """Build a suffix array from tokenized documents."""
        sentinels = np.arange(len(words.per_text))
        symbols = np.insert(words.codes + len(sentinels), words.bounds[1:], sentinels)
        return cls(symbols, sort_suffixes(symbols), words.bounds[:-1] + sentinels)

    def spell(self, codes: np.ndarray) -> np.ndarray:
        """Convert word codes to symbols. ``NO_WORD`` is preserved and never matches."""
        return np.where(codes == NO_WORD, NO_WORD, codes + len(self.starts))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its document index and word offset within that document."""
        doc_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return doc_indices, positions - self.starts[doc_indices]

    def maximal_matches(self, query: np.ndarray, min_lengths: np.ndarray) -> Matches:
        """Find all maximal matches of at least ``min_lengths`` words, given per query suffix.

        ``query`` must end in ``NO_WORD``, and ``min_lengths`` may change only at such terminators.
        """
        return self._joined_windows(
            query, min_lengths, *self._search(query, min_lengths)
        )

    def longest_matches(self, query: np.ndarray) -> Matches:
        """Find one longest prefix match for each suffix of ``query``; its length may be 0."""
        suffixes = np.arange(len(query))
        depths = np.full(len(query), _SEED_WORDS)
        lengths, low, high = self._search(query, depths)
        maximal = self._joined_windows(query, depths, lengths, low, high)
        # Of the maximal matches starting at or before a suffix, the one that ends last is its best.
        by_end = np.argsort(maximal.suffixes + maximal.lengths, kind="stable")
        max_end_ranks = np.zeros(len(query), np.int64)
        np.maximum.at(max_end_ranks, maximal.suffixes[by_end], np.arange(len(by_end)))
        seeds = np.flatnonzero(lengths == _SEED_WORDS)
        best_indices = by_end[np.maximum.accumulate(max_end_ranks)[seeds]]
        positions = self.order[low]
        seed_offsets = seeds - maximal.suffixes[best_indices]
        positions[seeds] = maximal.positions[best_indices] + seed_offsets
        lengths[seeds] = maximal.lengths[best_indices] - seed_offsets
        return Matches(suffixes, positions, lengths)

    def _search(self, query: np.ndarray, max_depths: np.ndarray) -> np.ndarray:
        """Run a vectorized binary search for each suffix of ``query``, up to ``max_depths`` words.

        Each word narrows a suffix's rank range to a subrange. The three rows of the result are the
        matched length in words and the start and exclusive end of the matching rank range.
        """
        lengths, low, high = result = np.zeros((3, len(query)), np.int64)
        suffixes = np.flatnonzero(query != NO_WORD)
        sizes = np.bincount(self.symbols)
        depth = 1
        range_starts = offsets(sizes)
        range_ids = query[suffixes]
        while True:
            lengths[suffixes], low[suffixes] = depth, range_starts[range_ids]
            high[suffixes] = range_starts[range_ids] + sizes[range_ids]
            is_active = (depth < max_depths[suffixes]) & (
                query[suffixes + depth] != NO_WORD
            )
            if not is_active.any():
                return result
            suffixes = suffixes[is_active]
            range_ids = range_ids[is_active]
            search_keys = range_starts[range_ids] << 32 | query[suffixes + depth]
            active_ranges = np.flatnonzero(np.bincount(range_ids))
            keys, range_starts, sizes = self._split(
                range_starts[active_ranges], sizes[active_ranges], depth
            )
            range_ids = np.searchsorted(keys, search_keys)
            is_match = keys.take(range_ids, mode="clip") == search_keys
            suffixes = suffixes[is_match]
            range_ids = range_ids[is_match]
            depth = depth + 1

    def _split(
        self, range_starts: np.ndarray, sizes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Split rank ranges wherever the symbol at ``depth`` changes.

        Returns each subrange's key, start rank and size. Keys are ascending and pack the parent
        range's start rank into the high 32 bits and the subrange's symbol into the low 32 bits.
        """
        ranks = concat_ranges(range_starts, sizes)
        keys = (
            range_starts.repeat(sizes) << 32 | self.symbols[self.order[ranks] + depth]
        )
        boundaries = np.flatnonzero(np.diff(keys, prepend=-1))
        return (
            keys[boundaries],
            ranks[boundaries],
            np.diff(boundaries, append=len(keys)),
        )

    def _joined_windows(
        self,
        query: np.ndarray,
        min_lengths: np.ndarray,
        lengths: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Matches:
        """Merge consecutive matching windows of ``min_lengths`` words into maximal matches.

        Only the first and last window of each match are kept. Sorting both lists by diagonal (shard
        position minus query offset) aligns them by index, which avoids a word-by-word scan.
        """
        windows = np.flatnonzero((lengths == min_lengths) & (lengths > 0))
        counts = high - low
        first_windows = [np.empty((2, 0), int)]
        last_windows = [np.empty((2, 0), int)]
        for batch in (
            windows[rows]
            for rows in slices_by_size(counts[windows], _POSITIONS_PER_BATCH)
        ):
            suffixes = batch.repeat(counts[batch])
            positions = self.order[concat_ranges(low[batch], counts[batch])]
            widths = min_lengths[suffixes]
            is_first = self.symbols[positions - 1] != query[suffixes - 1]
            is_last = self.symbols[positions + widths] != query[suffixes + widths]
            first_windows.append([suffixes[is_first], positions[is_first]])
            last_windows.append([suffixes[is_last], positions[is_last]])
        first, last = (
            coords[:, np.lexsort([coords[0], coords[1] - coords[0]])]
            for coords in map(np.hstack, (first_windows, last_windows))
        )
        return Matches(*first, last[0] - first[0] + min_lengths[first[0]])


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: suffixes that tie on their first ``depth`` symbols are sorted by the rank
    of the remainder. Only ties are re-sorted, so typical prose needs just a few passes.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64) << 32 | np.append(symbols[1:], 0)
    depth = 2
    while len(tied):
        by_key = np.argsort(keys)
        keys, suffixes = keys[by_key], order[tied[by_key]]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth = 2 * depth
    return order
