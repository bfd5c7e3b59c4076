"""Approximate text search with MinHash LSH: only texts that share a band key are compared."""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from payeelink.columns import FEATURES
from payeelink.config import MinHash
from payeelink.search.dice import DiceScorer, SketchedSets
from payeelink.search.index import Index, RankerFactory
from payeelink.search.scorers import MARGIN, Pairs, top_k_pairs, concat_pairs
from payeelink.search.shards import Shards
from payeelink.search.tiles import BLOCKS

_PAIR_BATCH_SIZE = 2**20


def compute_band_keys(sets: pa.Array, params: MinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the non-empty sets and a row of MinHash band keys for each."""
    sizes = sets.value_lengths().to_numpy()
    elements = sets.flatten().to_numpy()
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    # The elements are already hashes, so an odd multiplier is enough to permute them.
    seeds = (
        np.random.default_rng(0).integers(
            2**63, size=(params.bands, params.band_length)
        )
        | 1
    )
    keys = np.zeros((len(starts), params.bands), np.int64)
    for (band, _), seed in np.ndenumerate(seeds):
        keys[:, band] += np.minimum.reduceat(elements * seed, starts)
    return np.flatnonzero(sizes), keys


class LshBands:
    """Executor-side sets with sorted band ``keys``. ``order`` holds each key's original index."""

    def __init__(
        self, params: MinHash, sets: pa.Array, precomputed_keys: pa.Array | None = None
    ):
        if precomputed_keys is None:
            self.rows, keys = compute_band_keys(sets, params)
        else:
            self.rows = np.arange(len(sets))
            keys = precomputed_keys.flatten().to_numpy()
        self.sets = SketchedSets(sets)
        self.order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[self.order]


class BandRanker:
    """Executor-side ranker that only considers entries sharing a band key with the query."""

    def __init__(self, params: MinHash, entries: pa.RecordBatch):
        precomputed_keys = entries[BLOCKS] if BLOCKS in entries.column_names else None
        bands = LshBands(params, entries[FEATURES], precomputed_keys)
        self.shape, self.entries = params, bands.sets
        self.keys = bands.keys
        self.holders = bands.rows[bands.order // params.bands]

    def best(self, queries: LshBands, floors: np.ndarray, k: int) -> Pairs:
        """Return each query's top ``k`` pairs that meet its floor, sorted by query, then rank."""
        sets, rows = queries.sets, queries.rows
        starts, ends = np.empty((2, len(rows), self.shape.bands), int)
        starts.ravel()[queries.order] = self.keys.searchsorted(queries.keys, "left")
        ends.ravel()[queries.order] = self.keys.searchsorted(queries.keys, "right")
        batch_ids = (ends - starts).sum(axis=1).cumsum() // _PAIR_BATCH_SIZE
        results = []
        for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
            batch_ends = ends[in_batch].ravel()
            lengths = (ends - starts)[in_batch].ravel()
            postings = np.repeat(batch_ends - lengths.cumsum(), lengths) + np.arange(
                lengths.sum()
            )
            query_idx = rows[in_batch].repeat(self.shape.bands).repeat(lengths)
            pairs = np.unique_counts(query_idx << 32 | self.holders[postings]).values
            results.append(self._rank(sets, *np.divmod(pairs, 2**32), floors.copy(), k))
        return concat_pairs(results)

    def _rank(
        self,
        sets: SketchedSets,
        query_idx: np.ndarray,
        entry_idx: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> Pairs:
        """Rank candidates, scoring those with the highest upper bounds first to prune the rest."""

        def score_top_k(query_idx: np.ndarray, entry_idx: np.ndarray) -> Pairs:
            similarity = sets.dice(query_idx, self.entries, entry_idx)
            meets_floor = similarity >= floors[query_idx]
            pairs = (
                query_idx[meets_floor],
                entry_idx[meets_floor],
                similarity[meets_floor],
            )
            return top_k_pairs(pairs, k, DiceScorer.decimals)

        bounds = sets.dice_at_most(query_idx, self.entries, entry_idx) + MARGIN
        candidates = [
            arr[bounds >= floors[query_idx]] for arr in (query_idx, entry_idx, bounds)
        ]
        top_query_idx, _, top_similarity = score_top_k(
            *top_k_pairs(candidates, k, DiceScorer.decimals)[:2]
        )
        is_kth = (
            np.arange(len(top_query_idx))
            - np.searchsorted(top_query_idx, top_query_idx)
            == k - 1
        )
        floors[top_query_idx[is_kth]] = top_similarity[is_kth]
        may_meet_floor = bounds >= floors[query_idx]
        return score_top_k(query_idx[may_meet_floor], entry_idx[may_meet_floor])


class MinHashIndex(Index):
    """Approximate search: a pair is compared if and only if it shares a band key.

    This holds for any index size, broadcast or sharded. Similarities are exact and identical texts
    are always compared, but recall drops the further a score falls below 75.
    """

    scorer = DiceScorer

    def __init__(
        self,
        entries: DataFrame,
        k: int,
        min_score: float | None = None,
        params: MinHash = MinHash(),
    ):
        super().__init__(entries, k, min_score)
        self.shape = params

    def _ranker(self) -> RankerFactory:
        return partial(BandRanker, self.shape)

    def _prober(self) -> Callable[[pa.Array], LshBands]:
        return partial(LshBands, self.shape)

    @cached_property
    def _shards(self) -> Shards:
        """Entry shards with precomputed band keys, so tasks do not have to recompute them."""
        params = self.shape

        @arrow_udf("array<bigint>")
        def band_keys_udf(sets: pa.Array) -> pa.Array:
            rows, keys = compute_band_keys(sets, params)
            offsets = np.searchsorted(rows, np.arange(len(sets) + 1)) * params.bands
            return pa.ListArray.from_arrays(offsets, keys.ravel())

        return Shards.of(
            self.entries.withColumn(BLOCKS, band_keys_udf(FEATURES)), self.size
        )
