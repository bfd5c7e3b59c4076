"""Exact text search using the Dice coefficient of trigram sets."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, explode, greatest, lit
from pyspark.sql.types import StructType

from payeelink.cluster import checkpoint, spread
from payeelink.columns import FEATURES, HITS
from payeelink.functions.similarity import trigrams
from payeelink.search.dice import DiceScorer, intersect_rowwise
from payeelink.search.index import Index, build_hits, effective_floor
from payeelink.search.shards import max_rows_per_shard
from payeelink.search.tiles import (
    BLOCKS,
    Tile,
    compute_block_count,
    in_skewed_block,
    assign_blocks,
    score_tiles,
)

# Estimated number of trigrams used as blocking keys per name. Only affects block size.
KEYS_PER_NAME = 8

# At or above this floor, a name's rare trigrams map to fewer blocks than this number of shards.
_SELECTIVE_FLOOR, _SHARDS_WORTH_A_JOIN = 0.6, 16


def with_trigrams(df: DataFrame, text: Column | str) -> DataFrame:
    """Add the trigrams of ``text`` as the ``features`` column."""
    return df.withColumn(FEATURES, trigrams(text))


def count_trigrams(entries: DataFrame) -> pd.Series:
    """Count the entries containing each trigram. 43 characters give at most 79,507 trigrams."""
    counts = (
        entries.select(explode(FEATURES).alias("trigram")).groupBy("trigram").count()
    )
    return counts.toArrow().to_pandas().set_index("trigram")["count"]


def sort_features_by_rarity(df: DataFrame, counts: pd.Series) -> DataFrame:
    """Sort each row's ``features`` in one global order, rarest first, and checkpoint the result."""

    def sort_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch[FEATURES]
            column_idx = batch.schema.get_field_index(FEATURES)
            elements = sets.flatten().to_numpy()
            sizes = sets.value_lengths().to_numpy()
            frequencies = counts.reindex(elements, fill_value=0).to_numpy()
            order = np.lexsort(
                (elements, frequencies, np.repeat(np.arange(len(sizes)), sizes))
            )
            sorted_sets = pa.ListArray.from_arrays(
                np.append(0, sizes.cumsum()), elements[order]
            )
            yield batch.set_column(column_idx, FEATURES, sorted_sets)

    return checkpoint(df.mapInArrow(sort_features, df.schema.toNullable()))


def prefix_filter_trigrams(similarity: Column) -> Column:
    """Return a prefix of the rarest ``features`` that overlaps for any two sets this similar.

    A matching set shares at least ``size * similarity / (2 - similarity)`` of a set's trigrams.
    The rarest shared trigram sorts before all other shared ones, so the ``min_overlap - 1`` most
    frequent trigrams can be dropped without losing a pair.
    """
    size = F.size(FEATURES)
    min_overlap = greatest(ceil(size * similarity / (2 - similarity) - 1e-9), lit(1))
    return F.slice(FEATURES, 1, greatest(size - min_overlap + 1, lit(0)).cast("int"))


def _is_first_shared_block(
    num_blocks: int, tile: Tile, query_idx: np.ndarray, entry_idx: np.ndarray
) -> np.ndarray:
    """Return whether each pair's rarest shared trigram maps to this tile's block."""
    sets = tile.queries[FEATURES].take(query_idx), tile.entries[FEATURES].take(
        entry_idx
    )
    pair_idx, trigram = intersect_rowwise(*sets)
    return (
        trigram[np.searchsorted(pair_idx, np.arange(len(query_idx)))] % num_blocks
        == tile.block
    )


class TrigramIndex(Index):
    """Exact top-k search over trigram sets.

    With a high floor and many shards, queries are joined to entries on a few rare trigrams (prefix
    filtering) to avoid scanning every shard. A low floor would need nearly all trigrams as join
    keys, including frequent ones. A query falls back to the full scan if one of its prefix trigrams
    is in a skewed block, because the join would replicate it more and more as the index grows.
    """

    scorer = DiceScorer

    def search(
        self,
        queries: DataFrame,
        key: str,
        features: Column,
        min_score: float | None = None,
    ) -> DataFrame:
        floor = effective_floor(self.floor, min_score)
        shard_rows = max_rows_per_shard(queries.sparkSession, self.size)
        if (
            floor < _SELECTIVE_FLOOR
            or self.size.rows <= _SHARDS_WORTH_A_JOIN * shard_rows
        ):
            return super().search(queries, key, features, min_score)

        (counts, entries), num_blocks = self._by_rarity, compute_block_count(
            self.size.rows * KEYS_PER_NAME
        )
        queries = sort_features_by_rarity(
            spread(queries, key).withColumn(FEATURES, features), counts
        )
        block_ids = assign_blocks(prefix_filter_trigrams(lit(floor)), num_blocks)
        queries, entries = (
            df.withColumn(BLOCKS, block_ids) for df in (queries, entries)
        )
        is_skewed = in_skewed_block(entries)
        if is_skewed is None:
            return self._join(queries, entries, key, floor, num_blocks)
        skewed = queries.where(is_skewed).drop(BLOCKS)
        non_skewed = queries.where(~is_skewed)
        scan_results = super().search(skewed, key, col(FEATURES), min_score)
        return scan_results.unionByName(
            self._join(non_skewed, entries, key, floor, num_blocks)
        )

    @cached_property
    def _by_rarity(self) -> tuple[pd.Series, DataFrame]:
        counts = count_trigrams(self.entries)
        return counts, sort_features_by_rarity(self.entries, counts)

    def _join(
        self,
        queries: DataFrame,
        entries: DataFrame,
        key: str,
        floor: float,
        num_blocks: int,
    ) -> DataFrame:
        k = self.k

        def search_tile(tile: Tile) -> pa.RecordBatch:
            scorer = DiceScorer(tile.entries[FEATURES])
            floors = np.full(len(tile.queries), floor)
            query_idx, entry_idx, similarity = scorer.best(
                tile.queries[FEATURES], floors, k
            )
            is_first = _is_first_shared_block(num_blocks, tile, query_idx, entry_idx)
            hits = build_hits(tile.entries, entry_idx[is_first], similarity[is_first])
            return pa.record_batch(
                {key: tile.queries[key].take(query_idx[is_first]), "hit": hits}
            )

        non_empty_queries = queries.where(F.size(FEATURES) > 0).select(
            key, FEATURES, BLOCKS
        )
        schema = StructType([queries.schema[key]]).add("hit", self.hit_type)
        tile_hits = score_tiles(non_empty_queries, entries, search_tile, schema)
        top_k = self._merged(key, tile_hits.select(key, array("hit").alias(HITS)))
        results = queries.drop(FEATURES, BLOCKS).join(top_k.hint("merge"), key, "left")
        return results.withColumn(HITS, coalesce(HITS, self._no_hits()))
