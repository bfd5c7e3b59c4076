"""Base top-k search index: the hit schema and the broadcast and sharded search strategies."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    get,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from payeelink.cluster import checkpoint_with_size, spread
from payeelink.columns import FEATURES, HITS
from payeelink.functions.similarity import min_similarity_for_score, to_score
from payeelink.operators.ordered import top_n_per_group
from payeelink.search.scorers import Ranker, Scorer, raise_floors_in_place, places
from payeelink.search.shards import Batches, Shards, max_rows_per_shard
from payeelink.search.tiles import BLOCKS, broadcast_sorted_entries

# Builds a ranker from a batch of entries. Runs on executors, so it must not capture the index.
RankerFactory = Callable[[pa.RecordBatch], Ranker]


def best_hit() -> Column:
    """Return a row's top hit, or null if it has no hits."""
    return get(HITS, 0)


def best_score() -> Column:
    """Return the score of a row's top hit, or 0 if it has no hits."""
    return coalesce(to_score(best_hit()["similarity"]), lit(0.0))


def explode_hits(results: DataFrame) -> DataFrame:
    """Return one row per hit, with its 1-based ``rank``, entry columns and ``similarity``."""
    query_cols = results.drop(HITS).columns
    exploded = results.select(*query_cols, posexplode(HITS).alias("rank", "hit"))
    return exploded.select(*query_cols, (col("rank") + 1).alias("rank"), "hit.*")


@dataclass(frozen=True)
class _BatchSearcher:
    """Executor-side top-k search of one query batch against a sequence of entry batches."""

    probe: Callable[[pa.Array], Any]
    k: int
    floor: float
    decimals: int

    def with_hits(
        self, queries: pa.RecordBatch, rankers: Iterable[tuple[pa.RecordBatch, Ranker]]
    ) -> pa.RecordBatch:
        """Replace ``features`` with ``hits``. Earlier hits raise the floors for later batches."""
        rows = np.flatnonzero(queries[FEATURES].is_valid())
        probes = self.probe(queries[FEATURES].drop_null())
        floors = np.full(len(rows), self.floor)
        chunks, num_unmerged = [], 0
        for entries, ranker in rankers:
            query_idx, entry_idx, similarity = ranker.best(probes, floors, self.k)
            del ranker
            chunks.append((query_idx, build_hits(entries, entry_idx, similarity)))
            num_unmerged += len(query_idx)
            if num_unmerged > len(rows) * self.k // 4:
                query_idx, hits = self._leading(chunks)
                raise_floors_in_place(
                    floors, query_idx, hits.field("similarity"), self.k, self.decimals
                )
                chunks, num_unmerged = [(query_idx, hits)], 0
        query_idx, hits = self._leading(chunks)
        offsets = np.searchsorted(rows[query_idx], np.arange(len(queries) + 1))
        hit_lists = pa.ListArray.from_arrays(offsets, hits)
        return queries.drop_columns(FEATURES).append_column(HITS, hit_lists)

    def _leading(
        self, chunks: list[tuple[np.ndarray, pa.Array]]
    ) -> tuple[np.ndarray, pa.Array]:
        """Merge ranked chunks into the top ``k`` hits per query, sorted by query, then rank."""
        if len(chunks) == 1:
            return chunks[0]
        query_chunks, hit_chunks = zip(*chunks)
        query_idx = np.concatenate(query_chunks)
        hits = pa.concat_arrays(hit_chunks)
        distance = -hits.field("similarity").to_numpy().round(self.decimals)
        keys = pa.record_batch(
            {"query": query_idx, "distance": distance, "id": hits.field(0)}
        )
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        )
        order = order.to_numpy()
        order = order[places(query_idx[order]) < self.k]
        return query_idx[order], hits.take(order)


class Index:
    """Index for finding the ``k`` entries most similar to each query.

    The first entry column is a unique id and the tiebreaker. Similarity is computed on
    ``features``, and all other columns are passed through to the hits. Setting ``min_score`` prunes
    candidates that cannot reach it, which is much faster on a large index.

    Entries are broadcast if their measured size fits both one shard and the broadcast limit.
    Otherwise they are stored in shards, which each task scans one at a time.
    """

    scorer: type[Scorer]

    def __init__(self, entries: DataFrame, k: int, min_score: float | None = None):
        if k < 1:
            raise ValueError(f"a search needs room for at least one hit, not {k}")
        self.k = k
        self.floor = effective_floor(self.scorer.lowest, min_score)
        # Among entries with identical features, only the k lowest ids can ever be hits.
        # Put the hash first in the window key so the sort avoids comparing whole arrays.
        hashed = entries.withColumn("_hash", xxhash64(FEATURES))
        lowest_ids = top_n_per_group(
            hashed, ["_hash", FEATURES], entries.columns[:1], k
        )
        self.entries, self.size = checkpoint_with_size(
            lowest_ids.drop("_hash", "rank"), size(FEATURES) > 0
        )
        hit_template = entries.drop(FEATURES, BLOCKS).withColumn("similarity", lit(0.0))
        self.hit_type = hit_template.schema.toNullable()
        spark = entries.sparkSession
        fits_one_shard = self.size.rows <= max_rows_per_shard(spark, self.size)
        self._is_small = fits_one_shard and self.size.fits_broadcast(spark)
        self._shared = (
            broadcast_sorted_entries(self.entries, self.size)
            if self._is_small
            else None
        )

    def search(
        self,
        queries: DataFrame,
        key: str,
        features: Column,
        min_score: float | None = None,
    ) -> DataFrame:
        """Add ``hits`` to the queries, best first. ``min_score`` filters hits for this call only.

        ``key`` must be unique and non-null. Null or empty features produce no hits.
        """
        no_hits_df = queries.drop(FEATURES).withColumn(HITS, self._no_hits())
        if not self.size.rows:
            return no_hits_df
        floor = effective_floor(self.floor, min_score)
        schema = no_hits_df.schema
        searcher = _BatchSearcher(self._prober(), self.k, floor, self.scorer.decimals)
        broadcast_entries = self._shared
        make_ranker = self._ranker()

        def search_broadcast(batches: Batches) -> Batches:
            rankers = [(broadcast_entries.value, make_ranker(broadcast_entries.value))]
            return (searcher.with_hits(batch, rankers) for batch in batches)

        def search_shards(batch: pa.RecordBatch, shards: Batches) -> Batches:
            yield searcher.with_hits(
                batch, ((shard, make_ranker(shard)) for shard in shards)
            )

        if self._is_small:
            featurized = spread(queries, key).withColumn(FEATURES, features)
            return featurized.mapInArrow(search_broadcast, schema)
        merge_hits = partial(self._merged, key)
        return self._shards.sweep(
            queries, key, features, search_shards, schema, merge_hits
        )

    @cached_property
    def _shards(self) -> Shards:
        return Shards.of(self.entries, self.size)

    def _ranker(self) -> RankerFactory:
        """Return the ranker factory. Whether a pair is scored must not depend on other entries."""
        scorer_type = self.scorer
        return lambda entries: scorer_type(entries[FEATURES])

    def _prober(self) -> Callable[[pa.Array], Any]:
        """Return a function that preprocesses a batch's query features once for all rankers."""
        return lambda features: features

    def _no_hits(self) -> Column:
        return array().cast(ArrayType(self.hit_type))

    def _merged(self, key: str, results: DataFrame) -> DataFrame:
        """Merge disjoint partial results into one row per query with its top ``k`` ``hits``."""

        def with_sort_key(hit: Column) -> Column:
            distance = -rint(hit["similarity"] * 10.0**self.scorer.decimals)
            return struct(distance.alias("distance"), hit.alias("hit"))

        ranked = sort_array(transform(flatten(collect_list(HITS)), with_sort_key))[
            "hit"
        ]
        other_cols = (
            first(name).alias(name) for name in results.drop(key, HITS).columns
        )
        top_k = results.groupBy(key).agg(
            F.slice(ranked, 1, self.k).alias(HITS), *other_cols
        )
        return top_k.select(*results.columns)


def effective_floor(floor: float, min_score: float | None) -> float:
    """Return the greater of ``floor`` and the similarity required to reach ``min_score``."""
    return (
        floor if min_score is None else max(floor, min_similarity_for_score(min_score))
    )


def build_hits(
    entries: pa.RecordBatch, entry_idx: np.ndarray, similarity: np.ndarray
) -> pa.Array:
    """Build hit structs from the selected entries and their similarities. Runs on executors."""
    hit_cols = [name for name in entries.column_names if name not in (FEATURES, BLOCKS)]
    selected = entries.select(hit_cols).take(entry_idx)
    return selected.append_column("similarity", pa.array(similarity)).to_struct_array()
