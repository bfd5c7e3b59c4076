"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every suffix of every benchmark item. The corpus is never shuffled. Words are runs of digits,
ASCII letters and non-ASCII characters. Only A-Z is lowercased, and word positions are zero-based.

A benchmark has ``item_id`` and ``text`` columns. It is measured and broadcast; if it exceeds the
broadcast limit, it is split into blocks, with one pass over the corpus per block. Items without
words match nothing, and duplicate items are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from payeelink.cluster import BROADCAST_BYTES, checkpoint, checkpoint_with_size
from payeelink.llm.batches import (
    chunk_slices,
    lists,
    map_text_chunks,
    cache_per_worker,
    concat_ranges,
    encode_utf8,
)
from payeelink.llm.frames import unique_column_name
from payeelink.llm.suffix_array import NO_WORD, SuffixArray
from payeelink.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    places,
    build_translation_table,
)

WINDOW = 10
SHARD_BYTES = 2 * 2**20

_TRANSLATION_TABLE = build_translation_table(NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items as a flat array of word codes, with a ``NO_WORD`` sentinel after each item.

    ``item``, ``start`` and ``item_words`` give the item index, word offset and item length for the
    suffix at each position of that array.
    """

    ids: pa.Array
    distinct: pa.Array
    codes: np.ndarray
    item: np.ndarray
    start: np.ndarray
    item_words: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _BenchmarkItems:
        words = TokenizedTexts.of(table["text"].to_pylist(), _TRANSLATION_TABLE)
        word_counts = words.per_text
        item_indices = np.repeat(np.arange(len(word_counts)), word_counts + 1)
        codes = np.insert(words.codes, words.bounds[1:], NO_WORD)
        starts = concat_ranges(np.zeros_like(word_counts), word_counts + 1)
        ids = table["item_id"].combine_chunks()
        return cls(
            ids, words.distinct, codes, item_indices, starts, word_counts[item_indices]
        )

    def against(
        self, texts: list[bytes]
    ) -> tuple[TokenizedTexts, SuffixArray, np.ndarray]:
        """Return the tokenized shard, its suffix array, and the items encoded in its alphabet."""
        words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
        index = SuffixArray.of(words)
        benchmark_codes = places(words.distinct, self.distinct)
        shard_codes = np.full(len(self.distinct) + 1, NO_WORD)
        shard_codes[benchmark_codes[benchmark_codes >= 0]] = np.flatnonzero(
            benchmark_codes >= 0
        )
        return words, index, index.spell(shard_codes[self.codes])


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    ``matches`` lists every maximal exact match that spans at least ``window`` words or a whole
    item, as ``start``, ``length``, ``item_id`` and ``item_start``. ``n_words`` is the document's
    word count and ``n_hit`` is the number of words covered by a match. ``item_ids`` holds the
    distinct ids of the matching items; items with a null id still count towards ``n_hit``.
    """
    results_df, result_col = _search(documents, benchmark, window, shard_bytes)
    matches = sort_array(col(result_col)["matches"])
    columns = {
        "n_words": col(result_col)["n_words"],
        "n_hit": _count_covered_words(matches),
        "item_ids": sort_array(array_compact(array_distinct(matches["item_id"]))),
        "matches": matches,
    }
    return results_df.withColumns(columns).drop(result_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the documents in which ``find_overlaps`` finds no match, with columns unchanged."""
    results_df, result_col = _search(documents, benchmark, window, shard_bytes)
    return results_df.filter(array_size(col(result_col)["matches"]) == 0).drop(
        result_col
    )


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the longest prefix of each benchmark suffix that occurs in any document.

    The columns are ``item_id``, ``item_start``, ``length``, and the ``doc_id`` and ``start`` of one
    occurrence. Suffixes whose first word is not in any document are omitted.
    """
    id_types = dict(benchmark.dtypes)["item_id"], dict(documents.dtypes)["doc_id"]
    schema = "item_id {}, item_start long, length long, doc_id {}, start long".format(
        *id_types
    )
    texts_df = documents.select("doc_id", encode_utf8("text").alias("text"))
    match_dfs = (
        texts_df.mapInArrow(
            partial(_longest_matches_in_shards, get_items, shard_bytes), schema
        )
        for get_items in _broadcast_benchmark_blocks(benchmark)
    )
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("item_id", "item_start")
        .agg(F.max(struct("length", "doc_id", "start")).alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame,
) -> Iterator[Callable[[], _BenchmarkItems]]:
    spark = benchmark.sparkSession
    items_df, size = checkpoint_with_size(
        benchmark.select("item_id", encode_utf8("text").alias("text")).distinct()
    )
    num_blocks = max(
        1, min(size.rows, math.ceil(size.bytes / max(1, BROADCAST_BYTES.of(spark))))
    )
    for block in range(num_blocks):
        table = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        yield cache_per_worker(spark, partial(_BenchmarkItems.of, table))


def _search(
    documents: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct of ``n_words`` and ``matches``; return the DataFrame and the new column name."""
    result_col = unique_column_name(documents, "found")
    match_schema = f"start long, length long, item_id {dict(benchmark.dtypes)['item_id']}, item_start long"
    schema = f"n_words long, matches array<struct<{match_schema}>>"

    def search_block(get_items: Callable[[], _BenchmarkItems]) -> Column:
        def match_suffixes(texts: list[bytes]) -> pa.Array:
            return _maximal_matches(texts, get_items(), window)

        return map_text_chunks(match_suffixes, schema, chunk_bytes=shard_bytes)

    block_results = map(search_block, _broadcast_benchmark_blocks(benchmark))
    documents = documents.withColumn(result_col, next(block_results))
    for block_result in block_results:
        all_matches = concat(col(result_col)["matches"], block_result["matches"])
        documents = checkpoint(documents).withColumn(
            result_col, col(result_col).withField("matches", all_matches)
        )
    return documents, result_col


def _maximal_matches(
    texts: list[bytes], items: _BenchmarkItems, window: int
) -> pa.StructArray:
    words, index, query = items.against(texts)
    matches = index.maximal_matches(query, np.minimum(window, items.item_words))
    doc_indices, starts = index.locate(matches.positions)
    item_ids = items.ids.take(items.item[matches.suffixes])
    flat_matches = pa.StructArray.from_arrays(
        [starts, matches.lengths, item_ids, items.start[matches.suffixes]],
        ["start", "length", "item_id", "item_start"],
    )
    columns = [words.per_text, lists(doc_indices, flat_matches, len(texts))]
    return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def _longest_matches_in_shards(
    block: Callable[[], _BenchmarkItems],
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's longest matches that improve on earlier shards in the same partition."""
    items = block()
    best_lengths = np.zeros(len(items.codes), np.int64)
    for shard in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], shard_bytes)
    ):
        _, index, query = items.against(shard["text"].to_pylist())
        matches = index.longest_matches(query)
        improved = np.flatnonzero(matches.lengths > best_lengths)
        best_lengths[improved] = matches.lengths[improved]
        doc_indices, starts = index.locate(matches.positions[improved])
        yield pa.record_batch(
            {
                "item_id": items.ids.take(items.item[improved]),
                "item_start": items.start[improved],
                "length": best_lengths[improved],
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": starts,
            }
        )


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(covered_words.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    initial_value = struct(zero.alias("words"), zero.alias("end"))
    return aggregate(sorted_matches, initial_value, merge_interval)["words"]
