"""Tokenize texts into words and compute corpus word counts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, log2

from payeelink.llm.batches import offsets, iter_text_chunks, encode_utf8

WHITE_SPACE = rb"[\x20\x09-\x0d]"
NOT_ALPHANUMERIC = rb"[^0-9A-Za-z\x80-\xff]"

MAX_VOCAB_WORD_LENGTH = 64

_MAX_BUFFERED_COUNTS = 500_000


def build_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower else table


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into ``distinct``.

    Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` are byte offsets
    into the texts joined by single spaces.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
        """Apply a table from ``build_translation_table`` to the texts and split them on spaces."""
        joined = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_word = np.frombuffer(joined, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2].copy()
        lengths = edges[1::2] - edges[::2]
        buffers = [
            None,
            pa.py_buffer(offsets(lengths)),
            pa.py_buffer(joined.translate(None, b" ")),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        distinct = words.dictionary.cast(pa.binary())
        return cls(distinct, words.indices.to_numpy(), bounds, starts, lengths)

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)


def places(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def count_words(documents: DataFrame, translation_table: bytes) -> DataFrame:
    """Return the exact ``count`` of each binary ``word``, pre-aggregating within partitions."""

    def merge_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(count_batches).group_by(
            "word", use_threads=False
        )
        totals = by_word.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.to_batches(100_000)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in iter_text_chunks(batches):
            words = TokenizedTexts.of(texts, translation_table)
            counts = np.bincount(words.codes)
            buffer.append(pa.record_batch({"word": words.distinct, "count": counts}))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = documents.select(encode_utf8("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_most_frequent_words(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect at most ``limit`` words into an in-memory table, most frequent first.

    Words are selected in whole log-frequency buckets, of which there are at most a thousand,
    to avoid a large sort. Very long words are excluded to bound the table's size in bytes.
    """
    eligible = counts.filter(length("word") <= MAX_VOCAB_WORD_LENGTH)
    bucket = floor(log2("count") * 16)
    buckets = sorted(eligible.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in buckets)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(buckets, running_totals)
        if total <= limit
    ]
    table = eligible.filter(bucket.isin(top_buckets)).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("word", "count")}
    )
