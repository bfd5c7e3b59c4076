"""Encode a corpus to BPE token ids and decode it, matching the tokenizers library's output.

The corpus's most frequent words are encoded once and compiled into a finite-state transducer. Each
executor fetches that file once and its workers memory-map it. Words missing from this lexicon fall
back to the vocabulary's merge rules, so the lexicon affects performance but never the ids.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from payeelink.cluster import checkpoint, new_scratch_path
from payeelink.llm.batches import offsets, map_text_chunks, cache_per_worker
from payeelink.llm.merges import MergeTable, concat_lists_by_bounds
from payeelink.llm.transducer import Transducer
from payeelink.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    count_words,
    get_most_frequent_words,
    build_translation_table,
)
from payeelink.sources import files

LEXICON_WORDS = 100_000

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, lower=False)
_DECODE_BATCH_SIZE = 1_000


def tokenizer_file(name: str) -> str:
    """Return the URI of a file in the local ``TOKENIZER_DIR`` directory."""
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class Codec:
    """Worker-side BPE encoder and decoder."""

    merges: MergeTable
    lexicon: Transducer

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode valid UTF-8 texts to token ids. Each distinct word is looked up or merged once."""
        words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
        in_lexicon, ids = self.lexicon.look_up(words.distinct)
        ids = pa.concat_arrays(
            [ids, self.merges.encode_words(words.distinct.filter(~in_lexicon))]
        )
        row_indices = np.where(
            in_lexicon,
            np.arange(len(in_lexicon)),
            len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
        )
        return concat_lists_by_bounds(ids.take(row_indices[words.codes]), words.bounds)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.merges.tokens))
        bounds = offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if not in_vocab.all():
            flat_ids = flat_ids[in_vocab]
            bounds = offsets(in_vocab)[bounds]
        tokens = pa.ListArray.from_arrays(
            bounds.astype(np.int32), self.merges.tokens.take(flat_ids)
        )
        return pc.binary_join(tokens, " ")


@dataclass(frozen=True)
class BpeTokenizer:
    """Spark column functions for encoding and decoding with one BPE vocabulary.

    Null text encodes to an empty list, invalid UTF-8 is replaced with U+FFFD, and special tokens
    in a text get their own ids. No tokens are added, and there is no padding or truncation.
    """

    codec: Callable[[], Codec]

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        tokenizer_path: str,
        max_lexicon_words: int = LEXICON_WORDS,
    ) -> BpeTokenizer:
        """Load ``tokenizer.json`` from ``tokenizer_path`` and compile a lexicon for the documents.

        Counts all words in the corpus and keeps up to ``max_lexicon_words`` of the most frequent,
        excluding those that occur only once.
        """
        spark = documents.sparkSession
        tokenizer_json = files.read_bytes(spark, tokenizer_path)
        merges = MergeTable(tokenizer_json)
        counts_df = count_words(
            documents.select(make_valid_utf8("text").alias("text")), _TRANSLATION_TABLE
        )
        words = get_most_frequent_words(
            checkpoint(counts_df.filter(col("count") > 1)), max_lexicon_words
        )["word"]
        ids_by_word = dict(
            zip(words.to_pylist(), merges.encode_words(words).to_pylist())
        )

        lexicon_path = new_scratch_path(spark, "lexicon") + ".fst"
        files.write_bytes(
            spark, lexicon_path, Transducer.compile(ids_by_word).to_bytes()
        )
        spark.sparkContext.addFile(files.matching(spark, lexicon_path)[0])

        def load_codec() -> Codec:
            local_path = SparkFiles.get(os.path.basename(lexicon_path))
            return Codec(MergeTable(tokenizer_json), Transducer.map_file(local_path))

        return cls(cache_per_worker(spark, load_codec))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode a text column to arrays of token ids."""

        def encode_bpe(texts: list[bytes]) -> pa.Array:
            return self.codec().encode(texts)

        return map_text_chunks(encode_bpe, "array<int>", make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to space-separated tokens.

        End-of-word markers and special tokens are kept. Null decodes to an empty string.
        """

        @arrow_udf("string")
        def decode_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    yield self.codec().decode(batch[start : start + _DECODE_BATCH_SIZE])

        return decode_bpe(ids)

    def checksums(self, text: Column | str = "text") -> Column:
        """Encode and decode a text, returning ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

        Ids are hashed as little-endian 32-bit integers. The checksums let two runs be compared
        without transferring any tokens.
        """

        def round_trip_bpe(texts: list[bytes]) -> pa.Array:
            ids = self.codec().encode(texts)
            flat_ids = ids.values.to_numpy().astype("<u4")
            bounds = ids.offsets.to_numpy()
            decoded = self.codec().decode(ids).cast(pa.binary()).to_pylist()
            columns = {
                "n_tokens": np.diff(bounds).astype(np.int64),
                "ids_sha256": [
                    hashlib.sha256(flat_ids[start:end]).hexdigest()
                    for start, end in pairwise(bounds)
                ],
                "decoded_sha256": [
                    hashlib.sha256(tokens).hexdigest() for tokens in decoded
                ],
            }
            return pa.record_batch(columns).to_struct_array()

        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
        return map_text_chunks(round_trip_bpe, schema, make_valid_utf8(text))
