"""Train a log-bilinear language model on a full corpus and score documents with it.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; a
null or empty text contains only that token. The network predicts the frequent words, the end
token, and a single rare-word class. That class's probability is distributed in proportion to the
rare words' add-one smoothed counts, so the probabilities of all corpus words plus one unknown
word sum to 1 in every context.

Every training token is counted and trained on once. Word counts grow with the corpus, so they stay
in a table. Only a bounded set of top words is broadcast; the long tail is looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from payeelink.llm.batches import (
    lists,
    map_text_chunks,
    cache_per_worker,
    iter_text_chunks,
    encode_utf8,
)
from payeelink.llm.frames import stored
from payeelink.llm.log_bilinear import LogBilinear
from payeelink.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    count_words,
    get_most_frequent_words,
    places,
    build_translation_table,
)

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE)
_END, _RARE, _FIRST_WORD = 0, 1, 2
_START, _ENDINGS = 0, 255
_WARM_UP_EVERY = 8
_PARAMETER_BLOCK_SIZE = 256
_SCORE_SCHEMA = "n_tokens long, n_listed long, log_counts double, log_model double, tail array<binary>"


@dataclass(frozen=True)
class ModelShape:
    """Sizes of the output, context and broadcast vocabularies, and the embedding dimension."""

    predicted_words: int = 8_190
    context_words: int = 768
    broadcast_words: int = 300_000
    dimensions: int = 16


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent words with their counts, plus training corpus statistics."""

    shape: ModelShape
    words: pa.Array
    counts: np.ndarray
    texts: int
    word_tokens: int
    distinct_words: int

    @property
    def predicted(self) -> int:
        return min(len(self.words), self.shape.predicted_words)

    @property
    def tokens(self) -> int:
        return self.word_tokens + self.texts

    @property
    def rare_mass(self) -> int:
        """Total add-one smoothed count of all non-predicted words, including the unknown word."""
        rare_token_count = self.word_tokens - int(self.counts[: self.predicted].sum())
        return rare_token_count + self.distinct_words - self.predicted + 1

    def shares(self) -> np.ndarray:
        smoothed = np.append(
            [self.texts + 1, self.rare_mass], self.counts[: self.predicted] + 1
        )
        return smoothed / smoothed.sum()

    def read(self, texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, each distinct word's rank (or -1), and the network inputs."""
        words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
        ranks = np.full(len(words.distinct) + 1, -1)
        ranks[places(self.words, words.distinct)] = np.arange(len(self.words))
        ranks = ranks[:-1]
        target_ids = np.where(
            (0 <= ranks) & (ranks < self.predicted), _FIRST_WORD + ranks, _RARE
        )
        has_embedding = (0 <= ranks) & (ranks < self.shape.context_words)
        context_ids = 1 + np.where(
            has_embedding, _ENDINGS + ranks, _suffix_class(words.distinct)
        )

        tokens = np.empty((len(words.codes) + len(texts), 3), np.int32)
        tokens[:, 0] = np.insert(context_ids[words.codes], words.bounds[:-1], _START)
        tokens[1:, 1] = tokens[:-1, 0]
        tokens[words.bounds[:-1] + np.arange(len(texts)), 1] = _START
        tokens[:, 2] = np.insert(target_ids[words.codes], words.bounds[1:], _END)
        return words, ranks, tokens


def _suffix_class(words: pa.BinaryArray) -> np.ndarray:
    """Bucket rare context words by their last two bytes, a proxy for language and inflection."""
    offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
    data = np.frombuffer(words.buffers()[2], np.uint8)
    last = data[offsets[1:] - 1]
    second_last = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (31 * second_last.astype(np.int32) + last) % _ENDINGS


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and the ``count`` of every ``word`` in its training corpus."""

    network: LogBilinear
    counts: DataFrame
    vocabulary: _Vocabulary

    @classmethod
    def fit(
        cls, documents: DataFrame, shape: ModelShape = ModelShape()
    ) -> LanguageModel:
        """Count words and train on all documents, without deduplicating rows.

        Each task trains a replica of the network on its partition and the replicas are averaged,
        so the weights depend slightly on the partitioning. A warm-up round on one eighth of the
        texts aligns the replicas' embedding spaces. Empty input yields a model with no known words.
        """
        counts = stored(count_words(documents, _TRANSLATION_TABLE), "word-counts")
        word_tokens, distinct_words = counts.agg(F.sum("count"), count("*")).first()
        top_words = get_most_frequent_words(counts, shape.broadcast_words)
        stats = documents.count(), word_tokens or 0, distinct_words
        vocabulary = _Vocabulary(
            shape, top_words["word"], top_words["count"].to_numpy(), *stats
        )

        n_contexts = 1 + _ENDINGS + shape.context_words
        network = LogBilinear.untrained(
            vocabulary.shares(), n_contexts, shape.dimensions
        )
        texts = documents.select(encode_utf8("text").alias("text"))
        is_warm_up = pmod(xxhash64("text"), lit(_WARM_UP_EVERY)) == 0
        for predicate in (is_warm_up, ~is_warm_up):
            network = _train_and_average(texts.filter(predicate), vocabulary, network)
        return cls(network, counts, vocabulary)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, scores and token counts for every input row.

        ``score`` is the log10 probability of the text under the model, and ``base_score`` is the
        same under a unigram baseline with add-one smoothing. ``n_known`` is how many of the text's
        ``n_tokens`` were seen in training, and ``train_tokens`` is the size of the training corpus.
        """
        vocabulary = self.vocabulary
        network = self.network
        scorer = partial(_score_texts, vocabulary, network, network.log_normalisers())
        get_scorer = cache_per_worker(documents.sparkSession, lambda: scorer)

        def score_tokens(texts: list[bytes]) -> pa.Array:
            return get_scorer()(texts)

        scored = documents.select(
            "doc_id", map_text_chunks(score_tokens, _SCORE_SCHEMA).alias("found")
        )
        row_id = monotonically_increasing_id().alias("row")
        scored = stored(scored.select("doc_id", "found.*", row_id), "scored-texts")
        # The join key can be skewed: a tail word may still be frequent if it is very long or unseen
        # in training. Both sides shuffle directly from tables, so AQE can split skewed partitions.
        tail_stats = (
            scored.select("row", explode("tail").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_tail"),
                F.sum(log10(col("count") + 1)).alias("log_tail"),
            )
        )
        vocabulary_size = vocabulary.distinct_words + bool(vocabulary.texts) + 1
        log_total = math.log10(vocabulary.tokens + vocabulary_size)
        log_tail = coalesce("log_tail", lit(0.0))
        return scored.join(tail_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + coalesce("n_tail", lit(0))).alias("n_known"),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (col("log_counts") + log_tail - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("log_model") + log_tail).alias("score"),
        )


def _train_and_average(
    texts: DataFrame, vocabulary: _Vocabulary, network: LogBilinear
) -> LogBilinear:
    """Train a replica per partition and average them block by block, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(network, parameters=network.parameters.copy())
        sum_sq_grads, n_tokens = np.zeros_like(replica.parameters), 0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in iter_text_chunks(batches):
            tokens = vocabulary.read(chunk)[2]
            replica.train(tokens, sum_sq_grads, rng)
            n_tokens += len(tokens)
        if n_tokens:
            weighted = replica.parameters.astype(np.float64) * n_tokens
            blocks = np.split(
                weighted,
                range(_PARAMETER_BLOCK_SIZE, len(weighted), _PARAMETER_BLOCK_SIZE),
            )
            yield _to_parameter_blocks(
                dict(enumerate(np.append(block, n_tokens) for block in blocks))
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block_id, block in zip(
                batch[0].to_pylist(), batch[1].to_numpy(zero_copy_only=False)
            ):
                sums[block_id] = sums.get(block_id, 0) + block
        if sums:
            yield _to_parameter_blocks(sums)

    schema = "block long, sums array<double>"
    replica_blocks = texts.mapInArrow(train_partition, schema).repartition("block")
    block_sums = (
        replica_blocks.mapInArrow(sum_blocks, schema).toArrow().sort_by("block")
    )
    if not len(block_sums):
        return network
    means = [block[:-1] / block[-1] for block in block_sums["sums"].to_numpy()]
    return replace(network, parameters=np.concatenate(means).astype(np.float32))


def _to_parameter_blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Build a batch of indexed blocks of weighted parameters, each ending in its total weight."""
    return pa.record_batch({"block": list(sums), "sums": list(sums.values())})


def _score_texts(
    vocabulary: _Vocabulary,
    network: LogBilinear,
    log_normalisers: np.ndarray,
    texts: list[bytes],
) -> pa.StructArray:
    """Compute partial scores from the broadcast counts, returning other words in ``tail``."""
    words, ranks, tokens = vocabulary.read(texts)
    text_indices = words.owners
    n_tokens = words.per_text + 1

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[words.codes], len(texts))

    token_log_probs = network.log_probabilities(tokens, log_normalisers) / math.log(10)
    text_log_probs = np.add.reduceat(token_log_probs, np.cumsum(n_tokens) - n_tokens)
    log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + 1)
    is_rare = (ranks < 0) | (ranks >= vocabulary.predicted)
    rare_log_probs = np.where(is_rare, log_counts - math.log10(vocabulary.rare_mass), 0)
    in_tail = (ranks < 0)[words.codes]
    tail = lists(
        text_indices[in_tail], words.distinct.take(words.codes[in_tail]), len(texts)
    )
    columns = {
        "n_tokens": n_tokens,
        "n_listed": words.per_text
        - tail.value_lengths().to_numpy()
        + bool(vocabulary.texts),
        "log_counts": sum_by_text(log_counts) + math.log10(vocabulary.texts + 1),
        "log_model": text_log_probs + sum_by_text(rare_log_probs),
        "tail": tail,
    }
    return pa.record_batch(columns).to_struct_array()
