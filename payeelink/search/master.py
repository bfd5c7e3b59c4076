"""Build entity master searches from the job configuration."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from payeelink.cluster import BROADCAST_BYTES, SizeStats, checkpoint_with_size
from payeelink.columns import EMBEDDING, ENTITY_ID, ENTITY_NAME, HITS
from payeelink.config import Config
from payeelink.functions.similarity import trigrams
from payeelink.operators.lookup import Lookup
from payeelink.operators.model_calls import Embedder, call_in_batches, embed
from payeelink.search.index import Index
from payeelink.search.minhash import MinHashIndex
from payeelink.search.stored import master_index, read_cell_index
from payeelink.search.texts import TrigramIndex, with_trigrams
from payeelink.search.vectors import (
    CellIndex,
    VectorIndex,
    search_embeddings,
    with_vector_features,
)
from payeelink.sources.inputs import Inputs, require_columns
from payeelink.sources.tables import open_tables

# Estimated broadcast size of one bitmap row: a word index and its 64 bits.
_BITMAP_ROW_BYTES = 32


@dataclass(frozen=True)
class SearchSpec:
    """A job's search parameters: up to ``k`` hits per text, each scoring at least ``min_score``.

    ``label`` maps an entity's stored name to the name returned in its hits.
    """

    k: int
    min_score: float | None = None
    label: Callable[[Column], Column] = lambda name: name

    def labelled(self, entries: DataFrame) -> DataFrame:
        """Apply ``label`` to the entity name column."""
        return entries.withColumn(ENTITY_NAME, self.label(col(ENTITY_NAME)))


class Search(Protocol):
    """A ready-to-use search function over the entity master."""

    def __call__(
        self, texts: DataFrame, column: str, min_score: float | None = None
    ) -> DataFrame:
        """Add ``hits`` to each row. The texts in ``column`` must be distinct and non-null.

        Implementations may omit hits below ``min_score`` as an optimization.
        """


# Builds a search over the entity master in the given inputs.
SearchFactory = Callable[[Inputs, SearchSpec], Search]

# Takes texts and a hit limit; returns a list of (id, name, similarity) per text, best first.
RemoteIndex = Callable[[pd.Series, int], Sequence[Sequence[tuple[int, str, float]]]]


def make_trigram_search(index: Index) -> Search:
    """Wrap a trigram index in a search function that accepts raw text."""

    def search(
        texts: DataFrame, column: str, min_score: float | None = None
    ) -> DataFrame:
        return index.search(texts, column, trigrams(column), min_score)

    return search


def configured_search(
    inputs: Inputs, wanted: SearchSpec, also: Sequence[str] = ()
) -> Search:
    """Build a search of the master or its stored index. Hits hold id, name and ``also`` columns."""
    config = inputs.config
    if config.search in ("exact", "approximate"):
        return make_trigram_search(_build_text_index(inputs, wanted, also))

    if config.master.index:
        entries, cells = read_cell_index(open_tables(inputs.spark, config.master.index))
        require_columns(entries, config.master.index, *also)
        index: Index = CellIndex(
            wanted.labelled(entries), cells, wanted.k, wanted.min_score
        )
    else:
        index = _build_vector_index(inputs.master(*also, EMBEDDING), config, wanted)
    vectors = inputs.text_vectors()

    def search(
        texts: DataFrame, column: str, min_score: float | None = None
    ) -> DataFrame:
        texts, size = checkpoint_with_size(texts)
        embeddings = vectors.select(col("query_text").alias(column), EMBEDDING)
        # Filter the embeddings map-side to avoid shuffling those of unrelated texts.
        embedded = texts.join(
            _prefilter_by_texts(embeddings, texts, column, size), column, "left"
        )
        return search_embeddings(index, embedded, column, config.dimensions, min_score)

    return search


def search_inputs(inputs: Inputs) -> list[DataFrame]:
    """Return the tables that the results of ``configured_search`` depend on."""
    config = inputs.config
    index_location = inputs.config.master.index
    vectors = (
        [inputs.table(config.vectors_table)]
        if config.search.endswith("vectors")
        else []
    )
    if index_location is None:
        return [inputs.table(config.master.table), *vectors]
    if vectors:
        return [read_cell_index(open_tables(inputs.spark, index_location))[0], *vectors]
    return [master_index(inputs.spark, index_location).entries()]


def embedding_search(embedder: Embedder) -> SearchFactory:
    """Return a factory for searches that embed the master names and query texts at run time."""

    def build_search(inputs: Inputs, wanted: SearchSpec) -> Search:
        config = inputs.config

        def embed_texts(texts: DataFrame, column: str) -> DataFrame:
            return inputs.failures.admit(
                embed(texts, column, embedder, config.calls), "embedder"
            )

        names = inputs.master().select(ENTITY_NAME).dropna().distinct()
        vectors = Lookup.of(embed_texts(names, ENTITY_NAME), ENTITY_NAME)
        master = vectors.attach(inputs.master()).select(
            ENTITY_ID, ENTITY_NAME, EMBEDDING
        )
        index = _build_vector_index(master, config, wanted)

        # Keep low-scoring hits, because fetching them later would need more model calls.
        def search(
            texts: DataFrame, column: str, min_score: float | None = None
        ) -> DataFrame:
            return search_embeddings(
                index, embed_texts(texts, column), column, config.dimensions
            )

        return search

    return build_search


def remote_search(index: RemoteIndex) -> SearchFactory:
    """Return a search factory for a remote index. Texts that keep failing count as job failures."""
    hit_type = StructType().add(ENTITY_ID, "long").add(ENTITY_NAME, "string")
    hits_field = StructField(HITS, ArrayType(hit_type.add("similarity", "double")))

    def build_search(inputs: Inputs, wanted: SearchSpec) -> Search:
        k = wanted.k

        def label_hit(hit: Column) -> Column:
            return hit.withField(ENTITY_NAME, wanted.label(hit[ENTITY_NAME]))

        def search(
            texts: DataFrame, column: str, min_score: float | None = None
        ) -> DataFrame:
            columns = [column, *texts.drop(column).columns]
            responses = call_in_batches(
                texts,
                lambda rows: index(rows[column], k),
                columns,
                hits_field,
                inputs.config.calls,
            )
            results = inputs.failures.admit(responses, "index service")
            return results.withColumn(
                HITS, transform(coalesce(HITS, array()), label_hit)
            )

        return search

    return build_search


def _prefilter_by_texts(
    df: DataFrame, texts: DataFrame, column: str, size: SizeStats
) -> DataFrame:
    """Filter ``df`` to rows matching ``texts`` without shuffling it. May keep false positives.

    If ``size`` shows that the texts are too large to broadcast, a bitmap of their hashes is used.
    """
    spark = df.sparkSession
    if size.fits_broadcast(spark):
        return df.join(broadcast(texts.select(column)), column, "left_semi")
    num_words = max(min(size.rows, BROADCAST_BYTES.of(spark) // _BITMAP_ROW_BYTES), 1)
    bit_position = pmod(xxhash64(column), lit(64 * num_words))
    word_idx = shiftright(bit_position, 6)
    bit_offset = (bit_position % 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap = texts.groupBy(word_idx.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    is_bit_set = (word_idx == col("_word")) & (getbit("_bits", bit_offset) == 1)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def _build_text_index(inputs: Inputs, wanted: SearchSpec, also: Sequence[str]) -> Index:
    config = inputs.config
    if config.master.index:
        entries = master_index(inputs.spark, config.master.index).entries()
        require_columns(entries, config.master.index, *also)
    else:
        entries = with_trigrams(inputs.master(*also), ENTITY_NAME)
    if config.search == "approximate":
        return MinHashIndex(
            wanted.labelled(entries), wanted.k, wanted.min_score, config.minhash
        )
    return TrigramIndex(wanted.labelled(entries), wanted.k, wanted.min_score)


def _build_vector_index(master: DataFrame, config: Config, wanted: SearchSpec) -> Index:
    entries = wanted.labelled(with_vector_features(master, config.dimensions))
    if config.search != "approximate_vectors":
        return VectorIndex(entries, wanted.k, wanted.min_score)
    cells = CellIndex.learn(entries)
    return CellIndex(CellIndex.file(entries, cells), cells, wanted.k, wanted.min_score)
