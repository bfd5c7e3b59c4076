"""Find near-duplicate embeddings: generate candidates by binary code, verify by cosine similarity.

Exact duplicates are merged first. Each distinct vector is indexed in several Hamming tables, keyed
by a segment of its code (multi-index hashing), and only vectors that share a bucket are shuffled
and compared. Large buckets are split into tiles of bounded size. Each tile emits link counts and a
spanning forest instead of pairs, and a pair is counted only in the first table where it collides.

The dense core of a large cluster is a clique: its members are known to link, so their links are
counted directly and they are compared only with candidates outside the core. Every other vector is
a singleton clique.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from payeelink.cluster import checkpoint
from payeelink.llm.batches import (
    coalesce_batches,
    to_matrix,
    offsets,
    group_sorted_batches,
)
from payeelink.llm.binary_codes import BinaryCoder, normalize_rows
from payeelink.llm.dense_cores import NO_CORE, DenseCores
from payeelink.llm.frames import sample_by_hash
from payeelink.llm.groups import assign_component_ids
from payeelink.operators.graphs import label_local_components
from payeelink.operators.lookup import Lookup

MIN_COSINE = 0.98

_BUCKET_KEYS = ("scope", "dimensions", "table", "key")
_TILE_KEYS = (*_BUCKET_KEYS, "low_slice", "high_slice")
_TILE_LINKS_SCHEMA = "node long, clique long, component long, links long"


@dataclass(frozen=True)
class HammingIndex:
    """Index configuration. Codes and cores are fitted on ``sample_rows``; all rows are indexed.

    ``recall`` is the target probability of finding a pair exactly at the cosine threshold; it is
    higher for more similar pairs. Keys have ``key_bits`` bits, or fewer if needed to meet that
    recall. Random collisions are rare while a label has fewer than ``2 ** key_bits`` vectors;
    beyond that, increase ``key_bits`` and ``tables`` together.
    """

    tables: int = 24
    key_bits: int = 21
    recall: float = 0.998
    sample_rows: int = 8_192
    tile_side: int = 1_024

    def __post_init__(self) -> None:
        if not 1 <= self.key_bits <= 31:
            raise ValueError(f"key_bits must be from 1 to 31, not {self.key_bits}")


def group_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows link if they have the same ``label`` and the cosine similarity of their ``embedding``,
    in double precision, is at least ``min_cosine``. Each connected component is identified by its
    smallest id, and rows with that id are marked as kept. Duplicate rows link with each other. A
    row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite value. Vectors of different dimensions don't link; those that don't have the most
    common dimension are compared by brute force.
    """
    hashed_df = vectors.select(
        "vec_id", "label", "embedding", _content_hash().alias("content")
    )
    valid_df = hashed_df.filter(col("content").isNotNull())
    sample = _sample_unit_vectors(valid_df, index.sample_rows)
    cores = DenseCores.find(sample, min_cosine)
    sample = cores.thinned(sample)
    coder = BinaryCoder.fit(
        sample, index.tables, index.key_bits, min_cosine, index.recall
    )
    distinct_df = _index_vectors(valid_df, coder, cores)
    links_df = checkpoint(
        _tiles(distinct_df, index.tile_side)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(partial(_link_tiles, min_cosine), _TILE_LINKS_SCHEMA)
    )
    cliques_df = distinct_df.groupBy(col("clique").alias("node")).agg(
        F.min("first_id").alias("first_id"), F.sum("copies").alias("copies")
    )
    components_df = assign_component_ids(
        checkpoint(cliques_df), links_df.select("clique", "component")
    )
    components_df = components_df.select(
        col("node").alias("clique"), "copies", "component_id"
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    groups_df = (
        Lookup.of(components_df, "clique")
        .attach(distinct_df.select("node", "clique", "content"), "inner")
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select("content", n_links.alias("n_links"), "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return (
        Lookup.of(groups_df, "content")
        .attach(hashed_df.select("vec_id", "content"), costly=True)
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of a row's label and embedding, or null if either is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("low", "high")
    )
    return when(is_valid, struct(*hashes))


def _sample_unit_vectors(valid_df: DataFrame, rows: int) -> np.ndarray:
    """Sample up to ``rows`` rows and return distinct unit vectors of the most common dimension."""
    vectors = sample_by_hash(valid_df.select("embedding"), rows).toArrow()[0]
    if not len(vectors):
        return np.ones((1, 1))
    lengths = pc.list_value_length(vectors).to_numpy()
    modal_length = np.bincount(lengths).argmax()
    return normalize_rows(
        np.unique(
            to_matrix(vectors.filter(lengths == modal_length), modal_length), axis=0
        )
    )


def _index_vectors(
    valid_df: DataFrame, coder: BinaryCoder, cores: DenseCores
) -> DataFrame:
    """Deduplicate vectors per label and assign each a ``node`` id, ``keys`` and a ``clique`` id.

    Core clique ids are negative so they can't collide with node ids. Vectors whose dimension
    differs from the coder's belong to no core and fall into a single bucket of a single table.
    """
    dimensions, num_tables, _ = coder.planes.shape

    @arrow_udf("keys array<int>, core long")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        is_encodable = pc.list_value_length(vectors).to_numpy() == dimensions
        unit_vectors = normalize_rows(
            to_matrix(vectors.filter(is_encodable), dimensions)
        )
        key_counts = np.where(is_encodable, num_tables, 1)
        keys = np.zeros(key_counts.sum(), np.int32)
        core_ids = np.full(len(vectors), NO_CORE)
        keys[is_encodable.repeat(key_counts)], core_ids[is_encodable] = coder.keys(
            unit_vectors
        ).ravel(), cores.of(unit_vectors)
        keys = pa.ListArray.from_arrays(offsets(key_counts).astype(np.int32), keys)
        return pa.StructArray.from_arrays([keys, core_ids], ["keys", "core"])

    core_id = col("code.core")
    core_clique_id = when(
        core_id != NO_CORE, xxhash64("scope", core_id).bitwiseOR(-(2**63))
    )
    distinct_df = checkpoint(
        valid_df.groupBy("content", xxhash64("label").alias("scope"), "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("code", encode_vectors("embedding"))
        .withColumn("node", monotonically_increasing_id())
    )
    return distinct_df.withColumns(
        {
            "dimensions": array_size("embedding"),
            "keys": col("code.keys"),
            "clique": coalesce(core_clique_id, "node"),
        }
    )


def _slice_buckets(entries_df: DataFrame, tile_side: int) -> DataFrame:
    """Return the buckets containing multiple cliques, each with its largest ``core``, if any.

    That core is split into ``core_slices`` slices and the other vectors into ``loose_slices``.
    """
    largest_cores_df = (
        entries_df.filter(col("clique") < 0)
        .groupBy("bucket", col("clique").alias("core"))
        .agg(count("*").alias("in_core"))
        .groupBy("bucket")
        .agg(F.max(struct("in_core", "core")).alias("largest"))
        .select("bucket", "largest.*")
    )
    shared_buckets_df = entries_df.groupBy("bucket").count().filter(col("count") > 1)
    non_core_count = col("count") - col("in_core")
    # Slice size scales with sqrt(bucket size), so medium-sized buckets are parallelized too.
    slice_size = least(sqrt("count") * 8, lit(tile_side))
    return (
        shared_buckets_df.join(largest_cores_df, "bucket", "left")
        .fillna({"in_core": 0})
        .filter(non_core_count > 0)
        .select(
            "bucket",
            "core",
            ceil(col("in_core") / slice_size).cast("int").alias("core_slices"),
            ceil(non_core_count / slice_size).cast("int").alias("loose_slices"),
        )
    )


def _tiles(distinct: DataFrame, tile_side: int) -> DataFrame:
    """Explode each vector into one row per tile that it belongs to.

    A tile is a pair of slices of a bucket, at least one of which is a non-core slice. Non-core
    slices are numbered first.
    """
    entries_df = distinct.select("*", posexplode("keys").alias("table", "key")).select(
        "node", "clique", "table", xxhash64(*_BUCKET_KEYS).alias("bucket")
    )
    in_core = col("clique").eqNullSafe(col("core"))
    non_core_slices = col("loose_slices")
    core_slice = when(in_core, non_core_slices + pmod(F.hash("node"), "core_slices"))
    assignment = struct(
        "table",
        core_slice.otherwise(pmod(F.hash("node"), non_core_slices)).alias("own_slice"),
        (non_core_slices + when(in_core, 0).otherwise(col("core_slices"))).alias(
            "partners"
        ),
    )
    assignments_df = (
        Lookup.of(_slice_buckets(entries_df, tile_side), "bucket")
        .attach(entries_df, "inner")
        .groupBy("node")
        .agg(collect_list(assignment).alias("visits"))
    )
    own_slice = col("own_slice")
    other_slice = col("other_slice")
    return (
        distinct.join(assignments_df, "node")
        .select("*", inline("visits"))
        .withColumn("key", col("keys")[col("table")])
        .withColumn("other_slice", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {
                "low_slice": least(own_slice, other_slice),
                "high_slice": greatest(own_slice, other_slice),
            }
        )
        .select(
            *_TILE_KEYS, "own_slice", "node", "clique", "copies", "keys", "embedding"
        )
    )


def _link_tiles(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_results = (
        _link_tile(tile, min_cosine)
        for tile in group_sorted_batches(batches, _TILE_KEYS)
    )
    return coalesce_batches(batch for batch in tile_results if batch is not None)


def _link_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch | None:
    """Return the tile's linked nodes, each with its clique's local component and new link count."""
    dimensions, table, low_slice, high_slice = (
        tile[name][0].as_py()
        for name in ("dimensions", "table", "low_slice", "high_slice")
    )
    left, right = (
        np.flatnonzero(tile["own_slice"].to_numpy() == slice_id)
        for slice_id in (low_slice, high_slice)
    )
    vectors = normalize_rows(to_matrix(tile["embedding"], dimensions))
    cliques = tile["clique"].to_numpy()
    adjacency = vectors[left] @ vectors[right].T >= min_cosine
    adjacency &= cliques[left, None] != cliques[right]
    if low_slice == high_slice:
        adjacency &= left[:, None] < right
    if not adjacency.any():
        return None
    for previous_keys in to_matrix(tile["keys"], len(tile["keys"][0])).T[:table]:
        adjacency &= previous_keys[left, None] != previous_keys[right]

    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    forest = label_local_components(
        tile["clique"], tile["clique"], [(left[rows], right[columns])]
    )
    component = forest["component"].take(pc.index_in(tile["clique"], forest["node"]))
    result = {
        "node": tile["node"],
        "clique": cliques,
        "component": component,
        "links": link_counts,
    }
    return pa.record_batch(result).filter(link_counts > 0)
