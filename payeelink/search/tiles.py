"""Pair queries with entries, either by broadcast or by a blocking join over size-bounded tiles."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from payeelink.cluster import TILE_VALUES, SizeStats, checkpoint
from payeelink.columns import FEATURES

BLOCKS = "blocks"

# Exclusive upper bound on block ids, which also caps the size of the broadcast tile layout.
MAX_BLOCKS = 2**20

# A block is skewed if tiling would replicate each of its queries more than this many times.
_COPIES_PER_BLOCK = 4

_ENTRIES_PER_BLOCK = 512
_TILE_KEY_COLUMNS = ["_block", "_query_part", "_entry_part"]


class Tile(NamedTuple):
    """A subset of one block's queries and entries. The entries are sorted by key."""

    block: int
    queries: pa.RecordBatch
    entries: pa.RecordBatch


def broadcast_sorted_entries(entries: DataFrame, size: SizeStats) -> Broadcast:
    """Broadcast the entries as a single Arrow batch, sorted by the key in their first column."""
    if not size.fits_broadcast(entries.sparkSession):
        raise ValueError(f"{size.bytes} bytes of entries are too many for a broadcast")
    table = entries.toArrow().sort_by(entries.columns[0])
    columns = [column.combine_chunks() for column in table.columns]
    return entries.sparkSession.sparkContext.broadcast(
        pa.record_batch(columns, table.column_names)
    )


def compute_block_count(expected_keys: int) -> int:
    """Choose a block count for the total number of keys so each block amortizes a NumPy call."""
    return min(max(expected_keys // _ENTRIES_PER_BLOCK, 1), MAX_BLOCKS)


def assign_blocks(hashes: Column, count: int) -> Column:
    """Map hashed keys to distinct block ids. Equal keys share a block; others may collide."""
    return array_distinct(
        transform(hashes, lambda key: pmod(key, lit(count)).cast("int"))
    )


def in_skewed_block(entries: DataFrame, fraction: float = 1.0) -> Column | None:
    """Return a predicate for queries with any skewed ``blocks``, or None if no block is skewed.

    Tiling replicates a query once per entry partition, so replication grows with block size.
    """
    max_values = _COPIES_PER_BLOCK * fraction * TILE_VALUES.of(entries.sparkSession)
    sizes = entries.select(
        explode(BLOCKS).alias("_block"), F.size(FEATURES).alias("values")
    )
    block_sizes = sizes.groupBy("_block").agg(F.sum("values").alias("values"))
    skewed_blocks = (
        block_sizes.filter(col("values") > max_values).toArrow()["_block"].to_pylist()
    )
    return (
        exists(BLOCKS, lambda block: block.isin(skewed_blocks))
        if skewed_blocks
        else None
    )


def score_tiles(
    queries: DataFrame,
    entries: DataFrame,
    score_fn: Callable[[Tile], pa.RecordBatch],
    schema: StructType,
    fraction: float = 1.0,
) -> DataFrame:
    """Apply ``score_fn`` to tiles covering every query-entry pair that shares a block.

    Both DataFrames need a unique key as their first column, ``features`` and a ``blocks`` array.
    Both sides of an oversized block are salted into partitions, and each query-entry partition pair
    forms a tile, so the block is spread over many tasks without dropping pairs. Each partition
    holds about ``fraction`` of the tile size limit.
    """
    block = explode(BLOCKS).alias("_block")
    num_parts = ceil(
        F.sum("values") / (fraction * TILE_VALUES.of(queries.sparkSession))
    ).cast("int")

    def count_parts(df: DataFrame, salt_col: str) -> DataFrame:
        sizes = df.select(block, greatest(F.size(FEATURES), lit(1)).alias("values"))
        return sizes.groupBy("_block").agg(num_parts.alias(f"{salt_col}s"))

    layout = checkpoint(
        count_parts(queries, "_query_part").join(
            count_parts(entries, "_entry_part"), "_block"
        )
    )

    def assign_tiles(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        joined = df.select("*", block).drop(BLOCKS).join(broadcast(layout), "_block")
        salt = pmod(xxhash64(df.columns[0]), col(f"{salt_col}s")).cast("int")
        other_salts = explode(sequence(lit(0), col(f"{other_salt_col}s") - 1))
        row = struct(*df.drop(BLOCKS).columns).alias("row")
        return joined.select(
            "_block", salt.alias(salt_col), other_salts.alias(other_salt_col), row
        )

    def score_tile(
        tile_key: tuple, query_rows: pa.Table, entry_rows: pa.Table
    ) -> pa.Table:
        if not (len(query_rows) and len(entry_rows)):
            return pa.table({})
        query_batch, entry_batch = (
            pa.RecordBatch.from_struct_array(rows["row"].combine_chunks())
            for rows in (query_rows, entry_rows)
        )
        sorted_entries = entry_batch.sort_by(entry_batch.column_names[0])
        return pa.table(
            score_fn(Tile(tile_key[0].as_py(), query_batch, sorted_entries))
        )

    query_tiles = assign_tiles(queries, "_query_part", "_entry_part").groupBy(
        *_TILE_KEY_COLUMNS
    )
    entry_tiles = assign_tiles(entries, "_entry_part", "_query_part").groupBy(
        *_TILE_KEY_COLUMNS
    )
    return query_tiles.cogroup(entry_tiles).applyInArrow(score_tile, schema)
