"""Cross join queries with a large set of entries without shuffling replicas of either side.

Each side is hash-partitioned once: entries into checkpointed shards, queries into batches. A task
keeps one query batch in memory and streams through a group of shards, one shard at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from payeelink.cluster import (
    SHARD_BYTES,
    SPREAD_ROWS,
    SizeStats,
    checkpoint,
    checkpoint_with_size,
    task_count,
)
from payeelink.columns import FEATURES

Batches = Iterator[pa.RecordBatch]

# Takes a query batch and at least one shard. Each shard is sorted by key.
ShardProcessor = Callable[[pa.RecordBatch, Batches], Batches]

# The low 33 bits of monotonically_increasing_id() are the row number within the partition.
_IDS_PER_PARTITION = 2**33


def max_rows_per_shard(spark: SparkSession, size: SizeStats) -> int:
    """Return how many rows a task may load for searching at once, given their measured size."""
    num_shards = max(math.ceil(size.bytes / SHARD_BYTES.of(spark)), 1)
    return max(math.ceil(size.rows / num_shards), 1)


@dataclass(frozen=True)
class Shards:
    """Entries in ``count`` partitions, each holding one array of about ``rows_each`` entries."""

    frame: DataFrame
    count: int
    rows_each: int

    @classmethod
    def of(cls, entries: DataFrame, size: SizeStats) -> Shards:
        """Shard and checkpoint one or more entries with a unique first column and ``features``."""
        shard_rows = max_rows_per_shard(entries.sparkSession, size)
        num_shards = math.ceil(size.rows / shard_rows)
        packed = _pack_partitions(
            entries, entries.columns[0], col(FEATURES), num_shards
        )
        return cls(checkpoint(packed.toDF("entry")), num_shards, shard_rows)

    def sweep(
        self,
        queries: DataFrame,
        key: str,
        features: Column,
        processor: ShardProcessor,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Scan all shards so that ``processor`` sees every query-entry pair exactly once.

        Shards are split into several groups only if the query batches alone would leave cores idle.
        Each query then has one partial result per group, which ``combine`` merges. Its input is
        thus limited to the results of one query batch per core, regardless of data volume.
        """
        spark, (queries, size) = queries.sparkSession, checkpoint_with_size(queries)
        batch_rows = min(max_rows_per_shard(spark, size), SPREAD_ROWS.of(spark))
        min_batches = max(math.ceil(size.rows / batch_rows), 1)
        num_tasks = task_count(spark)
        num_groups = min(max(num_tasks // min_batches, 1), self.count)
        shard_rows = self.rows_each
        wave_size = max(num_tasks // num_groups, 1)
        num_waves = math.ceil(min_batches / wave_size)
        packed = _pack_partitions(queries, key, features, num_waves * wave_size).toDF(
            "query"
        )

        def process_partition(batches: Batches) -> Batches:
            query_chunks, entries = _split_queries_and_entries(batches)
            if query_chunks:
                yield from processor(
                    _drain_to_batch(query_chunks), _iter_shards(entries, shard_rows)
                )

        # This join creates one task per pair of partitions and reads both without another shuffle.
        joined = self.frame.coalesce(num_groups).crossJoin(
            packed.hint("shuffle_replicate_nl")
        )
        is_first = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        deduped = joined.withColumn(
            "query", when(is_first, col("query")).otherwise(array())
        )
        results = deduped.select(inline(arrays_zip("query", "entry"))).mapInArrow(
            process_partition, schema
        )
        return results if num_groups == 1 else combine(results)


def _pack_partitions(
    df: DataFrame, key: str, features: Column, num_partitions: int
) -> DataFrame:
    """Hash-partition by ``key`` and collect each non-empty partition into a single array row."""
    partition_id = pmod(xxhash64(key), lit(num_partitions)).cast("int")
    partitioned = df.withColumn("_pack", partition_id).repartitionById(
        num_partitions, "_pack"
    )
    partitioned = partitioned.withColumn(FEATURES, features)
    rows = collect_list(struct(*partitioned.drop("_pack").columns))
    return partitioned.groupBy("_pack").agg(rows).drop("_pack")


def _split_queries_and_entries(
    batches: Batches,
) -> tuple[list[pa.Array], Iterator[pa.Array]]:
    """Return the queries from a partition's leading rows and a lazy iterator over its entries."""
    query_chunks, buffered_entries = [], []
    for batch in batches:
        query_chunks.append(batch["query"].drop_null())
        buffered_entries.append(batch["entry"].drop_null())
        if batch["query"].null_count:
            break

    def iter_entries() -> Iterator[pa.Array]:
        while buffered_entries:
            yield buffered_entries.pop()
        for batch in batches:
            if batch["query"].null_count < len(batch):
                raise RuntimeError("a task was given more than one parcel of queries")
            yield batch["entry"]

    return query_chunks, iter_entries()


def _iter_shards(entries: Iterable[pa.Array], shard_rows: int) -> Batches:
    buffer, remaining = [], shard_rows
    for rows in entries:
        while len(rows) >= remaining:
            buffer.append(rows[:remaining])
            yield _sort_by_key(_drain_to_batch(buffer))
            rows, remaining = rows[remaining:], shard_rows
        buffer.append(rows)
        remaining -= len(rows)
    if remaining < shard_rows:
        yield _sort_by_key(_drain_to_batch(buffer))


def _drain_to_batch(chunks: list[pa.Array]) -> pa.RecordBatch:
    """Concatenate ``chunks`` into one batch and clear the list to free their memory."""
    batch = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunks))
    chunks.clear()
    return batch


def _sort_by_key(entries: pa.RecordBatch) -> pa.RecordBatch:
    return entries.sort_by(entries.column_names[0])
