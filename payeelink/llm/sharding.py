"""Two-pass external shuffle of a larger-than-memory corpus into evenly sized shards.

The first pass partitions the rows by a seeded hash into buckets that each fit in a task's memory.
The second loads each bucket, applies a Fisher-Yates shuffle and writes it. The concatenated
buckets form a uniform permutation of all rows, and each shard is a contiguous range of it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from payeelink.cluster import checkpoint, checkpoint_with_metrics, estimate_row_bytes
from payeelink.llm.batches import CHUNK_BYTES, offsets
from payeelink.llm.frames import column, row_hash

BUCKET_BYTES = 64 * 2**20


def write_shuffled_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows in random order to ``<output_dir>/shard=<n>`` as Parquet and return them.

    Adds ``shard`` and ``slot``, the row's consecutive zero-based index within its shard. Shard row
    counts differ by at most one, and reading a shard's files in name order yields slot order.
    Nulls and duplicate rows are shuffled like any others. ``output_dir`` must not already exist.

    The input is scanned twice, first only to measure its size. The same rows, seed and bucket size
    give the same order regardless of input partitioning, unless duplicate rows overflow a bucket.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    df = df.drop("shard", "slot")
    keyed = df.select(
        struct(*map(column, df.columns)).alias("row"), row_hash(df, seed).alias("key")
    )
    keyed, counts = _plan_buckets(keyed, bucket_bytes)
    bucket_offsets = offsets(counts)
    permuted = (
        keyed.repartitionById(len(counts), _bucket_id(len(counts)))
        .mapInArrow(
            partial(_permute_bucket, bucket_offsets, seed),
            keyed.toDF("row", "position").schema,
        )
        .withColumn(
            "shard",
            expr(f"int(position * {num_shards} div {max(bucket_offsets[-1], 1)})"),
        )
    )
    slot = expr(
        f"position - (shard * {bucket_offsets[-1]}L + {num_shards - 1}) div {num_shards}"
    )
    sharded = permuted.select("row.*", slot.alias("slot"), "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation of ``range(count)`` using the Fisher-Yates shuffle."""
    order = list(range(count))
    swap_indices = rng.integers(np.arange(count, 0, -1)).tolist()
    for i, j in zip(reversed(range(count)), swap_indices):
        order[i], order[j] = order[j], order[i]
    return order


def _bucket_id(num_buckets: int) -> Column:
    return pmod("key", lit(num_buckets)).cast("int")


def _plan_buckets(keyed: DataFrame, bucket_bytes: int) -> tuple[DataFrame, np.ndarray]:
    """Salt the keys in skewed buckets and return the keyed rows and per-bucket row counts."""
    row_bytes = estimate_row_bytes(keyed).alias("bytes")
    sizes, metrics = checkpoint_with_metrics(
        keyed.select("key", row_bytes), bytes=F.sum("bytes")
    )
    num_buckets = max(1, math.ceil((metrics["bytes"] or 0) / bucket_bytes))

    def collect_bucket_stats(df: DataFrame) -> np.ndarray:
        table = (
            df.groupBy(_bucket_id(num_buckets))
            .agg(F.count("*"), F.sum("bytes"))
            .toArrow()
        )
        rows_and_bytes = np.zeros((2, num_buckets), np.int64)
        rows_and_bytes[:, table[0].to_numpy()] = (
            table[1].to_numpy(),
            table[2].to_numpy(),
        )
        return rows_and_bytes

    row_counts, byte_counts = collect_bucket_stats(sizes)
    if skewed_buckets := np.flatnonzero(byte_counts > 1.5 * bucket_bytes).tolist():
        # Duplicate rows share a hash, so salt them. The checkpoint freezes the nondeterministic ids.
        is_skewed = _bucket_id(num_buckets).isin(skewed_buckets)
        salted_key = xxhash64("key", monotonically_increasing_id())
        salted_rows = checkpoint(keyed.filter(is_skewed).withColumn("key", salted_key))
        row_counts[skewed_buckets] = 0
        row_counts += collect_bucket_stats(salted_rows.select("key", row_bytes))[0]
        keyed = keyed.filter(~is_skewed).union(salted_rows)
    return keyed, row_counts


def _permute_bucket(
    firsts: np.ndarray, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (bucket := list(batches)):
        return
    bucket = pa.concat_batches(bucket)
    keys = bucket["key"].to_numpy()
    bucket_id = int(keys[0] % (len(firsts) - 1))
    positions = np.arange(firsts[bucket_id], firsts[bucket_id + 1])
    if len(positions) != len(keys):
        raise RuntimeError(
            "the rows changed while they were shuffled; checkpoint them first"
        )
    # Input order is nondeterministic, so sort first to assign the same positions on a task retry.
    order = np.argsort(keys)[
        fisher_yates(len(keys), np.random.default_rng([seed % 2**64, bucket_id]))
    ]
    for chunk in np.array_split(np.arange(len(keys)), bucket.nbytes // CHUNK_BYTES + 1):
        yield pa.record_batch(
            {"row": bucket["row"].take(order[chunk]), "position": positions[chunk]}
        )
