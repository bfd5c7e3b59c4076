"""Spark utilities for session setup, checkpointing, size estimation and parallelism."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_ROW_WIDTH_COLUMN = "_row_width"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Names are small but expensive to process, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # A streaming micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class TuningThreshold:
    """A size threshold at which an operator switches execution strategy. Never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = TuningThreshold("spark.payeelink.broadcastBytes", 64 * 2**20)
SHARD_BYTES = TuningThreshold("spark.payeelink.shardBytes", 8 * 2**20)
TILE_VALUES = TuningThreshold("spark.payeelink.tileValues", 1_000_000)
HOT_GROUP_ROWS = TuningThreshold("spark.payeelink.hotGroupRows", 10_000)
TASK_LINKS = TuningThreshold("spark.payeelink.taskLinks", 200_000)
SPREAD_TASKS = TuningThreshold("spark.payeelink.spreadTasks", 0)
SPREAD_ROWS = TuningThreshold("spark.payeelink.spreadRows", 50_000)
PARALLEL_STATEMENTS = TuningThreshold("spark.payeelink.parallelStatements", 8)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. Correctness does not rely on this tuning."""
    builder = SparkSession.builder.appName("payeelink")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="payeelink-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(frame.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, rows=count("*"))
    return checkpointed_df, metrics["rows"]


@dataclass(frozen=True)
class SizeStats:
    """A DataFrame's observed row count, uncompressed size and maximum row size in bytes."""

    rows: int
    bytes: int
    widest_row: int

    def fits_broadcast(self, spark: SparkSession) -> bool:
        """Return whether the data is small enough to broadcast."""
        return self.bytes <= BROADCAST_BYTES.of(spark)

    def fits_once_shuffled(self, spark: SparkSession) -> bool:
        """Return whether each shuffle partition fits in task memory, assuming no skew."""
        return self.bytes <= BROADCAST_BYTES.of(spark) * shuffle_partitions(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_with_size(
    frame: DataFrame, where: Column | None = None
) -> tuple[DataFrame, SizeStats]:
    """Checkpoint a DataFrame and measure its size, as planner estimates are unsafe for broadcasts.

    ``where`` is applied after checkpointing. Otherwise, predicate pushdown would cause the columns
    it references to be computed twice.
    """
    predicate = lit(True) if where is None else where
    sized_df = frame.withColumn(
        _ROW_WIDTH_COLUMN, when(predicate, estimate_row_bytes(frame))
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        sized_df,
        rows=count(_ROW_WIDTH_COLUMN),
        bytes=F.sum(_ROW_WIDTH_COLUMN),
        widest_row=F.max(_ROW_WIDTH_COLUMN),
    )
    return checkpointed_df.filter(predicate).drop(_ROW_WIDTH_COLUMN), SizeStats(
        **{name: n or 0 for name, n in metrics.items()}
    )


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate a row's in-memory size: 16 bytes per value plus variable-length content."""
    return _estimate_bytes(
        [(col(f"`{field.name}`"), field.dataType) for field in frame.schema]
    )


def _estimate_bytes(values: Sequence[tuple[Column, DataType]]) -> Column:
    content_sizes = (_content_bytes(value, data_type) for value, data_type in values)
    non_null_sizes = (
        greatest(size, lit(0)) for size in content_sizes if size is not None
    )
    return sum(non_null_sizes, lit(16 * len(values)).cast("bigint"))


def _content_bytes(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(value)
    if isinstance(data_type, MapType):
        return octet_length(value.cast("string"))
    if isinstance(data_type, StructType):
        return _estimate_bytes(
            [(value[field.name], field.dataType) for field in data_type]
        )
    if not isinstance(data_type, ArrayType):
        return None
    if isinstance(data_type.elementType, NumericType):
        is_32_bit = isinstance(data_type.elementType, (IntegerType, FloatType))
        return array_size(value) * (4 if is_32_bit else 8)
    zero = lit(0).cast("bigint")
    return aggregate(
        value, zero, lambda acc, x: acc + _estimate_bytes([(x, data_type.elementType)])
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint and hash-repartition by unique keys to parallelize compute-heavy work.

    Spark would otherwise coalesce the small partitions into a few long-running tasks.
    """
    frame, row_count = checkpoint_with_count(frame)
    return frame.repartition(
        task_count_for_rows(frame.sparkSession, row_count), xxhash64(*keys)
    )


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and targets at most ``SPREAD_ROWS`` rows each."""
    return max(task_count(spark), math.ceil(row_count / SPREAD_ROWS.of(spark)))


def task_count(spark: SparkSession) -> int:
    """Return the task count needed to saturate the cluster, allowing for dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return SPREAD_TASKS.of(spark) or (
        max(cores, shuffle_partitions(spark)) if is_dynamic else cores
    )


def submit_async(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Run a callable's Spark actions in a background thread and return a future for the result."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
