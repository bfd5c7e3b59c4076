"""Handing Spark's rows to numpy in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send texts to Python a few chunks at a time, unless the session says otherwise.

    By default a batch is up to 64 MB, which each task holds once in the JVM and once in Python.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def encode_utf8(text: Column | str) -> Column:
    """A text's bytes; null has none."""
    return coalesce(text, lit("")).cast("binary")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about so many bytes each."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def slices_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Runs of sizes that each add up to about ``total``; only a run's last may take it beyond."""
    firsts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // total, prepend=-1))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(sizes)]))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The texts in the batches' first column, chunk by chunk."""
    return _iter_chunks((batch[0] for batch in batches), CHUNK_BYTES)


def _iter_chunks(
    columns: Iterable[pa.Array], chunk_bytes: int
) -> Iterator[list[bytes]]:
    for texts in columns:
        for rows in chunk_slices(texts, chunk_bytes):
            yield texts[rows].to_pylist()
        # Workers outlive their tasks, and Arrow would keep the most that it ever needed.
        pa.default_memory_pool().release_unused()


def map_text_chunks(
    kernel: Callable[[list[bytes]], pa.Array],
    result: DataType | str,
    text: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that ``kernel`` computes from chunks of texts, one value for each text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(kernel, _iter_chunks(batches, chunk_bytes))

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, result)(encode_utf8(text))


def cache_per_worker[Value](
    spark: SparkSession, build: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast ``build``. Each Python worker runs it once and keeps the value for later tasks."""
    shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def value() -> Value:
        if "value" not in shared.value:
            shared.value["value"] = cloudpickle.loads(shared.value["build"])()
        return shared.value["value"]

    return value


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """One batch for each value of the integer ``keys``, by which the rows are sorted."""
    pieces, current = [], None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *changes.tolist(), len(batch)]):
            if pieces and values[start].tolist() != current:
                yield pa.concat_batches(pieces)
                pieces = []
            current = values[start].tolist()
            pieces.append(batch[start:stop])
    if pieces:
        yield pa.concat_batches(pieces)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Small batches joined into ones that are worth sending."""
    pieces, held = [], 0
    for batch in filter(len, batches):
        pieces.append(batch)
        if (held := held + len(batch)) >= rows:
            yield pa.concat_batches(pieces)
            pieces, held = [], 0
    if pieces:
        yield pa.concat_batches(pieces)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lists(owners: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    """``count`` lists, each holding the values that name it as their owner, in their order."""
    bounds = offsets(np.bincount(owners, minlength=count)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, values.take(np.argsort(owners, kind="stable"))
    )


def to_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), width)
