"""Crash-safe Parquet tables that are updated incrementally in batches.

Each batch is written to its own directory and committed with a marker file. Nothing is modified in
place, so a batch writes only its own rows, readers never see a partial batch, and a replayed batch
ID is detected and skipped. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from payeelink.cluster import checkpoint, checkpoint_with_count
from payeelink.operators.changes import (
    CHANGE_ORDER,
    snapshot_to_changes,
    get_latest_records,
    drop_deleted,
)
from payeelink.operators.lookup import Lookup
from payeelink.sources import files
from payeelink.sources.stages import fingerprint

RowFilter = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 16

_MARKER, _START_MARKER = "_COMPLETE", "_START-"

# Decisions are hashed into _PARTS buckets. Lookups of up to _NAMED_PARTS keys filter by bucket.
_PART = "key_part"
_PARTS = 2**20
_NAMED_PARTS = 5_000


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one directory."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        is_single_batch = self.first == self.last
        return (
            f"batch={self.first}"
            if is_single_batch
            else f"merged={self.first}-{self.last}"
        )


class AppendTable:
    """An append-only table with tiered compaction.

    Every ``merge_every`` batches are compacted into one directory, every ``merge_every`` of those
    are compacted again, and so on. Readers therefore open few directories, and each row is
    rewritten only a few times. Compacted rows are sorted by ``keys``, if any, which lets lookups
    skip files and pages. The writer lists the directories once and caches the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        merge_every: int = COMPACTION_INTERVAL,
    ):
        if merge_every < 2:
            raise ValueError(f"it takes two batches to merge, not {merge_every}")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.merge_every = merge_every
        self._schema: StructType | None = None
        self._written: set[_BatchRange] | None = None

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch is committed, counting only IDs below ``before`` if given."""
        return bool(self._covering(before))

    def next_number(self) -> int:
        """Return the ID that follows the last committed batch."""
        return (
            max((batch_range.last for batch_range in self._complete()), default=-1) + 1
        )

    def add(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless its ID is already committed, then run compaction if due."""
        batch_id = self.next_number() if batch_id is None else batch_id
        self._write(self._reduce(batch_df), _BatchRange(batch_id, batch_id))

        end, num_batches = batch_id + 1, 1
        while end % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        if num_batches > 1:
            compacted_df = self._reduce(
                self._load(self._covering(end, since=end - num_batches))
            )
            sorted_df = compacted_df.orderBy(*self.keys) if self.keys else compacted_df
            self._write(sorted_df, _BatchRange(end - num_batches, batch_id))

    def start_over(self, refresh_id: str, compute: Callable[[], DataFrame]) -> None:
        """Replace all rows in a full refresh, unless the last one had the same ``refresh_id``."""
        if self.last_start()[1] != refresh_id:
            batch_range, self._schema = _BatchRange(0, self.next_number()), None
            self._write(
                self._reduce(compute()), batch_range, _START_MARKER + refresh_id
            )

    def last_start(self) -> tuple[int, str]:
        """Return the batch ID and refresh ID of the last full refresh."""
        markers = self._marked(f"{_START_MARKER}*")
        committed = self._complete()
        refreshes = ((r.last, markers[r]) for r in committed & markers.keys())
        batch_id, marker = max(refreshes, default=(0, _START_MARKER))
        return batch_id, marker.removeprefix(_START_MARKER)

    def read(
        self, before: int | None = None, key_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was prior to batch ``before``.

        ``key_filter`` is applied before any shuffle.
        """
        batch_ranges = self._covering(before)
        if not batch_ranges:
            raise FileNotFoundError(f"nothing complete is stored at {self.path}")
        df = (
            key_filter(self._load(batch_ranges))
            if key_filter
            else self._load(batch_ranges)
        )
        return df if len(batch_ranges) == 1 else self._reduce(df)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the stored rows of one batch."""
        return self._load([_BatchRange(batch_id, batch_id)])

    def superseded(self) -> list[str]:
        """List the directories superseded before the latest batch, which are safe to delete."""
        last_id = self.next_number() - 1
        earlier_ranges = {r for r in self._complete() if r.last < last_id}
        return [
            f"{self.path}/{r.folder}"
            for r in earlier_ranges - set(self._covering(last_id))
        ]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _load(self, batch_ranges: Sequence[_BatchRange]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(f"{self.path}/{r.folder}" for r in batch_ranges))

    def _write(self, df: DataFrame, batch_range: _BatchRange, *markers: str) -> None:
        batch_path = f"{self.path}/{batch_range.folder}"
        self._schema = self._schema or df.schema
        self._written = self._complete()
        if batch_range not in self._written:
            df.write.mode("overwrite").parquet(batch_path)
            for marker in (*markers, _MARKER):
                files.touch(self.spark, f"{batch_path}/{marker}")
            self._written.add(batch_range)

    def _complete(self) -> set[_BatchRange]:
        return set(self._marked(_MARKER)) if self._written is None else self._written

    def _marked(self, pattern: str) -> dict[_BatchRange, str]:
        """Return the names of marker files matching ``pattern``, keyed by batch range."""
        markers = {}
        for path in files.matching(self.spark, f"{self.path}/*/{pattern}"):
            *_, dir_name, marker = path.split("/")
            bounds = dir_name.split("=")[1].split("-")
            markers[_BatchRange(int(bounds[0]), int(bounds[-1]))] = marker
        return markers

    def _covering(self, before: int | None, since: int = 0) -> list[_BatchRange]:
        """Return the fewest disjoint ranges covering committed batches in ``[since, before)``."""
        selected = []
        for batch_range in sorted(self._complete(), key=lambda r: (r.first, -r.last)):
            if batch_range.first >= since and (
                before is None or batch_range.last < before
            ):
                selected.append(batch_range)
                since = batch_range.last + 1
        return selected


class UpsertTable(AppendTable):
    """Keeps the latest row per key by ``order_by``, so replayed or out-of-order batches are safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        merge_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, keys, merge_every)
        self.order = order_by

    def newer(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch by key and return rows that are new or newer than the stored ones."""
        deduped_df = self._reduce(batch_df)
        if not self.exists():
            return deduped_df
        # Wrap the join keys in a struct for null-safe equality.
        key = struct(*self.keys)
        version = struct(lit(0), *self.order)
        incoming_df = checkpoint(deduped_df.withColumn("_key", key))
        key_lookup = Lookup.of(incoming_df.select("_key"), "_key")
        stored_df = self._load(self._covering(None)).select(
            key.alias("_key"), *self.order
        )
        matched_df = key_lookup.attach(stored_df, "left_semi")
        versions_df = matched_df.groupBy("_key").agg(F.max(version).alias("_held"))
        is_newer = col("_held").isNull() | (version > col("_held"))
        return (
            incoming_df.join(versions_df, "_key", "left")
            .filter(is_newer)
            .select(*deduped_df.columns)
        )

    def upsert(self, batch_df: DataFrame, transform: RowFilter = lambda df: df) -> None:
        """Apply ``transform`` to the ``newer`` rows of a batch and store the result.

        If the table exists and there are no such rows, nothing is written.
        """
        if not self.exists():
            self.add(transform(self._reduce(batch_df)))
            return
        updates_df, row_count = checkpoint_with_count(self.newer(batch_df))
        if row_count:
            self.add(transform(updates_df))

    def _reduce(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, self.order)


class ChangeFeedTable(UpsertTable):
    """A snapshot kept up to date by applying its change feed (CDC).

    Deletes are retained as tombstones, so a late-arriving older change can't restore a row.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, [key], CHANGE_ORDER)

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Store the snapshot as batch 0 of a stream, unless an earlier run has done so."""
        self.add(snapshot_to_changes(snapshot_df), 0)

    def rest_on(self, snapshot_df: DataFrame) -> None:
        """Fully refresh the table from the snapshot, unless already based on that snapshot."""
        refresh_id = fingerprint(snapshot_df.schema.simpleString(), [snapshot_df])
        self.start_over(refresh_id, lambda: snapshot_to_changes(snapshot_df))

    def current(
        self, before: int | None = None, key_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return non-deleted rows with the ``change_id`` and ``changed_at`` of their last change."""
        return drop_deleted(self.read(before, key_filter))


class AggregateTable(AppendTable):
    """Keeps one row per key with running sums of all other columns. Each batch contains deltas.

    ``instead`` maps columns to an aggregate function to use in place of sum, such as ``F.min``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        instead: Mapping[str, Callable[[str], Column]] | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, keys, merge_every)
        self.instead = instead or {}

    def _reduce(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            self.instead.get(field.name, F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in df.drop(*self.keys).schema
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)


class DecisionTable(AppendTable):
    """A persistent cache of decisions, so that each key is evaluated only once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        decide: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, [_PART])
        self.key = key
        self.decide = decide

    def decisions(self, keys_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Return a decision for each of the given distinct keys, storing new ones as a batch.

        Compacted decisions are sorted by key hash, so a small batch reads only the Parquet pages
        containing its hashes. Stored rows are shuffled only when the key set is very large.
        """
        bucket = pmod(xxhash64(self.key), lit(_PARTS)).cast("int")
        current_batch_id = self.next_number() if batch_id is None else batch_id

        def compute_and_store(new_keys_df: DataFrame) -> DataFrame:
            self.add(
                self.decide(new_keys_df).withColumn(_PART, bucket), current_batch_id
            )
            return self.batch(current_batch_id).drop(_PART)

        if not self.exists(current_batch_id):
            return compute_and_store(keys_df)
        key_lookup = Lookup.of(keys_df, self.key)
        stored_df = self.read(current_batch_id)
        if 0 < key_lookup.size.rows <= _NAMED_PARTS:
            buckets = ", ".join(
                str(value) for (value,) in key_lookup.frame.select(bucket).collect()
            )
            stored_df = stored_df.filter(f"{_PART} IN ({buckets})")
        matched_df, matched_count = checkpoint_with_count(
            key_lookup.attach(stored_df, "left_semi").drop(_PART)
        )
        # A batch with an explicit ID is stored even if empty, since its ID may trigger compaction.
        if matched_count == key_lookup.size.rows and batch_id is None:
            return matched_df
        return matched_df.unionByName(
            compute_and_store(key_lookup.frame.join(matched_df, self.key, "left_anti"))
        )
