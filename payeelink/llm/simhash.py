"""Near-duplicate detection using SimHash and Hamming ball intersection.

Two fingerprints at most ``radius`` bits apart share a bit-flip variant within half the radius of
each: rounded down for one of them (its inner ball) and up for the other (its outer ball). Every
distinct fingerprint therefore emits its variants, matching variants produce candidate pairs, and
the pairs are verified and deduplicated.

At radius 3 a fingerprint has 2,081 variants, too many to shuffle as separate rows. The shuffle key
is instead the variant's cell: the variant XOR-folded to a few bits. All variants of a fingerprint
in the same cell are shuffled as one row and expanded afterwards. Flipping any bit changes the
cell, so a large near-duplicate cluster is spread over many cells, which limits skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from payeelink.cluster import checkpoint, checkpoint_with_count, task_count
from payeelink.llm.batches import (
    coalesce_batches,
    map_text_chunks,
    concat_ranges,
    group_sorted_batches,
    encode_utf8,
)
from payeelink.llm.frames import column, row_hash, unique_column_name
from payeelink.llm.groups import assign_component_ids
from payeelink.operators.graphs import label_local_components
from payeelink.operators.lookup import Lookup

SHINGLE_WORDS = 3
RADIUS = 3

_HASH_SEED = 42
_MIN_CELL_BITS = 9
_FINGERPRINTS_PER_CELL = 1024
_FINGERPRINTS_PER_TASK = 20_000
_VALUES_PER_BATCH = 2**16
_SIEVE_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash as a long, by strict bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is joined
    with single spaces and hashed with XXH64. A text shorter than ``shingle_words`` is one shingle;
    a text with no words hashes to 0.
    """

    def simhash(texts: list[bytes]) -> pa.Array:
        bits = np.stack(
            [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        )
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return map_text_chunks(simhash, "long", text)


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VALUES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VALUES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return 2 * bit_counts > len(hashes)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is
    identified by its smallest id. Texts with no words have fingerprint 0 and are linked as usual.
    Rows with a null id are also linked; a component containing only such rows has a null id.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    grouped = _with_components(
        checkpoint(documents.select("doc_id", fingerprint_col)), radius
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving the input columns.

    The row with the smallest id is kept. Ties are broken by hashes of the row values.
    """
    key_col = unique_column_name(documents, "row")
    keep_col = unique_column_name(documents, "stays")
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(encode_utf8("text")).alias("text"),
    )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint(
        documents.select("doc_id", fingerprint_col, row_key.alias("row"))
    )
    members = checkpoint(
        _with_components(fingerprints, radius)
        .filter(col("component").isNotNull())
        .groupBy("component", "row")
        .count()
    )
    min_keys = Lookup.of(
        members.groupBy("component").agg(F.min("row").alias("first")), "component"
    )
    duplicate_keys = Lookup.of(
        min_keys.attach(members)
        .filter((col("row") != col("first")) | (col("count") > 1))
        .select(
            col("row").alias(key_col), (col("row") == col("first")).alias(keep_col)
        ),
        key_col,
    )
    keyed = documents.withColumn(key_col, row_key)
    unique_rows = duplicate_keys.attach(keyed, "left_anti").drop(key_col)
    tied_keys = duplicate_keys.frame.filter(keep_col).select(key_col)
    if tied_keys.isEmpty():
        return unique_rows
    min_hash_row = min_by(
        struct(*map(column, documents.columns)), row_hash(documents)
    ).alias(keep_col)
    deduplicated = (
        Lookup.of(tied_keys, key_col)
        .attach(keyed, "left_semi")
        .groupBy(key_col)
        .agg(min_hash_row)
    )
    return unique_rows.union(deduplicated.select(f"{keep_col}.*"))


def _with_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add ``component_id`` and ``component``; the latter is null for singleton rows."""
    nodes, node_count = checkpoint_with_count(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    groups = assign_component_ids(
        nodes, link_fingerprints(nodes.select("node"), node_count, radius)
    )
    groups = groups.select(
        col("node").alias("fingerprint"), "component", "component_id"
    )
    grouped = Lookup.of(groups, "fingerprint").attach(fingerprints)
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def link_fingerprints(
    nodes: DataFrame, node_count: int, radius: int = RADIUS
) -> DataFrame:
    """Return edges that connect all fingerprints within Hamming distance ``radius``.

    ``nodes`` holds ``node_count`` distinct fingerprints in its ``node`` column. Each cell emits a
    spanning forest of its matching pairs rather than every pair.
    """
    cell_bits = max(_MIN_CELL_BITS, (node_count // _FINGERPRINTS_PER_CELL).bit_length())
    balls = _HammingBalls(
        radius,
        _flip_masks_by_cell_delta(radius // 2, cell_bits),
        _flip_masks_by_cell_delta((radius + 1) // 2, cell_bits),
    )
    shifted = (shiftrightunsigned("node", shift) for shift in range(0, 64, cell_bits))
    base_cell = reduce(Column.bitwiseXOR, shifted).bitwiseAND(2**cell_bits - 1)
    num_partitions = max(
        task_count(nodes.sparkSession), node_count // _FINGERPRINTS_PER_TASK
    )
    return (
        nodes.repartition(num_partitions, "node")
        .select("node", base_cell.alias("home"))
        .withColumn("move", explode(lit(sorted(balls.outer))))
        .select(col("home").bitwiseXOR(col("move")).alias("cell"), "move", "node")
        .repartition(num_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_link_cells, balls), "node long, component long")
    )


def _flip_masks_by_cell_delta(max_flips: int, cell_bits: int) -> dict[int, np.ndarray]:
    """Group all masks of up to ``max_flips`` bits by their XOR delta to a fingerprint's cell."""
    masks = defaultdict(list)
    for num_flips in range(max_flips + 1):
        for bits in combinations(range(64), num_flips):
            delta = reduce(int.__xor__, (1 << bit % cell_bits for bit in bits), 0)
            masks[delta].append(sum(1 << bit for bit in bits))
    return {delta: np.array(group, np.uint64) for delta, group in masks.items()}


@dataclass(frozen=True)
class _HammingBalls:
    radius: int
    inner: dict[int, np.ndarray]
    outer: dict[int, np.ndarray]

    def meetings(
        self, fingerprints: np.ndarray, cell_deltas: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices of matching pairs in one cell, in bounded batches."""
        if not (
            inner_batches := list(_iter_variants(fingerprints, cell_deltas, self.inner))
        ):
            return
        build_keys = np.concatenate([variants.ravel() for _, variants in inner_batches])
        build_rows = np.concatenate(
            [rows.repeat(variants.shape[1]) for rows, variants in inner_batches]
        )
        order = np.argsort(build_keys)
        build_keys, build_rows = build_keys[order], build_rows[order]
        bloom_filter = np.zeros(2**_SIEVE_BITS, bool)
        bloom_filter[_sieve_slots(build_keys)] = True
        for rows, variants in _iter_variants(fingerprints, cell_deltas, self.outer):
            candidates = np.flatnonzero(bloom_filter[_sieve_slots(variants.ravel())])
            probe_keys, rows = (
                variants.ravel()[candidates],
                rows[candidates // variants.shape[1]],
            )
            start, stop = (
                np.searchsorted(build_keys, probe_keys, side)
                for side in ("left", "right")
            )
            left = build_rows[concat_ranges(start, stop - start)]
            right = rows.repeat(stop - start)
            is_match = self._is_due(
                fingerprints[left], fingerprints[right], probe_keys.repeat(stop - start)
            )
            yield left[is_match], right[is_match]

    def _is_due(
        self, left: np.ndarray, right: np.ndarray, variant: np.ndarray
    ) -> np.ndarray:
        """Check that each pair is within the radius and matched on its canonical variant.

        The canonical variant is the smaller fingerprint with the lower half of the differing bits
        flipped. Requiring it ensures that each pair is emitted only once.
        """
        distance = np.bitwise_count(left ^ right)
        remaining_bits = left ^ right
        for num_flipped in range(self.radius // 2):
            remaining_bits = np.where(
                num_flipped < distance // 2,
                remaining_bits & (remaining_bits - 1),
                remaining_bits,
            )
        return (
            (left < right)
            & (distance <= self.radius)
            & (variant == right ^ remaining_bits)
        )


def _iter_variants(
    fingerprints: np.ndarray,
    cell_deltas: np.ndarray,
    masks_by_delta: dict[int, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprint indices, with one row of variants in this cell per index."""
    for delta, masks in masks_by_delta.items():
        rows = np.flatnonzero(cell_deltas == delta)
        step = max(1, _VALUES_PER_BATCH // len(masks))
        for start in range(0, len(rows), step):
            yield rows[start : start + step], fingerprints[
                rows[start : start + step], None
            ] ^ masks


def _sieve_slots(variants: np.ndarray) -> np.ndarray:
    return (variants * _HASH_MULTIPLIER >> np.uint64(64 - _SIEVE_BITS)).view(np.int64)


def _link_cells(
    balls: _HammingBalls, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def link_cell(cell: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = cell["node"].to_numpy()
        pairs = balls.meetings(fingerprints.view(np.uint64), cell["move"].to_numpy())
        forest = label_local_components(cell["node"], cell["node"], pairs)
        return forest.filter(pc.not_equal(forest["node"], forest["component"]))

    return coalesce_batches(map(link_cell, group_sorted_batches(batches, ["cell"])))
