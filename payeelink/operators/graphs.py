"""Find ownership roots and connected components of linked names in O(log n) iterations."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from payeelink.cluster import (
    TASK_LINKS,
    SizeStats,
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_count,
)
from payeelink.operators.lookup import Lookup


def find_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``; both are null if its ancestry contains a cycle.

    A node is a root if its parent is null, itself or unknown. Uses pointer jumping: in each
    iteration a node takes its current ancestor's pointer, doubling the distance covered.
    """
    reached_root = col("arrived")

    def checkpoint_pointers(pointers: DataFrame) -> tuple[DataFrame, int]:
        checkpointed, metrics = checkpoint_with_metrics(
            pointers, underway=count_if(~reached_root)
        )
        return checkpointed, metrics["underway"]

    existing = Lookup.of(
        nodes.select(col(key).alias(parent), lit(True).alias("known")), parent
    )
    is_root = col("known").isNull() | (col(parent) == col(key))
    pointers, num_pending = checkpoint_pointers(
        existing.attach(nodes.select(key, parent)).select(
            key,
            when(is_root, col(key)).otherwise(col(parent)).alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("arrived"),
        )
    )
    # A pointer holds two keys and two small values, so it is at most twice as wide as a known key.
    prev_pending = existing.size.rows
    row_width = 2 * existing.size.widest_row
    size = SizeStats(prev_pending, prev_pending * row_width, row_width)
    # Depths are contiguous, so if an iteration resolves no nodes, all the rest lead to cycles.
    while 0 < num_pending < prev_pending:
        ancestors = Lookup(
            pointers.toDF("ancestor", "next", "steps", "final"), ("ancestor",), size
        )
        updated = ancestors.attach(pointers.filter(~reached_root)).select(
            key, "next", col("depth") + col("steps"), "final"
        )
        prev_pending = num_pending
        pointers, num_pending = checkpoint_pointers(
            pointers.filter(reached_root).union(updated).hint("rebalance")
        )
    return pointers.select(
        key,
        when(reached_root, col("ancestor")).alias("root"),
        when(reached_root, col("depth")).cast("int").alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in a two-column edge list.

    A component is identified by one of its nodes. Each iteration merges every node into its
    lowest-hash neighbour, shrinking any graph by a constant factor, until the remaining edge count
    is small enough for a single task.
    """
    edges, num_edges = checkpoint_with_count(edges.toDF("left", "right").distinct())
    leader_mappings = []
    while num_edges > TASK_LINKS.of(edges.sparkSession):
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders.frame)
        edges, num_edges = checkpoint_with_count(_contract_edges(edges, leaders))

    components = edges.repartition(1).mapInArrow(
        _label_remaining_components, edges.toDF("node", "component").schema
    )
    for leaders in reversed(leader_mappings):
        component_lookup = Lookup.of(components.toDF("leader", "component"), "leader")
        component = coalesce("component", "leader").alias("component")
        components = component_lookup.attach(leaders).select("node", component)
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> Lookup:
    endpoints = [
        struct(xxhash64(c, lit(seed)), col(c).alias("id")) for c in edges.columns
    ]
    candidates = edges.select(explode(array("left", "right")), least(*endpoints)).toDF(
        "node", "offer"
    )
    return Lookup.of(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader")), "node"
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    left_mapped = checkpoint(
        leaders.attach(edges.toDF("node", "other")).select("other", "leader")
    )
    contracted = leaders.attach(left_mapped.toDF("node", "other")).filter(
        col("other") != col("leader")
    )
    endpoints = least("other", "leader").alias("left"), greatest(
        "other", "leader"
    ).alias("right")
    return contracted.select(*endpoints).distinct()


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        left, right = pa.concat_batches(edge_batches).columns
        row_indices = np.arange(len(left))
        yield label_local_components(left, right, [(row_indices, row_indices)])


def label_local_components(
    left: pa.Array,
    right: pa.Array,
    edge_chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Within a task, set each ``node``'s ``component`` to the smallest node connected to it.

    ``edge_chunks`` yields indices into ``left`` and ``right``; processed chunks are not retained.
    """
    nodes = pc.unique(pa.concat_arrays([left, right])).sort()
    left_nodes, right_nodes = (
        pc.index_in(side, nodes).to_numpy() for side in (left, right)
    )
    labels = np.arange(len(nodes))
    for left_indices, right_indices in edge_chunks:
        edges = np.stack([left_nodes[left_indices], right_nodes[right_indices]])
        while (edges := labels[edges[:, labels[edges[0]] != labels[edges[1]]]]).size:
            np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
            while (labels != labels[labels]).any():
                labels = labels[labels]
    return pa.record_batch({"node": nodes, "component": nodes.take(labels)})
