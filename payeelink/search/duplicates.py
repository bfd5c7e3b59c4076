"""Find near-duplicate texts within a table, as pairs or as clusters."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from payeelink.cluster import (
    HOT_GROUP_ROWS,
    SizeStats,
    checkpoint,
    checkpoint_with_size,
    spread,
)
from payeelink.columns import FEATURES
from payeelink.functions.similarity import min_similarity_for_score, to_score
from payeelink.functions.text import normalize
from payeelink.operators.changes import get_latest_records
from payeelink.operators.graphs import connected_components, label_local_components
from payeelink.operators.lookup import Lookup
from payeelink.search.dice import DiceScorer
from payeelink.search.index import explode_hits
from payeelink.search.scorers import Pairs
from payeelink.search.shards import Batches, Shards, max_rows_per_shard
from payeelink.search.texts import (
    KEYS_PER_NAME,
    TrigramIndex,
    sort_features_by_rarity,
    prefix_filter_trigrams,
    count_trigrams,
    with_trigrams,
)
from payeelink.search.tiles import (
    BLOCKS,
    Tile,
    compute_block_count,
    broadcast_sorted_entries,
    in_skewed_block,
    assign_blocks,
    score_tiles,
)

_NORMALIZED_TEXT_COLUMN = "_form"

# Every pair in a tile may match, so each side is limited to this fraction of a search tile's side.
_TILE_SHARE = 0.125

# Rows with the same normalized text are paired in chunks of about this size.
_CHUNK_ROWS = 500

# Hub counts for preclustering near-duplicates. These affect performance only, not results.
_HUBS, _HUBS_PER_TEXT = 1000, 3


def find_similar_pairs(
    rows: DataFrame, key: str, text: str, min_score: float
) -> DataFrame:
    """Return ``left``, ``right`` and ``score`` for all row pairs whose texts reach ``min_score``.

    Both sides are structs of key and text, with the lower key on the left. Exact duplicates are
    grouped into chunks before scoring and only expanded, chunk by chunk, when pairs are emitted.
    """
    members = rows.select(
        normalize(text).alias(_NORMALIZED_TEXT_COLUMN),
        struct(key, text).alias("member"),
    )
    members = members.filter(col(_NORMALIZED_TEXT_COLUMN) != "")
    chunk_count = ceil(count("*") / _CHUNK_ROWS).alias("parcels")
    chunk_count_lookup = Lookup.of(
        members.groupBy(_NORMALIZED_TEXT_COLUMN).agg(chunk_count),
        _NORMALIZED_TEXT_COLUMN,
    )

    salted_key = struct(
        _NORMALIZED_TEXT_COLUMN, pmod(xxhash64("member"), "parcels").alias("number")
    )
    chunks = (
        chunk_count_lookup.attach(members)
        .groupBy(salted_key.alias("parcel"))
        .agg(
            F.min(col("member")[key]).alias("id"),
            collect_list("member").alias("members"),
        )
    )
    chunks = checkpoint(
        chunks.select("id", f"parcel.{_NORMALIZED_TEXT_COLUMN}", "members")
    )
    id_type = chunks.schema["id"].dataType
    schema = (
        StructType()
        .add("left", id_type)
        .add("right", id_type)
        .add("similarity", "double")
    )
    sets, size = _build_trigram_sets(chunks.select("id", _NORMALIZED_TEXT_COLUMN))
    chunk_pairs = _self_join(sets, size, min_score, _ordered_pairs, schema)

    members_lookup = Lookup.of(chunks.select("id", "members"), "id")
    chunk_pairs = checkpoint(chunk_pairs.distinct().toDF("id", "other", "similarity"))
    with_left_members = members_lookup.attach(chunk_pairs).select(
        col("other").alias("id"),
        (col("other") == col("id")).alias("same_parcel"),
        to_score(col("similarity")).alias("score"),
        col("members").alias("partners"),
    )
    pairs = (
        spread(members_lookup.attach(with_left_members), "id", "partners")
        .select("same_parcel", "score", "members", explode("partners").alias("one"))
        .select("same_parcel", "score", "one", explode("members").alias("other"))
        .filter(~col("same_parcel") | (col("one") < col("other")))
    )
    pair_columns = least("one", "other").alias("left"), greatest("one", "other").alias(
        "right"
    )
    return pairs.select(*pair_columns, "score")


def cluster_similar_texts(rows: DataFrame, text: str, min_score: float) -> DataFrame:
    """Add a ``cluster`` column labeling the connected components of the text similarity graph.

    The label is null if the text is null or empty after normalization. The full set of pairs is
    never materialized: texts are deduplicated, comparisons within a large precluster are skipped,
    and each task emits at most one edge per text for each shard or tile.
    """
    rows = rows.withColumn(_NORMALIZED_TEXT_COLUMN, nullif(normalize(text), lit("")))
    sets, size = _build_trigram_sets(
        rows.select(col(_NORMALIZED_TEXT_COLUMN).alias("id"), _NORMALIZED_TEXT_COLUMN)
        .dropna()
        .distinct()
    )
    schema = StructType().add("node", "string").add("component", "string")
    find_edges = partial(_self_join, sets, size, min_score, _spanning_links, schema)
    if size.rows > HOT_GROUP_ROWS.of(rows.sparkSession):
        preclusters = _precluster_by_hubs(sets, min_score)
        edges = find_edges(partial(_exclude_largest_precluster, preclusters)).union(
            preclusters.frame
        )
    else:
        edges = find_edges()
    labeled = Lookup.of(
        connected_components(edges).toDF(_NORMALIZED_TEXT_COLUMN, "cluster"),
        _NORMALIZED_TEXT_COLUMN,
    ).attach(rows)
    return labeled.withColumn(
        "cluster", coalesce("cluster", _NORMALIZED_TEXT_COLUMN)
    ).drop(_NORMALIZED_TEXT_COLUMN)


def _build_trigram_sets(normalized_texts: DataFrame) -> tuple[DataFrame, SizeStats]:
    return checkpoint_with_size(
        with_trigrams(spread(normalized_texts, "id"), _NORMALIZED_TEXT_COLUMN).drop(
            _NORMALIZED_TEXT_COLUMN
        )
    )


def _precluster_by_hubs(sets: DataFrame, min_score: float) -> Lookup:
    """Map each text that matches a hub to a precluster (``family``), a subset of a final cluster.

    Hubs are sampled by hash, so any group with a sizable share of the texts should contain some.
    """
    hub_index = TrigramIndex(
        sets.orderBy(xxhash64("id")).limit(_HUBS), _HUBS_PER_TEXT, min_score
    )
    hub_hits = hub_index.search(
        sets.withColumnRenamed("id", "text"), "text", col(FEATURES)
    )
    components = connected_components(explode_hits(hub_hits).select("text", "id"))
    return Lookup.of(components.toDF("id", "family"), "id")


def _exclude_largest_precluster(families: Lookup, blocked: DataFrame) -> DataFrame:
    """Return one row per text and block, excluding each block's largest precluster.

    That precluster is already connected, and any edge leaving it is found from the other endpoint.
    """
    block_assignments = families.attach(blocked).withColumn("block", explode(BLOCKS))
    precluster_sizes = (
        block_assignments.dropna(subset="family").groupBy("block", "family").count()
    )
    largest_preclusters = get_latest_records(
        precluster_sizes, ["block"], ["count", "family"]
    ).drop("count")
    remaining = Lookup.of(largest_preclusters, "block", "family").attach(
        block_assignments, "left_anti", costly=True
    )
    return remaining.select("id", FEATURES, array("block").alias(BLOCKS))


def _self_join(
    sets: DataFrame,
    size: SizeStats,
    min_score: float,
    summarize: Callable[[pa.Array, pa.Array, Iterator[Pairs]], Batches],
    schema: StructType,
    asking: Callable[[DataFrame], DataFrame] = lambda blocked: blocked,
) -> DataFrame:
    """Run a similarity self-join by shard or by tile, passing matching pairs to ``summarize``.

    ``asking`` selects the rows on the query side of the join.
    """
    threshold = max(min_similarity_for_score(min_score), DiceScorer.lowest)

    def score_batch(
        left: pa.RecordBatch, right: pa.RecordBatch, scorer: DiceScorer
    ) -> Batches:
        similar_pairs = scorer.pairs(
            left[FEATURES], np.full(len(left), threshold), None
        )
        return summarize(left["id"], right["id"], similar_pairs)

    def score_against_shards(query_batch: pa.RecordBatch, shards: Batches) -> Batches:
        for shard in shards:
            yield from score_batch(query_batch, shard, DiceScorer(shard[FEATURES]))

    def run_sharded_join(queries: DataFrame) -> DataFrame:
        shards = Shards.of(sets, size)
        features = col(FEATURES)
        return shards.sweep(
            queries,
            "id",
            features,
            score_against_shards,
            schema,
            lambda results: results,
        )

    if size.rows and size.fits_broadcast(sets.sparkSession):
        queries = asking(sets.withColumn(BLOCKS, lit([0]))).drop(BLOCKS)
        # Every Python worker keeps its own copy of a broadcast, so broadcast at most one shard.
        if size.rows > max_rows_per_shard(sets.sparkSession, size):
            return run_sharded_join(queries)
        broadcast_entries = broadcast_sorted_entries(sets, size)

        def score_against_broadcast(batches: Batches) -> Batches:
            scorer = DiceScorer(broadcast_entries.value[FEATURES])
            for batch in batches:
                yield from score_batch(batch, broadcast_entries.value, scorer)

        return queries.mapInArrow(score_against_broadcast, schema)

    def score_tile(tile: Tile) -> pa.RecordBatch:
        scorer = DiceScorer(tile.entries[FEATURES])
        return pa.concat_batches(score_batch(tile.queries, tile.entries, scorer))

    blocks = assign_blocks(
        prefix_filter_trigrams(lit(threshold)),
        compute_block_count(size.rows * KEYS_PER_NAME),
    )
    blocked = sort_features_by_rarity(sets, count_trigrams(sets)).withColumn(
        BLOCKS, blocks
    )
    queries, is_skewed = asking(blocked), in_skewed_block(blocked, _TILE_SHARE)
    if is_skewed is None:
        return score_tiles(queries, blocked, score_tile, schema, _TILE_SHARE)
    tile_results = score_tiles(
        queries.filter(~is_skewed), blocked, score_tile, schema, _TILE_SHARE
    )
    return tile_results.union(
        run_sharded_join(queries.filter(is_skewed).drop(BLOCKS).distinct())
    )


def _ordered_pairs(left: pa.Array, right: pa.Array, close: Iterator[Pairs]) -> Batches:
    for left_idx, right_idx, similarity in close:
        ids = {"left": left.take(left_idx), "right": right.take(right_idx)}
        yield pa.record_batch(ids | {"similarity": similarity}).filter(
            pc.less_equal(*ids.values())
        )


def _spanning_links(left: pa.Array, right: pa.Array, close: Iterator[Pairs]) -> Batches:
    labels = label_local_components(left, right, (pairs[:2] for pairs in close))
    yield labels.filter(pc.not_equal(labels["node"], labels["component"]))
