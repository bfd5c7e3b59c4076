"""Tests for the data that jobs shuffle and checkpoint when tables are too large to broadcast."""

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, sha2

from payeelink.cluster import (
    BROADCAST_BYTES,
    SHARD_BYTES,
    SPREAD_TASKS,
    TILE_VALUES,
    checkpoint,
)
from payeelink.columns import CLEAN, ENTITY_NAME, NORMALIZED, RAW
from payeelink.config import Scoring
from payeelink.functions.similarity import trigrams
from payeelink.operators.candidates import (
    KEYWORD_HITS,
    select_top_candidates,
    search_by_name_and_keyword,
)
from payeelink.operators.registry import Resolution, NameVariants, count_name_variants
from payeelink.plans import (
    model_replies,
    model_replies_sql,
    resolution,
    resolution_sql,
)
from payeelink.search import duplicates
from payeelink.search.index import explode_hits
from payeelink.search.texts import TrigramIndex, with_trigrams
from payeelink.search.vectors import CellIndex
from tests.support import assert_matches_sql, collect_sorted_rows, create_session

LOW_BROADCAST_LIMIT_SETTINGS = {
    BROADCAST_BYTES.setting: 20_000,
    SHARD_BYTES.setting: 50_000,
    SPREAD_TASKS.setting: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_shuffle_metrics(plan, metric="shuffleRecordsWritten"):
    """Yield (schema string, metric value) for each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from get_shuffle_metrics(plan.executedPlan(), metric)
    elif plan.nodeName().endswith("QueryStage"):
        yield from get_shuffle_metrics(plan.plan(), metric)
    elif (metric_option := plan.metrics().get(metric)).isDefined():
        yield plan.schema().catalogString(), metric_option.get().value()
    for i in range(plan.children().size()):
        yield from get_shuffle_metrics(plan.children().apply(i), metric)


@dataclass
class DataMovement:
    """Schemas of checkpointed DataFrames and metrics for the shuffles that produced them."""

    stored: list = field(default_factory=list)
    shuffles: list = field(default_factory=list)

    def rows_with(self, *substrings):
        """Count the shuffled rows whose schema string contains all the given substrings."""
        return sum(
            row_count
            for schema, row_count in self.shuffles
            if all(s in schema for s in substrings)
        )


@pytest.fixture
def moved(spark, monkeypatch):
    movement = DataMovement()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if df.sparkSession.conf.get(SPREAD_TASKS.setting) == "1":
            movement.stored.append(df.schema)
            movement.shuffles.extend(
                get_shuffle_metrics(df._jdf.queryExecution().executedPlan())
            )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return movement


@pytest.fixture
def session(spark):
    return create_session(spark, LOW_BROADCAST_LIMIT_SETTINGS)


def test_hits_are_not_shuffled_with_many_shards(spark, session, moved):
    vectors = np.random.default_rng(5).normal(size=(143, 3)).tolist()

    def collect_hits(spark_session):
        entries = spark_session.createDataFrame(
            enumerate(vectors[:140]), "id int, features array<float>"
        )
        queries = spark_session.createDataFrame(
            enumerate(vectors[140:]), "n int, features array<float>"
        )
        cells = CellIndex.learn(entries)
        index = CellIndex(CellIndex.file(entries, cells), cells, 3)
        return collect_sorted_rows(
            explode_hits(checkpoint(index.search(queries, "n", col("features"))))
        )

    session.conf.set(SHARD_BYTES.setting, 76)
    assert collect_hits(session) == collect_hits(spark)
    assert moved.shuffles and not moved.rows_with("n:int", "buf:binary")


def test_adjudication_does_not_checkpoint_full_name_hits(session, moved, sample_data):
    result_df = model_replies.adjudicate_with_hook(session, sample_data)
    assert_matches_sql(result_df, model_replies_sql.OFFLINE_REPLIES, sample_data)
    assert moved.stored and not any("hits" in schema.names for schema in moved.stored)
    assert moved.rows_with("name_clean:", ",hits:") == result_df.count()


def test_grounding_check_prunes_replies_to_matched_name(session, moved, sample_data):
    result_df = checkpoint(model_replies.reply_grounding_check(session, sample_data))
    assert_matches_sql(result_df, model_replies_sql.REPLY_GROUNDING, sample_data)
    assert not any("llm_raw" in schema.names for schema in moved.stored)
    assert moved.rows_with("hits:") and not moved.rows_with("hits:", "childcompanyid:")


def measure_shuffled_vector_ratio(job, sql, session, movement, data_dir):
    """Check a job against its reference SQL and return shuffled vector rows per distinct query text."""
    session.conf.unset(BROADCAST_BYTES.setting)
    assert_matches_sql(job(session, data_dir), sql, data_dir)
    query_texts = (
        session.read.parquet(f"{data_dir}/name_vectors.parquet")
        .select("query_text")
        .distinct()
    )
    return movement.rows_with("query_text:") / query_texts.count()


def test_banded_resolution_shuffles_only_queried_vectors(session, moved, sample_data):
    job = resolution.resolve_banded_vectors
    sql = resolution_sql.BANDED_ROWS_BY_VECTORS
    assert (
        0 < measure_shuffled_vector_ratio(job, sql, session, moved, sample_data) < 0.5
    )


def test_search_does_not_replicate_common_word_names_per_tile(spark, session, moved):
    # Half of these synthetic names differ only by a number, which skews them into a few blocks.
    letters = np.random.default_rng(2).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (2000, 6)
    )
    brands = ["".join(row) for row in letters]
    names = brands + [f"Velmo Freight Lines Depot {number}" for number in range(2000)]
    rare_names = [*brands[:60], "?"]
    common_names = [f"Velmo Freight Lines Depo {n}" for n in range(40)]

    def collect_hits(spark_session):
        entries = spark_session.createDataFrame(enumerate(names), "id int, name string")
        index = TrigramIndex(with_trigrams(entries, "name"), 3, 75)
        queries = spark_session.createDataFrame(
            zip(rare_names + common_names), "text string"
        )
        result_df = checkpoint(index.search(queries, "text", trigrams("text")))
        return result_df.count(), collect_sorted_rows(explode_hits(result_df))

    session.conf.set(SHARD_BYTES.setting, 20_000)
    session.conf.set(TILE_VALUES.setting, 4_000)
    assert collect_hits(session) == collect_hits(spark)
    assert 0 < moved.rows_with("_block:", "text:") <= 12 * len(rare_names)


def test_similarity_join_does_not_replicate_common_word_names_per_tile(
    spark, session, moved
):
    # A third of these synthetic names differ only by a number.
    letters = np.random.default_rng(2).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (1000, 9)
    )
    brands = ["".join(row) + suffix for row in letters for suffix in ("", " A")]
    names = brands + [f"Velmo Freight Lines Depot {number}" for number in range(1000)]

    def collect_pairs(spark_session):
        names_df = spark_session.createDataFrame(
            enumerate(names), "id int, name string"
        )
        pairs_df = duplicates.find_similar_pairs(names_df, "id", "name", 90)
        return collect_sorted_rows(pairs_df, "left.id", "right.id", "score")

    session.conf.set(TILE_VALUES.setting, 16_000)
    assert collect_pairs(session) == collect_pairs(spark)
    assert 0 < moved.rows_with("_query_part:int,_entry_part:") <= 12 * len(brands)


def test_config_driven_resolution_does_not_shuffle_all_vectors_per_search(
    session, moved, sample_data
):
    job = resolution.resolve_config_driven_vectors
    sql = resolution_sql.REPLY_FIRST_ROWS_BY_VECTORS
    assert 0 < measure_shuffled_vector_ratio(job, sql, session, moved, sample_data) < 1


def test_payments_are_clustered_by_raw_name_in_shuffle_and_output(session):
    # Each synthetic name repeats every 2,000 rows, too far apart to compress in input order.
    name = sha2((col("id") % 2000).cast("string"), 256).alias(RAW)
    payments_df = session.range(0, 100_000, 1, 2).select("id", name)
    variants = NameVariants.normalized(count_name_variants(payments_df))
    decisions = variants.names().withColumn(ENTITY_NAME, lower(NORMALIZED))
    resolved_df = Resolution.of(variants, decisions, {ENTITY_NAME: "none"}).apply(
        payments_df
    )

    rows = resolved_df.collect()
    assert sorted(map(tuple, rows)) == collect_sorted_rows(payments_df, "id", RAW, RAW)
    assert len(list(groupby(row[RAW] for row in rows))) == 2000
    shuffles = get_shuffle_metrics(
        resolved_df._jdf.queryExecution().executedPlan(), "shuffleBytesWritten"
    )
    assert 0 < sum(size for _, size in shuffles) < 20 * len(rows)


@pytest.mark.parametrize(
    "scoring", [Scoring(), Scoring(candidates=2, keyword_in_candidate=0.8)]
)
def test_pruning_keyword_hits_preserves_top_candidates(spark, scoring):
    # The synthetic names and hits include many ties, duplicate names and invalid names.
    rng = np.random.default_rng(7)
    brands = [f"Velmo{number}" for number in range(80)]
    names = [
        f"{brand} {industry}" for brand in brands for industry in ("Cargo", "Foods")
    ]

    def generate_hits(text):
        brand = text.split()[0]
        name_pool = [
            None,
            "Velmo",
            brand,
            f"{brand} Cargo Inc",
            *(f"Orbek {n}" for n in range(9)),
        ]
        similarities = np.sort(rng.integers(-2, 9, rng.choice([0, 3, 15, 15, 15])) / 8)[
            ::-1
        ]
        return [
            (name_pool[rng.integers(len(name_pool))], value)
            for value in similarities.tolist()
        ]

    schema = (
        f"text string, hits array<struct<{ENTITY_NAME}: string, similarity: double>>"
    )
    hits_df = spark.createDataFrame(
        [(text, generate_hits(text)) for text in brands + names], schema
    )

    def search(texts, column):
        return texts.join(hits_df.withColumnRenamed("text", column), column)

    queries = spark.createDataFrame(zip(names), f"{CLEAN} string")
    full_df, pruned_df = (
        search_by_name_and_keyword(queries, search, merged_by=config)
        for config in (None, scoring)
    )
    assert collect_sorted_rows(
        select_top_candidates(pruned_df, scoring)
    ) == collect_sorted_rows(select_top_candidates(full_df, scoring))
    hits_before, hits_after = (
        df.agg(F.sum(F.size(KEYWORD_HITS))).first()[0] for df in (full_df, pruned_df)
    )
    assert hits_after < 0.8 * hits_before


def test_unused_vectors_are_not_shuffled_above_broadcast_limit(
    session, moved, sample_data
):
    session.conf.set(BROADCAST_BYTES.setting, 4_000)
    result_df = resolution.resolve_config_driven_vectors(session, sample_data)
    assert_matches_sql(
        result_df, resolution_sql.REPLY_FIRST_ROWS_BY_VECTORS, sample_data
    )
    query_texts = session.read.parquet(f"{sample_data}/name_vectors.parquet").select(
        "query_text"
    )
    assert 0 < moved.rows_with("query_text:") < 0.5 * query_texts.distinct().count()
