"""Test search shuffle volume and memory use when the master is too large for one task. Names are synthetic."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from payeelink.cluster import (
    BROADCAST_BYTES,
    SHARD_BYTES,
    SPREAD_ROWS,
    SPREAD_TASKS,
    TILE_VALUES,
)
from payeelink.plans import (
    model_replies,
    model_replies_sql,
    resolution,
    resolution_sql,
)
from payeelink.search import duplicates
from payeelink.search.dice import DiceScorer
from payeelink.search.index import Index, explode_hits
from payeelink.search.texts import TrigramIndex
from payeelink.search.vectors import VectorIndex
from tests.support import assert_matches_sql, collect_sorted_rows, create_session

SHARDED_SETTINGS = {
    BROADCAST_BYTES.setting: 20_000,
    SHARD_BYTES.setting: 20_000,
    TILE_VALUES.setting: 4_000,
    SPREAD_ROWS.setting: 500,
    SPREAD_TASKS.setting: 1,
}


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    row_counts = [records_written.get().value()] if records_written.isDefined() else []
    return sum(
        (get_shuffle_row_counts(children.apply(i)) for i in range(children.size())),
        row_counts,
    )


@pytest.fixture
def without_copies(spark, sample_data, monkeypatch):
    """Run a job on a sharded master and assert that no search shuffles more rows than it has queries."""
    session = create_session(spark, SHARDED_SETTINGS)
    original_init = Index.__init__
    search_counts = []

    def instrumented_init(index, entries, *args, **kwargs):
        original_init(index, entries, *args, **kwargs)
        original_search = index.search

        def instrumented_search(queries, *args):
            queries = queries.checkpoint()
            hits_df = original_search(queries, *args)
            checkpointed_df = hits_df.checkpoint()
            row_counts = get_shuffle_row_counts(
                hits_df._jdf.queryExecution().executedPlan()
            )
            search_counts.append((sum(row_counts), queries.count()))
            return checkpointed_df

        if entries.sparkSession is session:
            index.search = instrumented_search

    def run_job(job):
        monkeypatch.setattr(Index, "__init__", instrumented_init)
        result = job(session, sample_data)
        assert search_counts and all(
            shuffled <= num_queries for shuffled, num_queries in search_counts
        ), search_counts
        return result

    return run_job


@pytest.mark.parametrize("tasks, batch_rows", [(1, 10_000), (1, 7), (5, 20)])
def test_ties_across_shards_and_lanes_are_broken_by_lowest_id(spark, tasks, batch_rows):
    # Few distinct values and dimensions produce many equal or parallel vectors, forcing ties.
    vectors = np.random.default_rng(3).choice([-2.0, -1.0, 1.0, 2.0], (190, 3)).tolist()
    query_rows = [
        (n, f"note {n}", vector) for n, vector in enumerate([None, *vectors[150:]])
    ]

    def collect_hits(session):
        entries_df = session.createDataFrame(
            enumerate(vectors[:150]), "id int, features array<float>"
        )
        queries_df = session.createDataFrame(
            query_rows, "n int, note string, features array<float>"
        )
        hits_df = VectorIndex(entries_df, 4).search(queries_df, "n", col("features"))
        return hits_df.count(), collect_sorted_rows(explode_hits(hits_df))

    settings = {SHARD_BYTES.setting: 500, SPREAD_TASKS.setting: tasks}
    settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = batch_rows
    assert collect_hits(create_session(spark, settings)) == collect_hits(spark)


def test_computed_vectors_are_shuffled_once(without_copies, spark, sample_data):
    result_df = without_copies(resolution.resolve_with_live_model)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        resolution.resolve_with_live_model(spark, sample_data)
    )


@pytest.fixture
def sparing_spark(spark, monkeypatch):
    """Return a session that can broadcast the 404 sample entities but index only one shard at a time."""
    setting = SHARD_BYTES.setting

    class MemoryLimitedScorer(DiceScorer):
        def __init__(self, entries):
            if (
                TaskContext.get().getLocalProperty(setting) == "20000"
                and len(entries) > 200
            ):
                raise MemoryError(f"{len(entries)} entries were prepared at once")
            super().__init__(entries)

    monkeypatch.setattr(duplicates, "DiceScorer", MemoryLimitedScorer)
    monkeypatch.setattr(TrigramIndex, "scorer", MemoryLimitedScorer)
    return create_session(spark, {setting: 20_000})


def test_request_export_shuffles_each_name_once(without_copies, spark, sample_data):
    result_df = without_copies(model_replies.export_model_requests)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        model_replies.export_model_requests(spark, sample_data)
    )


def test_adjudication_shuffles_each_name_once(without_copies, sample_data):
    result_df = without_copies(model_replies.adjudicate_with_hook)
    assert_matches_sql(result_df, model_replies_sql.OFFLINE_REPLIES, sample_data)


def test_grounding_check_shuffles_each_name_once(without_copies, sample_data):
    result_df = without_copies(model_replies.reply_grounding_check)
    assert_matches_sql(result_df, model_replies_sql.REPLY_GROUNDING, sample_data)


def test_banded_vector_resolution_shuffles_each_name_once(without_copies, sample_data):
    result_df = without_copies(resolution.resolve_banded_vectors)
    assert_matches_sql(result_df, resolution_sql.BANDED_ROWS_BY_VECTORS, sample_data)


def test_review_prompts_shuffle_each_name_once(without_copies, spark, sample_data):
    result_df = without_copies(model_replies.render_review_prompts)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        model_replies.render_review_prompts(spark, sample_data)
    )


def test_config_driven_vector_resolution_shuffles_each_text_once(
    without_copies, sample_data
):
    result_df = without_copies(resolution.resolve_config_driven_vectors)
    assert_matches_sql(
        result_df, resolution_sql.REPLY_FIRST_ROWS_BY_VECTORS, sample_data
    )
