"""Check invariants on edge-case data for jobs whose results can't be expressed in SQL."""

import pytest

from payeelink.plans import (
    assistant,
    chats_sql,
    embeddings,
    learned,
    resolution,
    searches_sql,
)
from payeelink.plans.master_sql import UPDATED_MASTER
from payeelink.plans.names_sql import RAW_NAMES
from tests.odd_rows import TABLES
from tests.support import collect_sorted_rows, sql_rows, read_output_rows


def test_clustering_groups_equal_vectors_and_excludes_invalid_ones(
    spark, odd_data, output
):
    assignments_df = embeddings.cluster_master_vectors(spark, odd_data, output)
    hits_sql = searches_sql.vector_hits("SELECT query_text FROM name_vectors", 1000)
    valid_ids = sql_rows(f"SELECT DISTINCT childcompanyid FROM ({hits_sql})", odd_data)
    assert collect_sorted_rows(assignments_df, "childcompanyid") == valid_ids
    stored = read_output_rows(spark, output, "cell_vectors", "cell", "embedding")
    assert len({(cell, *vector) for cell, vector in stored}) == len(
        {tuple(v) for _, v in stored}
    )


def test_vector_table_has_one_row_per_current_entity(spark, odd_data, output):
    added = embeddings.embed_company_names(spark, odd_data, output).collect()
    assert all(len(row.embedding) == 64 for row in added if row.origin != "failed")
    expected = sql_rows(
        f"SELECT childcompanyid, childcompanyname FROM ({UPDATED_MASTER})", odd_data
    )
    assert [
        row[:2] for row in read_output_rows(spark, output, "entity_vectors")
    ] == expected


def test_live_resolution_preserves_all_rows_and_matches_exact_names(spark, odd_data):
    resolved = collect_sorted_rows(resolution.resolve_with_live_model(spark, odd_data))
    assert [row[:3] for row in resolved] == sql_rows(RAW_NAMES, odd_data)
    assert {row[3] for row in resolved if row[2] == "ORBEK OPTICS LLC"} == {
        "Orbek Optics"
    }


def test_every_holdout_question_is_routed_to_a_described_table(spark, odd_data):
    routed = learned.learn_question_router(spark, odd_data).collect()
    assert routed and len({row.message_id for row in routed}) == len(routed)
    assert {row.predicted_table for row in routed} <= {
        table.lower() for table in TABLES
    }


def test_every_chat_exchange_has_one_answer(spark, odd_data):
    answers_df = assistant.answer_chat_questions(spark, odd_data).filter(
        "answer IS NOT NULL"
    )
    expected_ids = sql_rows(f"SELECT message_id FROM ({chats_sql.ANSWERS})", odd_data)
    assert collect_sorted_rows(answers_df, "message_id") == expected_ids
