"""Evaluate trained models on held-out data, and check the error of estimates and samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, inline, left, lit, upper, xxhash64

from payeelink.config import DEFAULT
from payeelink.functions.similarity import valid_vector_or_null
from payeelink.learning.matches import MatchScorer
from payeelink.learning.router import Router, WordModel, answered_questions
from payeelink.learning.vectors import TrigramVectors
from payeelink.operators.model_calls import HashingEmbedder
from payeelink.plans import (
    assistant,
    catalog_sql,
    embeddings,
    learned,
    learned_sql,
    names,
    names_sql,
)
from payeelink.plans.chats import load_active_messages
from payeelink.sources.inputs import Inputs
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    at,
    collect_sorted_rows,
    run_sql,
    sql_rows,
    read_output_rows,
    write_tables,
)


def area_under_curve(scores, labels):
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    num_positives = labels.sum()
    ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(labels)]
    return (ranks.mean() - (num_positives + 1) / 2) / (len(labels) - num_positives)


def test_match_scorer_beats_similarity_on_holdout_verdicts(
    spark, large_sample_data, output
):
    scored = learned.learn_match_scorer(spark, large_sample_data, output).toPandas()
    verdicts = run_sql(learned_sql.SCORED_VERDICTS, large_sample_data).to_pandas()
    is_holdout = verdicts["reviewed_at"] >= learned.TRAINING_END
    holdout = verdicts[is_holdout].merge(scored, on=["review_id", "childcompanyid"])
    labels = holdout["is_match"]
    probabilities = holdout["match_probability"]

    assert len(holdout) == len(scored) == is_holdout.sum()
    assert area_under_curve(probabilities, labels) > area_under_curve(
        holdout["score"], labels
    )
    base_rate = verdicts[~is_holdout]["is_match"].mean()
    assert ((probabilities - labels) ** 2).mean() < (
        (base_rate - labels) ** 2
    ).mean() / 2

    # The names are synthetic.
    pairs = [
        ("VELMO FREIGHT", "Velmo Freight LLC"),
        ("ORBEK FREIGHT", "Velmo Freight LLC"),
    ]
    pairs_df = spark.createDataFrame(
        pairs, "src_company_name_raw string, childcompanyname string"
    )
    loaded_scorer = MatchScorer.load(f"{output}/match_scorer", DEFAULT.cleaning)
    matching, non_matching = loaded_scorer.score(pairs_df).collect()
    assert matching.match_probability > 0.5 > non_matching.match_probability


def test_holdout_verdicts_do_not_leak_into_training(spark, odd_data, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["match_reviews"] = [
        (
            *pair,
            verdict if verdict is None or reviewed_at < at(59) else not verdict,
            reviewed_at,
        )
        for *pair, verdict, reviewed_at in tables["match_reviews"]
    ]
    original, flipped = (
        collect_sorted_rows(
            learned.learn_match_scorer(spark, data), "review_id", "match_probability"
        )
        for data in (odd_data, write_tables(tmp_path, **tables))
    )
    np.testing.assert_allclose(original, flipped)
    assert original and all(0 <= probability <= 1 for _, probability in original)


def test_router_beats_trigram_routing_on_holdout_questions(
    spark, large_sample_data, output
):
    routed = learned.learn_question_router(spark, large_sample_data, output).toPandas()
    routes = sql_rows(catalog_sql.ROUTES, large_sample_data)
    baseline = {
        message_id: table.lower() for message_id, rank, table, *_ in routes if rank == 1
    }
    accuracy = (routed["predicted_table"] == routed["used_table"]).mean()
    assert len(routed) > 1000 and routed["message_id"].is_unique
    assert accuracy > max(
        0.9, (routed["message_id"].map(baseline) == routed["used_table"]).mean()
    )

    loaded_model = WordModel.of(spark.read.parquet(f"{output}/question_router.parquet"))
    questions_df = spark.createDataFrame(
        [("How many customers have left us?",), ("?",)], ["question"]
    )
    predictions = collect_sorted_rows(loaded_model.best(questions_df, 1), "label")
    assert predictions == [("spark_catalog.data_layer.customer_metrics",)] * 2


def test_semantic_routing_predicts_rule_used_in_holdout_sql(spark, large_sample_data):
    inputs = Inputs(spark, large_sample_data)
    descriptions_df = inputs.table("table_descriptions")
    answered_df = answered_questions(load_active_messages(inputs), descriptions_df)
    is_holdout = col("sent_at") >= learned.TRAINING_END
    questions_df = answered_df.where(is_holdout).select("question").distinct()
    routed_df = (
        Router.fit(answered_df.where(~is_holdout), descriptions_df)
        .route(questions_df, k=1)
        .frame
    )

    holdout = answered_df.where(is_holdout).toPandas()
    joined = holdout.merge(routed_df.select("question", inline("routes")).toPandas())
    expected_codes = (
        joined["sql_text"]
        .str.extract(r"(?i)(?:WHERE|AND) \w+ = (\d+)")[0]
        .astype(float)
    )
    assert len(joined) > 0.9 * len(holdout)
    assert (expected_codes.fillna(-1) == joined["code"].fillna(-1)).mean() > 0.9
    assert joined["code"][expected_codes.isna()].notna().mean() < 0.01


def test_supplied_vectors_route_without_logged_sql(spark, sample_data, tmp_path):
    inputs = Inputs(spark, sample_data)
    for name in ("table_descriptions", "question_vectors", "description_vectors"):
        inputs.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    questions_df = inputs.table("chat_messages").where("role = 'user'")
    questions_df.write.parquet(f"{tmp_path}/chat_messages.parquet")
    routed_df = assistant.route_questions_by_meaning(
        spark, str(tmp_path), embedder="supplied", k=1
    )

    answered = answered_questions(
        load_active_messages(inputs), inputs.table("table_descriptions")
    ).toPandas()
    joined = answered.merge(
        routed_df.toPandas(), on="message_id", suffixes=("_used", "")
    )
    expected_codes = (
        joined["sql_text"]
        .str.extract(r"(?i)(?:WHERE|AND) \w+ = (\d+)")[0]
        .astype(float)
    )
    assert len(joined) == len(answered)
    assert (joined["table_name"] == joined["table_name_used"]).mean() > 0.9
    assert (expected_codes == joined["code"])[expected_codes.notna()].mean() > 0.85
    assert joined["code"][expected_codes.isna()].notna().mean() < 0.05


def test_estimated_vectors_approximate_supplied_vectors_for_unseen_brands(
    spark, large_sample_data
):
    supplied_df = Inputs(spark, large_sample_data).text_vectors()
    valid_df = supplied_df.select(
        "query_text", valid_vector_or_null(col("embedding"), 64)
    )
    valid_df = valid_df.toDF("text", "embedding").dropna()
    is_holdout = xxhash64(upper(left("text", lit(4)))) % 10 == 0
    model = TrigramVectors.fit(valid_df.where(~is_holdout), 64)
    pairs = (
        model.embed(valid_df.where(is_holdout).select("text"))
        .dropna()
        .join(valid_df, "text")
        .collect()
    )
    estimated, expected = (np.array([pair[i] for pair in pairs]) for i in (1, 2))
    assert len(pairs) > 1000
    assert (
        (estimated * expected).sum(axis=1) / np.linalg.norm(expected, axis=1)
    ).mean() > 0.85


def test_embeds_only_new_and_changed_names(spark, tmp_path, output):
    # The names are synthetic.
    old_vector = [1.0] * 64
    data = write_tables(
        tmp_path / "data",
        ach_receipts=[(1, "Velmo Freight", None, None, None, at())],
        entity_master=[
            (1, "Velmo", None, old_vector),
            (2, "Orbek", None, old_vector),
            (3, "Tarn"),
        ],
        entity_changes=[(1, at(), "update", 2, "Orbek Optics", None, old_vector)],
        name_vectors=[("Velmo", old_vector)],
    )
    added_df = embeddings.embed_company_names(
        spark, data, output, embedder=HashingEmbedder(64)
    )
    assert collect_sorted_rows(added_df, "kind", "text", "origin") == [
        *(("entity", name, "model") for name in ("Orbek Optics", "Tarn")),
        *(
            ("search_text", text, "model")
            for text in ("VELMO FREIGHT", "Velmo Freight")
        ),
    ]
    is_unchanged = [
        vector == old_vector
        for _, _, vector, _ in read_output_rows(spark, output, "entity_vectors")
    ]
    assert is_unchanged == [True, False, False]
    text_vectors = read_output_rows(spark, output, "text_vectors")
    assert [origin for *_, origin in text_vectors] == ["model", "supplied", "model"]

    assert embeddings.embed_company_names(
        spark, data, output, embedder=lambda _: 1 / 0
    ).isEmpty()
    assert read_output_rows(spark, output, "text_vectors") == text_vectors


def test_churn_risk_ranks_well_and_is_calibrated(spark, large_sample_data):
    risks = learned.learn_churn_risk(spark, large_sample_data).toPandas()
    labels_sql = """
        SELECT DISTINCT customer_id, status_code = 0 AS churned,
               coalesce(DATE '2030-01-01' - last_login_date, 99999) AS idle_days
        FROM customer_metrics WHERE status_code IN (0, 1)"""
    customers = run_sql(labels_sql, large_sample_data).to_pandas()
    joined = customers.merge(risks)
    labels = joined["churned"]
    probabilities = joined["churn_probability"]
    assert len(joined) == len(risks) == len(customers)
    assert (
        area_under_curve(probabilities, labels)
        > area_under_curve(joined["idle_days"], labels) - 0.02
    )
    assert abs(probabilities.mean() - labels.mean()) < 0.03


def test_customer_status_does_not_leak_into_own_churn_risk(spark, tmp_path):
    def predict_risk(status):
        other_customers = [
            row
            for row in generate_edge_case_tables(seed=1)["customer_metrics"]
            if row[0] != 0
        ]
        customers = [(0, "", "Elm", status), *other_customers]
        data = write_tables(tmp_path / str(status), customer_metrics=customers)
        risks = dict(
            collect_sorted_rows(learned.learn_churn_risk(spark, data).drop("churned"))
        )
        assert all(0 <= risk <= 1 for risk in risks.values())
        return risks[0]

    assert predict_risk(0) == pytest.approx(predict_risk(1))


@pytest.mark.parametrize("tables", ["large_sample_data", "odd_data"])
def test_registry_size_estimates_are_within_tolerance(spark, request, tables):
    data = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(names.approx_registry_size(spark, data))
    for estimate, exact in zip(
        estimates, sql_rows(names_sql.REGISTRY_SIZES, data), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03, abs=1)
