"""Tests for language model normalization, gradients and held-out scores against a unigram baseline."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from payeelink.llm.lm_scoring import LanguageModel, ModelShape
from payeelink.llm.log_bilinear import LogBilinear
from payeelink.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows, create_session

END_TOKEN = None


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(7)), contexts=4, dimensions=3
    )
    return replace(untrained, parameters=rng.normal(0, 0.7, len(untrained.parameters)))


def test_probabilities_sum_to_one_in_every_context(network):
    tokens = np.array(list(product(range(4), range(4), range(7))))
    probabilities = np.exp(network.log_probabilities(tokens, network.log_normalisers()))
    np.testing.assert_allclose(probabilities.reshape(16, 7).sum(axis=1), 1, rtol=1e-5)


def test_noise_contrastive_gradient_matches_finite_differences(network):
    tokens = np.array([[0, 1, 2], [1, 1, 2], [3, 0, 5], [2, 3, 6]])
    noise = np.array([[2, 4, 4], [0, 5, 1]])
    negative_samples = np.array(
        [[*row[:2], word] for i, row in enumerate(tokens) for word in noise[i // 2]]
    )

    def objective(parameters):
        model = replace(network, parameters=parameters)
        positive_logits, negative_logits = (
            model.log_probabilities(rows, np.zeros((4, 4)))
            - np.log(3 * model.shares[rows[:, 2]])
            for rows in (tokens, negative_samples)
        )
        return (
            -np.logaddexp(0, -positive_logits).sum()
            - np.logaddexp(0, negative_logits).sum()
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    params = network.parameters
    numerical_gradient = [
        (objective(params + step) - objective(params - step)) / 2e-6 for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(tokens, noise), numerical_gradient, atol=1e-6
    )


def test_learns_word_order_and_scores_are_independent_of_broadcast_size(spark):
    texts = [
        (n, f"{generate_text(n, 5)} " + "red green blue green " * 20)
        for n in range(6000)
    ]
    test_docs = [
        (1, "Red green blue green red"),
        (2, "red green red green blue"),
        (3, generate_text("new")),
    ]
    train_docs, test_docs = create_documents_df(spark, texts), create_documents_df(
        spark, test_docs, clashing=True
    )
    large_broadcast_scores, small_broadcast_scores = (
        np.array(
            collect_sorted_rows(
                LanguageModel.fit(train_docs, ModelShape(8, 6, broadcast_size)).score(
                    test_docs
                )
            )
        )
        for broadcast_size in (10_000, 20)
    )
    np.testing.assert_allclose(
        large_broadcast_scores, small_broadcast_scores, rtol=1e-6
    )
    (*_, baseline, score), (*_, reordered_baseline, reordered_score), _ = (
        large_broadcast_scores
    )
    assert baseline == pytest.approx(reordered_baseline) and score > reordered_score + 1


def test_rare_words_split_class_probability_by_smoothed_count(spark):
    train_df = create_documents_df(spark, [(1, "a " * 9 + "bxy " * 3 + "cxy")])
    model = LanguageModel.fit(train_df, ModelShape(1, 1))
    scored_df = model.score(
        create_documents_df(spark, list(enumerate(["bxy", "cxy", "unknownxy"])))
    )
    probabilities = (
        10 ** np.array(collect_sorted_rows(scored_df, "doc_id", "score"))[:, 1]
    )
    tokens = model.vocabulary.read([b"bxy"])[2]
    log_probs = model.network.log_probabilities(tokens, model.network.log_normalisers())
    class_probability = np.exp(log_probs.sum())
    np.testing.assert_allclose(
        probabilities / class_probability, [4 / 7, 2 / 7, 1 / 7], rtol=1e-5
    )


def compute_expected_scores(documents):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2

    tokenized_docs = [
        (
            doc_id,
            is_held_out(doc_id),
            [*(text or "").encode().lower().split(), END_TOKEN],
        )
        for doc_id, text in documents
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, held_out, tokens in tokenized_docs:
        baseline = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, baseline


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_DOCUMENTS, [(1, "held out")], None],
    ids=["odd", "untrained", "sample"],
)
def test_query_matches_reference_counts_and_beats_unigram_baseline(
    spark, sample_data, tmp_path, texts
):
    data_dir = write_corpus(tmp_path, documents=texts) if texts else sample_data
    sort_rows = partial(sorted, key=lambda row: (str(row[0]), row[5]))
    actual = sort_rows(language_model_scores(spark, data_dir).collect())
    expected = compute_expected_scores(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row[:6] == (
            *expected_row[:5],
            pytest.approx(expected_row[5], rel=1e-9),
        )
        assert -math.inf < actual_row.score < 0
    if not texts:
        baseline, score = np.sum([row[5:] for row in actual if row.held_out], axis=0)
        assert score > 0.97 * baseline


def test_long_word_in_every_document_triggers_skew_join(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 500,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 500,
    }
    footer = "https://footer.test/" + "terms-" * 20
    text_col = concat(col("id") % 5, lit(f" {footer}")).alias("text")
    ids_df = create_session(spark, spark_conf).range(3_000, numPartitions=4)
    documents_df = ids_df.select(col("id").alias("doc_id"), text_col)
    scored_df = LanguageModel.fit(documents_df).score(documents_df)
    assert {row.n_known for row in scored_df.collect()} == {3}
    assert "skew=true" in get_physical_plan(scored_df)
