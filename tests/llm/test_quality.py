"""Tests for quality ranking on held-out documents and quantile-based filtering."""

import numpy as np
import pandas as pd
import pytest

from payeelink.llm.quality import (
    QualityRanker,
    drop_low_quality,
    score_quality,
    text_features,
)
from payeelink.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def generate_corrupted_text(seed, corruption_rate):
    """Generate synthetic text with the given fraction of sentence endings corrupted."""
    return generate_text(seed, 450).replace(".", " ###", round(50 * corruption_rate))


@pytest.fixture(scope="module")
def ranker(spark):
    texts = [
        (doc_id, generate_corrupted_text(doc_id, doc_id / 40)) for doc_id in range(40)
    ]
    pairs = [(better, worse) for worse in range(40) for better in range(worse)]
    preferences_df = spark.createDataFrame(
        [*pairs, (0, 99), (None, 3)], "better long, worse long"
    )
    return QualityRanker.from_preferences(
        create_documents_df(spark, texts), preferences_df
    )


def test_ranker_trained_on_preferences_orders_unseen_documents(spark, ranker):
    test_docs = [
        (n, generate_corrupted_text(n, (n - 100) / 6)) for n in range(100, 106)
    ]
    scored_rows = collect_sorted_rows(
        score_quality(create_documents_df(spark, test_docs), ranker, 0.5),
        "doc_id",
        "score",
    )
    scores = [score for _, score in scored_rows]
    assert scores == sorted(scores, reverse=True)
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 3


@pytest.mark.parametrize(
    "share, kept", [(0, 10), (0.2, 8), (0.35, 8), (0.5, 5), (1, 0)]
)
def test_quantile_filter_drops_at_most_requested_fraction_without_splitting_ties(
    spark, ranker, share, kept
):
    corruption_rates = [0, 0.1, 0.2, 0.3, 0.4, 0.6, 0.6, 0.6, 0.8, 1]
    documents_df = create_documents_df(
        spark,
        [
            (n, generate_corrupted_text(7, rate))
            for n, rate in enumerate(corruption_rates)
        ],
        True,
    )
    expected_df = documents_df.where(documents_df.doc_id < kept)
    assert collect_sorted_rows(
        drop_low_quality(documents_df, ranker, share)
    ) == collect_sorted_rows(expected_df)


def test_features_cover_end_of_text_and_are_independent_of_batch():
    long_text, noise = generate_text(1, 50_000).encode(), b" ###" * 50
    batch_features = text_features([long_text + noise, b"###", b"", long_text])
    assert (batch_features[0] != batch_features[3]).any() and not batch_features[
        2
    ].any()
    np.testing.assert_allclose(batch_features[1], text_features([b"###"])[0])


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    scores = quality_scores(spark, sample_data).toPandas()
    labeled_scores = scores.merge(pd.read_parquet(f"{sample_data}/labels.parquet"))
    held_out = labeled_scores[labeled_scores["held_out"]]
    assert (
        len(held_out) > 100
        and (held_out["predicted"] == held_out["quality"]).mean() > 0.98
    )

    flipped_labels = zip(
        labeled_scores["doc_id"],
        labeled_scores["quality"].where(
            ~labeled_scores["held_out"], 1 - labeled_scores["quality"]
        ),
    )
    texts = read_table_rows(sample_data, "documents", "doc_id", "text")
    rescored_df = quality_scores(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    )
    pd.testing.assert_frame_equal(rescored_df.toPandas(), scores)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(50, 1)],
        [(-4, 1), (-3, 0), (2, 0), (4, 1), (50, 1), (50, 0), (None, 1), (51, None)],
    ],
    ids=["none", "one_kind", "odd"],
)
def test_scores_all_edge_case_rows(spark, tmp_path, labels):
    scored_df = quality_scores(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS, labels=labels)
    )
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert len(labels) > 1 or min(scores) == max(scores) >= 0.5
