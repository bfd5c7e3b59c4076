"""Jobs that evaluate scores against data stewards' verdicts or train models on labelled data."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    mode,
    sequence,
    try_divide,
    when,
)

from payeelink.cluster import checkpoint, run_in_parallel, spread
from payeelink.columns import ENTITY_ID, ENTITY_NAME, RAW
from payeelink.config import DEFAULT, Config
from payeelink.functions.similarity import dice, to_score, trigrams
from payeelink.functions.values import ACTIVE, CHURNED, total
from payeelink.learning.churn import churn_probabilities
from payeelink.learning.matches import MatchScorer, calibrate
from payeelink.learning.router import Router, answered_questions
from payeelink.operators.changes import get_latest_records
from payeelink.operators.lookup import Lookup
from payeelink.operators.verdicts import REVIEW_ORDER
from payeelink.plans.assistant import get_router_store
from payeelink.plans.catalog import DESCRIPTIONS
from payeelink.plans.chats import load_active_messages
from payeelink.plans.customers import load_distinct_customers
from payeelink.sources.inputs import Inputs
from payeelink.sources.tables import resolve_work_folder

__all__ = [
    "review_precision_recall",
    "calibrate_match_scores",
    "learn_match_scorer",
    "learn_question_router",
    "learn_churn_risk",
]

# Train/test cutoff: models train on rows before this timestamp and predict on the rest.
TRAINING_END = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _with_entity_names(inputs: Inputs, verdicts: DataFrame) -> DataFrame:
    return spread(
        Lookup.of(inputs.master(), ENTITY_ID).attach(verdicts, "inner"), "review_id"
    )


def _score_verdicts(inputs: Inputs, verdicts: DataFrame) -> DataFrame:
    trigram_columns = {
        "_raw_trigrams": trigrams(RAW),
        "_entity_trigrams": trigrams(ENTITY_NAME),
    }
    pairs = _with_entity_names(inputs, verdicts).withColumns(trigram_columns)
    return pairs.select(to_score(dice(*trigram_columns)).alias("score"), "is_match")


def review_precision_recall(
    spark: SparkSession, data: str, config: Config = DEFAULT, lowest_threshold: int = 50
) -> DataFrame:
    """Compute precision and recall at each integer threshold, using each pair's latest verdict."""
    inputs = Inputs(spark, data, config)
    verdicts = inputs.verdicts().filter(col(RAW).isNotNull())
    latest_verdicts = get_latest_records(verdicts, [RAW, ENTITY_ID], REVIEW_ORDER)
    score_counts = (
        _score_verdicts(inputs, latest_verdicts).groupBy("score", "is_match").count()
    )

    is_accepted = col("score") >= col("threshold")
    is_match = col("is_match")
    true_positives, false_positives, false_negatives = (
        total(when(condition, col("count")))
        for condition in (
            is_accepted & is_match,
            is_accepted & ~is_match,
            ~is_accepted & is_match,
        )
    )
    # A placeholder row with a null score keeps all thresholds when there are no verdicts.
    return (
        score_counts.unionByName(
            spark.range(0, 1, numPartitions=1), allowMissingColumns=True
        )
        .withColumn("threshold", explode(sequence(lit(lowest_threshold), lit(100))))
        .groupBy("threshold")
        .agg(
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            false_negatives.alias("false_negatives"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "match_precision"
            ),
            try_divide(true_positives, true_positives + false_negatives).alias(
                "match_recall"
            ),
        )
    )


def calibrate_match_scores(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Calibrate similarity scores to match probabilities, fitting on all verdicts."""
    inputs = Inputs(spark, data, config)
    return calibrate(_score_verdicts(inputs, inputs.verdicts()))


def learn_match_scorer(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a match scorer on verdicts before ``training_end``, save it, and score later pairs."""
    inputs = Inputs(spark, data, config)
    examples = _with_entity_names(inputs, inputs.verdicts())
    is_train = col("reviewed_at") < training_end
    scorer = MatchScorer.fit(examples.filter(is_train), config.cleaning)
    scorer.save(f"{resolve_work_folder(spark, output)}/match_scorer")
    scored = scorer.score(examples.filter(~is_train))
    return scored.select("review_id", ENTITY_ID, "match_probability")


def learn_question_router(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a router on questions before ``training_end`` and predict the table for later ones.

    The router is saved in ``output``, where ``answer_chat_questions`` can load it. Questions with
    only out-of-vocabulary words fall back to the most frequently used table.
    """
    inputs = Inputs(spark, data)
    descriptions = inputs.table(DESCRIPTIONS)
    examples = checkpoint(
        answered_questions(load_active_messages(inputs), descriptions)
    )
    train_df = examples.filter(col("sent_at") < training_end)
    test_df = examples.filter(col("sent_at") >= training_end)

    table_names = train_df.select("table_name").union(
        descriptions.select(lower("table_name")).distinct()
    )
    fallback_table = table_names.agg(mode("table_name", deterministic=True)).first()[0]
    router = Router.fit(train_df, descriptions)
    router = replace(router, words=router.words.falling_back_on(fallback_table))
    distinct_questions = test_df.select("question").distinct()
    _, predictions = run_in_parallel(
        spark,
        [
            lambda: router.saved(get_router_store(inputs, output, None)),
            lambda: Lookup.of(router.words.best(distinct_questions, 1), "question"),
        ],
    )
    routed = predictions.attach(test_df).select("message_id", "table_name", "label")
    return routed.toDF("message_id", "used_table", "predicted_table")


def learn_churn_risk(spark: SparkSession, data: str) -> DataFrame:
    """Score each churned or active customer's risk by similarity to other churned customers."""
    columns = "status_code", "location", "total_spend", "last_login_date"
    customers = load_distinct_customers(Inputs(spark, data), *columns)
    labelled = customers.filter(col("status_code").isin(CHURNED, ACTIVE))
    return churn_probabilities(
        labelled.withColumn("churned", col("status_code") == CHURNED)
    )
