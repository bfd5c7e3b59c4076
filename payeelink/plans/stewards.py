"""Jobs that apply data steward verdicts to entity resolution and evaluate its accuracy."""

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from payeelink.cluster import checkpoint, checkpoint_with_count, run_in_parallel, spread
from payeelink.columns import ENTITY_ID, ENTITY_NAME, HITS, NORMALIZED, RAW, ROW_COUNT
from payeelink.config import DEFAULT, Config
from payeelink.functions.decisions import NO_MATCH, outcome_by_band
from payeelink.functions.names import normalized_key
from payeelink.functions.replies import ParsedReply
from payeelink.functions.text import normalize
from payeelink.learning.matches import MatchScorer
from payeelink.operators.decisions import filter_uncertain
from payeelink.operators.lookup import Lookup
from payeelink.operators.ordered import top_n_per_group
from payeelink.operators.registry import Resolution, most_common_variant
from payeelink.operators.verdicts import (
    get_confirmed_outcomes,
    get_latest_verdicts,
    apply_vetoes,
)
from payeelink.plans.reports import compare_variants
from payeelink.plans.run import BANDED_OUTCOME_COLUMNS, BANDED_UNSEARCHED_DEFAULTS, Run
from payeelink.search.index import best_hit, explode_hits
from payeelink.sources.inputs import Inputs
from payeelink.sources.tables import open_output

__all__ = [
    "resolve_with_steward_verdicts",
    "resolve_with_learned_scorer",
    "resolution_accuracy",
]

LEARNED_TEXT = "Learned match probability %.2f."


def resolve_with_steward_verdicts(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Run the banded job with steward overrides, so corrections persist across runs.

    Confirmed names resolve directly to their entity, skipping the search and the model call. A name
    that resolves to an entity a steward rejected for it is left unmatched.
    """
    run = Run(spark, data, config)
    decide = run.banded_deciding()
    latest_verdicts = checkpoint(
        get_latest_verdicts(run.inputs.verdicts(), run.inputs.master())
    )
    confirmed = get_confirmed_outcomes(latest_verdicts)
    unconfirmed_names, searched_count = checkpoint_with_count(
        run.normalized.names().join(confirmed, NORMALIZED, "left_anti")
    )
    decisions = apply_vetoes(
        decide(unconfirmed_names).select(NORMALIZED, *BANDED_OUTCOME_COLUMNS),
        latest_verdicts,
    )
    resolution = Resolution.of(
        run.normalized, decisions.unionByName(confirmed), BANDED_UNSEARCHED_DEFAULTS
    )
    return run.publish(
        replace(resolution, names_searched=searched_count), open_output(spark, output)
    )


def resolve_with_learned_scorer(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    model_path: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Run the banded job with a scorer trained on verdicts in place of the language model.

    An uncertain name resolves to its most probable candidate if it reaches ``min_probability``. The
    scorer is loaded from ``model_path`` if given, and otherwise trained on all verdicts.
    """
    run = Run(spark, data, config)
    assign_bands = run.banding_for_review()
    scorer, banded = run_in_parallel(
        spark,
        [
            partial(_train_scorer, run.inputs, model_path),
            lambda: checkpoint(
                assign_bands(
                    run.normalized.counted_names(most_common_variant().alias(RAW))
                )
            ),
        ],
    )
    uncertain_names = spread(
        filter_uncertain(banded).select(NORMALIZED, RAW, HITS), NORMALIZED
    )
    probability = col("match_probability")
    scored = scorer.score(explode_hits(uncertain_names).drop("rank"))
    top_candidates = top_n_per_group(
        scored, [NORMALIZED], [probability.desc(), ENTITY_ID], 1
    ).select(
        NORMALIZED,
        when(probability >= min_probability, col(ENTITY_NAME))
        .otherwise(NO_MATCH)
        .alias("choice"),
        format_string(LEARNED_TEXT, probability).alias("reason"),
    )
    reply = ParsedReply(col("choice"), col("reason"))
    outcome_columns = outcome_by_band(col("band"), best_hit()[ENTITY_NAME], reply)
    with_outcomes = banded.join(top_candidates, NORMALIZED, "left").withColumns(
        outcome_columns
    )
    decisions = with_outcomes.select(NORMALIZED, *BANDED_OUTCOME_COLUMNS)
    resolution = Resolution.of(run.normalized, decisions, BANDED_UNSEARCHED_DEFAULTS)
    return run.publish(resolution, open_output(spark, output))


def _train_scorer(inputs: Inputs, path: str | None) -> MatchScorer:
    if path:
        return MatchScorer.load(path, inputs.config.cleaning)
    training_data = Lookup.of(inputs.master(), ENTITY_ID).attach(
        inputs.verdicts(), "inner"
    )
    return MatchScorer.fit(spread(training_data, "review_id"), inputs.config.cleaning)


def resolution_accuracy(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Evaluate the banded and main jobs against steward-confirmed entities.

    Returns spelling and payment row counts per ``variant`` and ``result`` ('right', 'wrong' or
    'unmatched'). Spellings without a confirmed entity are neither searched nor evaluated.
    """
    run = Run(spark, data, config)

    @cache
    def get_ground_truth() -> Lookup:
        latest_verdicts = get_latest_verdicts(
            run.inputs.verdicts(), run.inputs.master()
        )
        true_name = normalize(ENTITY_NAME).alias("true_name")
        return Lookup.of(
            get_confirmed_outcomes(latest_verdicts).select(NORMALIZED, true_name),
            NORMALIZED,
        )

    def join_ground_truth(name_variants: DataFrame) -> DataFrame:
        keyed = name_variants.withColumn(NORMALIZED, normalized_key(RAW))
        return get_ground_truth().attach(keyed, "inner", costly=True)

    def evaluate_variant(variant: str) -> Column:
        result = (
            when(
                ~col("verdict").isin("same", "different", f"{variant}_only"),
                "unmatched",
            )
            .when(normalize(f"{variant}_name") == col("true_name"), "right")
            .otherwise("wrong")
        )
        return struct(lit(variant).alias("variant"), result.alias("result"))

    return (
        join_ground_truth(
            compare_variants(run, lambda: join_ground_truth(run.cleaned.frame))
        )
        .select(
            ROW_COUNT,
            inline(array(evaluate_variant("banded"), evaluate_variant("config"))),
        )
        .groupBy("variant", "result")
        .agg(count("*").alias("spellings"), F.sum(ROW_COUNT).alias(ROW_COUNT))
    )
