"""Jobs that resolve every source row to a legal entity and write one table per source."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payeelink.cluster import checkpoint, new_scratch_path
from payeelink.columns import (
    ENTITY_ID,
    ENTITY_NAME,
    EXPLANATION,
    LEVEL,
    NORMALIZED,
    REPLY,
)
from payeelink.config import DEFAULT, NOISE_WORDS, Cleaning, Config, Source
from payeelink.functions.decisions import NO_MATCH, UNMATCHED, UNMATCHED_AUDIT_TEXT
from payeelink.operators.decisions import filter_uncertain, with_audit_text
from payeelink.operators.model_calls import BestCandidateJudge, HashingEmbedder, Judge
from payeelink.operators.registry import Resolution
from payeelink.plans.run import BANDED_OUTCOME_COLUMNS, BANDED_UNSEARCHED_DEFAULTS, Run
from payeelink.search.master import SearchFactory, configured_search, embedding_search
from payeelink.search.stored import master_index
from payeelink.sources.inputs import Inputs
from payeelink.sources.tables import open_output

__all__ = [
    "resolve_config_driven",
    "resolve_config_driven_vectors",
    "resolve_added_source",
    "resolve_with_live_model",
    "resolve_banded",
    "resolve_banded_strict",
    "resolve_banded_vectors",
    "resolve_banded_approx",
    "resolve_against_stored_index",
    "resolve_parent_rollup",
]

UNREADABLE_REPLIES_TABLE = "unreadable_replies"

# The roll-up job doesn't use an LLM, so its output tables drop the "_llm" suffix.
NO_LLM_CONFIG = Config(
    sources=tuple(
        replace(source, output_table=source.output_table.removesuffix("_llm"))
        for source in DEFAULT.sources
    )
)

# Embeddings computed at runtime use cell-based approximate search, as a vector index service would.
APPROXIMATE_SEARCH_CONFIG = Config(search="approximate_vectors")

PROFILES_SOURCE = Source(
    "customer_metrics", "customer_id", "customer_name", "entity_resolution_customer_llm"
)
PROFILES_CONFIG = Config(
    sources=(*DEFAULT.sources, PROFILES_SOURCE),
    cleaning=Cleaning(noise_words=(*NOISE_WORDS, "PAYROLL", "BILLPAY", "DIRDEP")),
)


def resolve_config_driven(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    judge: Judge | str | None = None,
    open_search: SearchFactory = configured_search,
) -> DataFrame:
    """Run the main job: clean names, search by name and keyword, and have the model pick a match.

    If the model has no usable reply, fall back to a high-scoring candidate, or to 'No Clear Match'
    if there is none. Replies are read from the reply log unless a ``judge`` is provided.
    """
    run = Run(spark, data, config, judge, open_search)
    decisions_df = run.reply_first_deciding()(run.cleaned.names())
    resolution = Resolution.of(run.cleaned, decisions_df, {ENTITY_NAME: NO_MATCH})
    return run.publish(resolution, open_output(spark, output))


def resolve_config_driven_vectors(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Run the main job with vector search over embeddings precomputed by an external model."""
    return resolve_config_driven(spark, data, output, replace(config, search="vectors"))


def resolve_added_source(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = PROFILES_CONFIG,
) -> DataFrame:
    """Run the main job on payments and customer profiles, changing only the configuration."""
    return resolve_config_driven(spark, data, output, config)


def resolve_with_live_model(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = APPROXIMATE_SEARCH_CONFIG,
    judge: Judge | str | None = None,
    open_search: SearchFactory | None = None,
) -> DataFrame:
    """Run the main job with live embedding and judge calls instead of stored vectors and replies.

    Pass a ``judge`` and a service-backed ``embedding_search`` or ``remote_search``. Each defaults
    to an offline implementation if omitted. ``config.calls`` limits concurrent calls.
    """
    if open_search is None:
        embedder = HashingEmbedder()
        open_search = embedding_search(embedder)
        config = replace(config, dimensions=embedder.dimensions)
    judge = judge or BestCandidateJudge(config.scoring.fallback_score)
    return resolve_config_driven(spark, data, output, config, judge, open_search)


def resolve_banded(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    judge: Judge | str | None = None,
    open_search: SearchFactory = configured_search,
) -> DataFrame:
    """Accept high scores, reject low scores, and use the model's reply only in the review band."""
    run = Run(spark, data, config, judge, open_search)
    output_store = open_output(spark, output)
    resolved_df = run.banded_deciding()(run.normalized.names())
    if config.bands.strict:
        resolved_df = checkpoint(resolved_df)
        is_unparseable = col(REPLY).isNotNull() & col(ENTITY_NAME).isNull()
        reply_cols = [
            c for c in ("reply_id", "replied_at", REPLY) if c in resolved_df.columns
        ]
        quarantine_df = (
            filter_uncertain(resolved_df)
            .filter(is_unparseable)
            .select(NORMALIZED, *reply_cols)
        )
        output_store.write(UNREADABLE_REPLIES_TABLE, quarantine_df)
    decisions_df = resolved_df.select(NORMALIZED, *BANDED_OUTCOME_COLUMNS)
    return run.publish(
        Resolution.of(run.normalized, decisions_df, BANDED_UNSEARCHED_DEFAULTS),
        output_store,
    )


def resolve_banded_strict(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Run the banded job, quarantining blank or malformed replies so they never become matches."""
    return resolve_banded(
        spark, data, output, config.updated({"bands": {"strict": True}})
    )


def resolve_banded_vectors(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Run the banded job with vector search over embeddings precomputed by an external model."""
    return resolve_banded(spark, data, output, replace(config, search="vectors"))


def resolve_banded_approx(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Run the banded job with approximate search, for master tables with many millions of names."""
    return resolve_banded(spark, data, output, replace(config, search="approximate"))


def resolve_against_stored_index(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Run the banded job against a persisted master index without rebuilding or modifying it.

    The index is read from ``config.master.index``, a setting that all other resolution jobs also
    accept. If it is unset, an index is first synced from the master and its changes into a new
    shared scratch directory.
    """
    if config.master.index is None:
        inputs = Inputs(spark, data, config)
        index_path = new_scratch_path(spark, "index")
        master_index(spark, index_path).sync(inputs.master(), inputs.master_changes())
        config = config.updated({"master": {"index": index_path}})
    return resolve_banded(spark, data, output, config)


def resolve_parent_rollup(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = NO_LLM_CONFIG,
) -> DataFrame:
    """Resolve without a model: keep high-confidence matches and roll near matches up to parents."""
    run = Run(spark, data, config)
    resolved_df = with_audit_text(
        run.rolling_up()(run.normalized.names()), config.rollup
    )
    decisions_df = resolved_df.select(
        NORMALIZED, ENTITY_ID, ENTITY_NAME, LEVEL, EXPLANATION
    )
    unsearched_defaults = {LEVEL: UNMATCHED, EXPLANATION: UNMATCHED_AUDIT_TEXT}
    resolution = Resolution.of(run.normalized, decisions_df, unsearched_defaults)
    return run.publish(resolution, open_output(spark, output))
