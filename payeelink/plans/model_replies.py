"""LLM jobs that render prompts and ingest, parse and validate replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from payeelink.cluster import checkpoint
from payeelink.columns import CLEAN, CONFIDENCE, ENTITY_NAME, NORMALIZED, REPLY
from payeelink.config import DEFAULT, Config
from payeelink.functions.decisions import REFUSALS, UNMATCHED, is_refusal
from payeelink.functions.names import normalized_key
from payeelink.functions.replies import (
    ParsedReply,
    parse_banded,
    parse_banded_strict,
    parse_tagged,
)
from payeelink.functions.text import normalize, strip_white_space
from payeelink.operators.candidates import (
    select_top_candidates,
    project_hits_for_merge,
    search_by_name_and_keyword,
)
from payeelink.operators.decisions import filter_uncertain
from payeelink.operators.lookup import Lookup
from payeelink.operators.model_calls import BestCandidateJudge, Judge
from payeelink.operators.replies import REPLY_ORDER, get_reply_status, with_requests
from payeelink.plans.run import Run
from payeelink.sources.inputs import Inputs
from payeelink.sources.model_files import ReplyStore, read_reply_lines, write_requests
from payeelink.sources.tables import resolve_work_folder

__all__ = [
    "render_review_prompts",
    "export_model_requests",
    "ingest_reply_files",
    "adjudicate_with_hook",
    "attach_replies",
    "parse_banded_replies",
    "parse_tagged_replies",
    "reply_grounding_check",
    "conflicting_replies",
]

_REQUEST_COLUMNS = ("prompt", "max_tokens", "temperature")


def render_review_prompts(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Render a prompt for each name in the uncertain band.

    Clear matches and clear non-matches are skipped, as they need no model call.
    """
    run = Run(spark, data, config)
    banded = run.banding_for_review()(run.normalized.names())
    requests = with_requests(
        filter_uncertain(banded), NORMALIZED, "banded", config.banded_model
    )
    return requests.select(NORMALIZED, CONFIDENCE, *_REQUEST_COLUMNS)


def export_model_requests(
    spark: SparkSession, data: str, output: str | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Return the prompt for each cleaned name and write pending requests for batch inference."""
    run = Run(spark, data, config)
    replies = run.inputs.reply_log("tagged").filter(col(REPLY).isNotNull())
    answered_names = replies.select(
        col("name_key").alias(CLEAN), lit(False).alias("pending")
    )
    names = (
        run.candidates()
        .join(answered_names.distinct(), CLEAN, "left")
        .fillna({"pending": True})
    )
    requests = with_requests(checkpoint(names), CLEAN, "tagged", config.tagged_model)
    model = lit(config.tagged_model.name).alias("model")
    pending = requests.filter("pending").select(CLEAN, model, *_REQUEST_COLUMNS)
    write_requests(pending, resolve_work_folder(spark, output))
    return requests.select(CLEAN, *_REQUEST_COLUMNS, "pending")


def ingest_reply_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge a folder of JSON Lines replies into the reply store, quarantining malformed lines."""
    store = ReplyStore(spark, resolve_work_folder(spark, output))
    store.ingest(read_reply_lines(spark, data))
    return store.read()


def adjudicate_with_hook(
    spark: SparkSession,
    data: str,
    config: Config = DEFAULT,
    judge: Judge | str | None = None,
) -> DataFrame:
    """Return the judge's reply for each cleaned name.

    The default judge accepts the top candidate if it meets the fallback score threshold.
    """
    run = Run(
        spark, data, config, judge or BestCandidateJudge(config.scoring.fallback_score)
    )
    return run.tagged_replies(run.candidates())


def attach_replies(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Return each cleaned name's latest logged reply and status: answered, failed or missing."""
    run = Run(spark, data, config)
    return get_reply_status(run.cleaned.names(), run.inputs.reply_log("tagged"), CLEAN)


def parse_banded_replies(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Parse the matched name and explanation from each logged two-line reply."""
    return _select_parsed_replies(
        Inputs(spark, data, config).reply_log("banded"), parse_banded(REPLY)
    )


def parse_tagged_replies(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Parse the matched name and reason from each logged one-line reply."""
    return _select_parsed_replies(
        Inputs(spark, data, config).reply_log("tagged"), parse_tagged(REPLY)
    )


def _select_parsed_replies(reply_log: DataFrame, parsed: ParsedReply) -> DataFrame:
    columns = parsed.name.alias("matched_name"), parsed.explanation.alias("explanation")
    return reply_log.select("reply_id", "name_key", *columns).distinct()


def reply_grounding_check(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Check whether each reply names one of its candidates, another entity or a hallucinated one."""
    run = Run(spark, data, config)
    search = project_hits_for_merge(run.candidate_search())
    names = run.cleaned.names()
    logged_replies = run.tagged_replies(names).join(names, CLEAN, "left_semi")
    matched_name = parse_tagged(REPLY).name.alias("matched_name")
    replies = checkpoint(logged_replies.select(CLEAN, "reply_id", matched_name))
    candidates = select_top_candidates(
        search_by_name_and_keyword(replies.select(CLEAN), search), config.scoring
    )
    with_candidates = candidates.join(replies, CLEAN).select(
        CLEAN,
        "reply_id",
        "matched_name",
        transform("candidates", lambda candidate: normalize(candidate["name"])).alias(
            "offered"
        ),
    )
    master_names = (
        run.inputs.master().select(normalize(ENTITY_NAME).alias("form")).distinct()
    )
    master_lookup = Lookup.of(master_names.withColumn("in_master", lit(True)), "form")
    joined = master_lookup.attach(
        with_candidates.withColumn("form", normalized_key("matched_name")), costly=True
    )

    name = col("matched_name")
    rank = array_position("offered", col("form")).cast("int")
    verdict = (
        when(length(name) < config.cleaning.min_name_length, "unreadable")
        .when(is_refusal(name), "declined")
        .when(rank > 0, "candidate")
        .when(col("in_master"), "other_entity")
        .otherwise("invented")
    )
    return joined.withColumn("verdict", verdict).select(
        CLEAN,
        "reply_id",
        "matched_name",
        "verdict",
        when(col("verdict") == "candidate", rank).alias("candidate_rank"),
    )


def conflicting_replies(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Find names with conflicting model answers, which are worth resubmitting.

    Resolution uses the latest reply; ``outvoted`` flags names where another answer is more frequent.
    Answers are normalized before comparison, with all refusals mapped to 'UNMATCHED'. Unparseable
    replies are ignored.
    """
    reply_log = Inputs(spark, data, config).table(config.replies_table)
    group_keys = ["prompt_style", "name_key"]
    is_banded = col("prompt_style") == "banded"
    matched_name = when(is_banded, parse_banded_strict(REPLY).name).otherwise(
        parse_tagged(REPLY).name
    )
    # Filtering on the answer would trigger predicate pushdown and parse each reply several times.
    vote_count = count_if(col("answer") != "")
    answer_counts = (
        reply_log.select(
            *group_keys,
            *REPLY_ORDER,
            normalize(strip_white_space(matched_name)).alias("answer")
        )
        .replace(
            {refusal.upper(): UNMATCHED for refusal in REFUSALS}, subset=["answer"]
        )
        .distinct()
        .groupBy(*group_keys, "answer")
        .agg(vote_count.alias("votes"), F.max(struct(*REPLY_ORDER)).alias("last"))
        .filter(col("votes") > 0)
    )
    name_stats = answer_counts.groupBy(*group_keys).agg(
        F.sum("votes").alias("replies"),
        count("*").alias("answers"),
        max_by("answer", "last").alias("newest_answer"),
        max_by("answer", struct("votes", "last")).alias("commonest_answer"),
    )
    is_outvoted = col("newest_answer") != col("commonest_answer")
    return name_stats.filter(col("answers") > 1).withColumn("outvoted", is_outvoted)
