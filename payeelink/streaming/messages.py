"""Streaming jobs over chat messages.

Late-arriving messages can invalidate earlier results, so each job persists the fields it needs
from every message, and each micro-batch recomputes the keys it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from payeelink.cluster import checkpoint
from payeelink.config import DEFAULT, Config
from payeelink.functions.sql_text import ERROR_PREFIX, NO_RESULTS
from payeelink.functions.values import total
from payeelink.operators.conversations import (
    SESSION_ORDER,
    SQL_TOOL,
    count_tool_calls,
    is_stop_message,
    is_user_message,
    get_active_messages,
)
from payeelink.operators.lookup import Lookup
from payeelink.operators.model_calls import Embedder, Hook
from payeelink.operators.ordered import OrderedGroups, running_min
from payeelink.plans.assistant import SUPPLIED, Assistant
from payeelink.plans.catalog import CATALOG_ROWS, MESSAGES
from payeelink.sources.inputs import Inputs
from payeelink.sources.stored import AppendTable, UpsertTable
from payeelink.streaming.feeds import StreamJob, build_key_filter

__all__ = ["stream_chat_sessions", "stream_tool_outcomes", "stream_chat_answers"]

OUTPUT_WAIT_SECONDS = 300


def stream_chat_sessions(
    spark: SparkSession, data: str, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain one row per session with its time range, ended flag and counts up to its end."""
    job = StreamJob(spark, "chat_sessions", data, output, every)
    message_facts = AppendTable(spark, f"{job.folder}/message_facts", ["session_id"])
    sessions = UpsertTable(
        spark, f"{job.folder}/sessions", ["session_id"], ["revision"]
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        message_facts.add(batch_df, batch_id)
        affected_facts = message_facts.read(
            batch_id + 1, build_key_filter(message_facts.batch(batch_id), "session_id")
        )
        sessions.add(
            _aggregate_session_states(affected_facts).withColumn(
                "revision", lit(batch_id)
            ),
            batch_id,
        )

    messages = job.read(MESSAGES).select(
        "session_id",
        *SESSION_ORDER,
        is_user_message().alias("by_user"),
        is_stop_message().alias("stops"),
        count_tool_calls(SQL_TOOL).alias("sql_calls"),
    )
    job.run(messages, upsert_sessions)
    return sessions.read().drop("revision")


def _aggregate_session_states(message_facts: DataFrame) -> DataFrame:
    sort_key = struct(*SESSION_ORDER)
    first_stops = (
        message_facts.filter("stops")
        .groupBy("session_id")
        .agg(F.min(sort_key).alias("stop"))
    )
    is_before_stop = col("stop").isNull() | (sort_key < col("stop"))
    return (
        Lookup.of(first_stops, "session_id")
        .attach(message_facts.distinct(), costly=True)
        .groupBy("session_id")
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max(coalesce("stop.sent_at", "sent_at")).alias("last_at"),
            bool_or("stops").alias("ended"),
            count_if(is_before_stop & col("by_user")).alias("user_messages"),
            total(when(is_before_stop, col("sql_calls"))).alias("sql_calls"),
        )
    )


def stream_tool_outcomes(
    spark: SparkSession, data: str, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Match each tool call to its first output within the timeout and classify the outcome."""
    job = StreamJob(spark, "tool_outcomes", data, output, every)
    events = AppendTable(spark, f"{job.folder}/tool_events", ["session_id"])
    call_keys = ["message_id", "call_index"]
    outcomes = UpsertTable(spark, f"{job.folder}/outcomes", call_keys, ["revision"])

    def upsert_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        events.add(batch_df, batch_id)
        affected_events = events.read(
            batch_id + 1, build_key_filter(events.batch(batch_id), "session_id", "link")
        )
        outcomes.add(
            _pair_calls_with_outputs(checkpoint(affected_events)).withColumn(
                "revision", lit(batch_id)
            ),
            batch_id,
        )

    job.run(_extract_tool_events(job.read(MESSAGES)), upsert_outcomes)
    return outcomes.read().drop("revision")


def _extract_tool_events(messages: DataFrame) -> DataFrame:
    """Return one row per tool call (null ``result``) and per output (null ``call_index``)."""

    def build_event(
        call_id: Column, index: Column, tool_name: Column, result: Column
    ) -> Column:
        # Wrap the id in a struct to make the join key null-safe, so calls without an id are kept.
        join_key = struct(call_id.alias("call_id")).alias("link")
        return struct(
            join_key,
            index.alias("call_index"),
            tool_name.alias("tool_name"),
            result.alias("result"),
        )

    content, null = col("content"), lit(None)
    result = (
        when(content.startswith(ERROR_PREFIX), "error")
        .when(content == NO_RESULTS, "empty")
        .otherwise("ok")
    )
    is_output = (col("role") == "tool") & col("tool_call_id").isNotNull()
    output_event = when(is_output, build_event(col("tool_call_id"), null, null, result))
    call_events = transform(
        coalesce("tool_calls", array()),
        lambda call, index: build_event(call["call_id"], index, call["name"], null),
    )
    events = array_compact(concat(call_events, array(output_event)))
    sent_at_micros = unix_micros("sent_at").alias("micros")
    return messages.select("session_id", "message_id", sent_at_micros, inline(events))


def _pair_calls_with_outputs(events: DataFrame) -> DataFrame:
    """Find each call's first output using a running minimum per call id in reverse time order."""
    is_call = col("call_index").isNotNull()
    sort_keys = [-col("micros"), is_call, "message_id", "call_index"]
    descending_groups = OrderedGroups.of(events, ["session_id", "link"], sort_keys)
    output_event = when(~is_call, struct("micros", "message_id", "result"))
    with_next_output = descending_groups.with_running(
        descending_groups.distinct(events), following=running_min(output_event)
    )

    latency = (col("following.micros") - col("micros")) / 1e6
    within_timeout = latency <= OUTPUT_WAIT_SECONDS
    return with_next_output.filter(is_call).select(
        "message_id",
        "call_index",
        "tool_name",
        when(within_timeout, col("following.message_id")).alias("output_message_id"),
        when(within_timeout, latency).alias("latency_seconds"),
        when(within_timeout, col("following.result"))
        .otherwise("unanswered")
        .alias("outcome"),
    )


def stream_chat_answers(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    every: str | None = None,
    model: Hook | None = None,
    embedder: Embedder | str | None = SUPPLIED,
    rows_table: str | None = CATALOG_ROWS,
) -> DataFrame:
    """Answer user messages as they arrive, in turn order within each session.

    Results match ``answer_chat_questions``. The router is trained once and saved in
    ``<output>/chat_answers``, where that job can load it for a single conversation. A late-arriving
    message causes subsequent turns to be recomputed, or retracted if it ends the session.
    """
    job = StreamJob(spark, "chat_answers", data, output, every)
    inputs = Inputs(spark, data, config)
    assistant = Assistant(inputs, job.folder, model, embedder, rows_table=rows_table)
    questions = AppendTable(spark, f"{job.folder}/questions", ["session_id"])
    answers = UpsertTable(
        spark, f"{job.folder}/answers", ["session_id", "message_id"], ["revision"]
    )

    def upsert_answers(batch_df: DataFrame, batch_id: int) -> None:
        questions.add(batch_df, batch_id)
        session_filter = build_key_filter(questions.batch(batch_id), "session_id")
        active_messages = get_active_messages(
            checkpoint(questions.read(batch_id + 1, session_filter))
        )
        turns = checkpoint(
            active_messages.select(
                *answers.keys, "turn", col("content").alias("question")
            )
        )
        existing_answers = turns.withColumnRenamed("question", "answer").limit(0)
        if answers.exists(batch_id):
            stored_answers = answers.read(batch_id, session_filter).filter(
                col("turn").isNotNull()
            )
            existing_answers = checkpoint(
                stored_answers.select(*existing_answers.columns)
            )

        # Messages are append-only, so an unchanged turn number implies an unchanged history.
        history = checkpoint(
            turns.join(existing_answers, [*answers.keys, "turn"], "left")
        )
        tombstones = existing_answers.join(turns, answers.keys, "left_anti").select(
            *answers.keys
        )
        changes = assistant.converse(history).unionByName(
            tombstones, allowMissingColumns=True
        )
        answers.add(changes.withColumn("revision", lit(batch_id)), batch_id)

    user_messages = job.read(MESSAGES).filter(is_user_message())
    job.run(
        user_messages.select("session_id", *SESSION_ORDER, "role", "content"),
        upsert_answers,
    )
    current_answers = checkpoint(answers.read().filter(col("turn").isNotNull()))
    previous_answers = current_answers.select("session_id", col("turn") + 1, "answer")
    previous_answers = previous_answers.toDF("session_id", "turn", "previous_answer")
    return current_answers.join(
        previous_answers, ["session_id", "turn"], "left"
    ).select(
        *("message_id", "session_id", "turn", "sql_text", "outcome"),
        *("preview_rows", "value", "answer", "previous_answer"),
    )
