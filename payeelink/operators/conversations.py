"""Transform chat logs into sessions, exchanges, histories and tool calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from payeelink.cluster import checkpoint_with_metrics, task_count_for_rows
from payeelink.functions.sql_text import (
    is_fully_qualified,
    extract_table_names,
    strip_fences,
)
from payeelink.operators.lookup import Lookup
from payeelink.operators.ordered import OrderedGroups, running_count

SESSION_ORDER = ("sent_at", "message_id")

# User commands that end a session, the assistant's two tools, and the placeholder shown when a
# run ends without any text.
STOP_WORDS = ("exit", "quit")
SEARCH_TOOL, SQL_TOOL = "schema_search", "run_sql"
WAITING_TEXT = "I've formulated the query, but I'm waiting for the data. Let me try executing it..."

_TURNS_PER_PAGE = 64


def is_user_message() -> Column:
    """Return whether a message was sent by the user."""
    return col("role") == "user"


def is_stop_message() -> Column:
    """Return whether a message ends its session. Never null."""
    return coalesce(is_user_message() & lower("content").isin(*STOP_WORDS), lit(False))


def count_tool_calls(tool_name: str) -> Column:
    """Count a message's calls to the given tool. Never null."""
    calls = F.filter("tool_calls", lambda call: call["name"] == tool_name)
    return coalesce(array_size(calls), lit(0))


def extract_questions(messages: DataFrame) -> DataFrame:
    """Return ``message_id`` and ``question`` for each non-null, non-stop user message."""
    questions = messages.filter(
        is_user_message() & col("content").isNotNull() & ~is_stop_message()
    )
    return questions.select("message_id", col("content").alias("question")).distinct()


def get_active_messages(messages: DataFrame) -> DataFrame:
    """Return messages before each session's first stop message, with ``position`` and ``turn``.

    Each user message starts a new turn. Messages before the first user message have turn 0.
    """
    sessions = OrderedGroups.of(messages, ["session_id"], SESSION_ORDER)
    numbered = sessions.with_running(
        sessions.distinct(messages),
        stops=running_count(is_stop_message()),
        position=running_count(),
        turn=running_count(is_user_message()),
    )
    active = numbered.filter(col("stops") == 0).drop("stops")
    return active.withColumns(
        {name: col(name).cast("int") for name in ("position", "turn")}
    )


def build_exchanges(active_messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per turn with the user's message, the displayed answer and ``extra_aggs``.

    An empty final message is replaced with ``WAITING_TEXT`` if it comes from the assistant or
    calls a tool. Empty tool output is left unchanged.
    """
    is_empty = coalesce("content", lit("")) == ""
    allows_placeholder = (col("role") == "assistant") | (size("tool_calls") > 0)
    display_text = when(is_empty & allows_placeholder, WAITING_TEXT).otherwise(
        col("content")
    )
    question = struct("message_id", "sent_at", col("content").alias("question"))
    response = struct(
        "position", col("message_id").alias("id"), display_text.alias("text")
    )
    turns = (
        active_messages.filter(col("turn") > 0)
        .groupBy("session_id", "turn")
        .agg(
            F.max(when(is_user_message(), question)).alias("asked"),
            F.max(when(~is_user_message(), response)).alias("said"),
            *extra_aggs,
        )
    )
    answer_cols = col("said.id").alias("answer_message_id"), col("said.text").alias(
        "answer"
    )
    return turns.select("*", "asked.*", *answer_cols).drop("asked", "said")


def build_chat_histories(turns: DataFrame) -> DataFrame:
    """Build each exchange's ``context``: all earlier questions and answers, then its own question.

    Output size is quadratic in session length, so sessions are split into pages of turns. Each
    page builds its rows in its own task, using copies of the preceding pages.
    """

    def build_entry(role: str, text_col: str) -> Column:
        return struct(
            lit(role).alias("role"), coalesce(text_col, lit("")).alias("text")
        )

    entries = array(
        build_entry("user", "question"), build_entry("assistant", "answer")
    ).alias("entries")
    page = floor((col("turn") - 1) / _TURNS_PER_PAGE).alias("page")
    sorted_turns = sort_array(collect_list(struct("turn", "message_id", entries)))
    pages = turns.groupBy("session_id", page).agg(sorted_turns.alias("turns"))
    pages, metrics = checkpoint_with_metrics(pages, copies=F.sum(col("page") + 1))

    long_sessions = pages.filter(col("page") > 0).groupBy("session_id")
    last_pages = Lookup.of(
        long_sessions.agg(F.max("page").alias("last_page")), "session_id"
    )
    target_pages = explode(sequence("page", coalesce("last_page", "page"))).alias(
        "reader"
    )
    replicated_pages = last_pages.attach(pages).select(
        "session_id", target_pages, "turns"
    )
    num_partitions = task_count_for_rows(turns.sparkSession, metrics["copies"] or 0)
    histories = (
        replicated_pages.repartition(num_partitions, "session_id", "reader")
        .groupBy("session_id", "reader")
        .agg(sort_array(collect_list("turns")).alias("pages"))
        .withColumn("history", flatten(flatten("pages")["entries"]))
    )
    page_turns = histories.select(
        "session_id", "history", inline(element_at("pages", -1))
    )
    context = F.slice("history", 1, 2 * col("turn") - 1).alias("context")
    return page_turns.select("message_id", "session_id", "turn", context)


def tool_calls(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per tool call with ``message_id``, ``call_index`` and the call's fields."""
    calls = posexplode("tool_calls").alias("call_index", "call")
    return messages.select("message_id", *extra_cols, calls).select(
        "message_id", *extra_cols, "call_index", "call.*"
    )


def sql_calls(messages: DataFrame) -> DataFrame:
    """Return the runnable ``sql_text`` of each distinct SQL tool call."""
    calls = tool_calls(messages).filter(col("name") == SQL_TOOL)
    sql_text = strip_fences(col("query")).alias("sql_text")
    return calls.select("message_id", "call_index", sql_text).distinct()


def extract_table_references(
    statements: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return ``position``, ``table_ref`` and ``verdict`` for each table named in ``sql_text``."""
    exploded_refs = posexplode(extract_table_names("sql_text")).alias(
        "position", "table_ref"
    )
    references = statements.select("*", exploded_refs).withColumn(
        "position", col("position") + 1
    )
    return validate_table_references(references, descriptions)


def validate_table_references(
    references: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Add a ``verdict`` for each ``table_ref``: not_three_part, described or unknown."""
    table_names = descriptions.select(lower("table_name").alias("table_ref")).distinct()
    described = Lookup.of(
        table_names.withColumn("verdict", lit("described")), "table_ref"
    )
    verdict = when(~is_fully_qualified(col("table_ref")), "not_three_part").otherwise(
        coalesce("verdict", lit("unknown"))
    )
    return described.attach(references).select(
        *references.columns, verdict.alias("verdict")
    )
