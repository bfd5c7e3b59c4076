"""Jobs that process the assistant's chat log: sessions, answers and generated SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit, when

from payeelink.functions.sql_text import FENCES, TABLE_NOT_FOUND
from payeelink.operators.conversations import (
    SEARCH_TOOL,
    SESSION_ORDER,
    SQL_TOOL,
    count_tool_calls,
    build_exchanges,
    build_chat_histories,
    get_active_messages,
    sql_calls,
    extract_table_references,
)
from payeelink.operators.statements import TableLoaders, run_statements
from payeelink.plans.catalog import DESCRIPTIONS, MESSAGES
from payeelink.sources.catalog import CUSTOMER_METRICS
from payeelink.sources.inputs import Inputs
from payeelink.sources.tables import open_output

__all__ = [
    "truncate_sessions",
    "final_answers",
    "conversation_context",
    "strip_sql_fences",
    "check_sql_table_names",
    "audit_assistant_rules",
    "replay_logged_sql",
]

_MESSAGE_COLUMNS = ("session_id", *SESSION_ORDER, "role", "content")


def load_active_messages(inputs: Inputs) -> DataFrame:
    """Load the messages before each session's exit command, with their positions and tool calls."""
    return get_active_messages(
        inputs.table(MESSAGES).select(*_MESSAGE_COLUMNS, "tool_calls")
    )


def get_customer_table_loaders(inputs: Inputs) -> TableLoaders:
    """Return the customer table's loader, keyed by the three-part name used in SQL statements."""
    return {CUSTOMER_METRICS.full_name: partial(inputs.table, CUSTOMER_METRICS.name)}


def truncate_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return each session's numbered messages before the user typed exit or quit."""
    active_df = get_active_messages(
        Inputs(spark, data).table(MESSAGES).select(*_MESSAGE_COLUMNS)
    )
    return active_df.select("message_id", "session_id", "position", "role", "content")


def final_answers(spark: SparkSession, data: str) -> DataFrame:
    """Pair each user message with the last message of its turn, which was shown as the answer."""
    turns_df = build_exchanges(load_active_messages(Inputs(spark, data)))
    return turns_df.select(
        "message_id", "session_id", "question", "answer_message_id", "answer"
    )


def conversation_context(spark: SparkSession, data: str) -> DataFrame:
    """Return the full chat history passed to the model with each user message."""
    return build_chat_histories(
        build_exchanges(load_active_messages(Inputs(spark, data)))
    )


def strip_sql_fences(spark: SparkSession, data: str) -> DataFrame:
    """Extract executable SQL from each SQL tool call, stripping Markdown code fences."""
    return sql_calls(Inputs(spark, data).table(MESSAGES))


def check_sql_table_names(spark: SparkSession, data: str) -> DataFrame:
    """Check whether each table reference in logged SQL is a described table's three-part name."""
    inputs = Inputs(spark, data)
    statements_df = sql_calls(inputs.table(MESSAGES))
    return extract_table_references(statements_df, inputs.table(DESCRIPTIONS)).drop(
        "sql_text"
    )


def audit_assistant_rules(spark: SparkSession, data: str) -> DataFrame:
    """Check whether the assistant followed its rules in each exchange.

    The assistant must not guess table names, must search again after a table-not-found error, and
    must execute SQL rather than only display it.
    """
    inputs = Inputs(spark, data)
    table_refs_df = extract_table_references(
        sql_calls(inputs.table(MESSAGES)), inputs.table(DESCRIPTIONS)
    )
    flagged_messages_df = (
        table_refs_df.filter(col("verdict") != "described")
        .select("message_id")
        .distinct()
    )

    is_table_not_found = (col("role") == "tool") & col("content").contains(
        TABLE_NOT_FOUND
    )
    last_error_pos = F.max(when(is_table_not_found, col("position")))
    last_search_pos = F.max(
        when(count_tool_calls(SEARCH_TOOL) > 0, col("position")).otherwise(0)
    )
    audit_exprs = {
        "sql_calls": F.sum(count_tool_calls(SQL_TOOL)),
        "guessed_table": count("guesses") > 0,
        "not_found_errors": count_if(is_table_not_found),
        "skipped_search": coalesce(last_error_pos >= last_search_pos, lit(False)),
    }
    turns_df = build_exchanges(
        load_active_messages(inputs).join(
            flagged_messages_df.withColumn("guesses", lit(True)), "message_id", "left"
        ),
        *(expr.alias(name) for name, expr in audit_exprs.items()),
    )
    shows_sql = coalesce(col("answer").contains(FENCES[0]), lit(False))
    is_code_only = (col("sql_calls") == 0) & shows_sql
    return turns_df.select(
        "message_id", "session_id", *audit_exprs, is_code_only.alias("showed_code_only")
    )


def replay_logged_sql(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Replay each distinct logged SELECT against the customer table and record its outcome.

    Previews and error messages are written to the ``statement_previews`` table.
    """
    inputs = Inputs(spark, data)
    sql_calls_df = sql_calls(inputs.table(MESSAGES)).filter(col("sql_text").isNotNull())
    statements_df = sql_calls_df.groupBy("sql_text").agg(count("*").alias("calls"))
    results_df = run_statements(statements_df, get_customer_table_loaders(inputs))
    saved_df = open_output(spark, output).write("statement_previews", results_df)
    preview_row_count = array_size("preview").alias("preview_rows")
    return saved_df.select("sql_text", "calls", "outcome", preview_row_count)
