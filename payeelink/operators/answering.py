"""Answer routed questions in bulk: generate SQL, execute it, retry, and format the reply."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    min_by,
    nvl2,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField

from payeelink.cluster import checkpoint, spread
from payeelink.functions.questions import (
    build_condition,
    is_negated,
    extract_location,
    parse_query_parts,
    normalize_question,
    concat_parts,
    build_sql_statement,
)
from payeelink.functions.sql_text import (
    ERROR_PREFIX,
    NO_RESULTS,
    TABLE_NOT_FOUND,
    extract_table_names,
    strip_fences,
)
from payeelink.functions.text import WORD_END, WORD_START, normalize_phrase
from payeelink.operators.conversations import build_chat_histories
from payeelink.operators.lookup import Lookup
from payeelink.operators.model_calls import FailureCounter, Hook, call_in_batches
from payeelink.operators.ordered import OrderedGroups, greatest_before
from payeelink.operators.rules import join_on_phrases
from payeelink.operators.statements import TableLoaders, run_statements
from payeelink.operators.templates import PARTS, run_templated

# Takes exchanges with their ``routes`` and the ``error`` from the previous attempt, if any.
# Returns ``message_id`` and ``sql_text``, which is null if no statement can be generated.
# If a writer also returns each statement's ``parts``, similar statements are batched together.
SqlWriter = Callable[[DataFrame], DataFrame]

INSTRUCTIONS = (
    "Write one Spark SQL SELECT that answers the last message. Use only the tables listed, by their"
    " full three-part names, and follow their business rules. Reply with the statement alone."
)

# To replace a route whose table is missing, a fallback needs this fraction of its evidence.
_ROUTE_LIKELIHOOD_RATIO = 0.95


def known_places(locations: DataFrame) -> DataFrame:
    """Return each distinct ``location`` as a ``place``, normalized for matching in questions."""
    raw_names = locations.select("location").distinct()
    return (
        raw_names.select(normalize_phrase("location").alias("place"))
        .distinct()
        .filter("place != ''")
    )


@dataclass(frozen=True)
class TemplateSqlWriter:
    """Generates count, sum and list queries offline, filtered by the routed rule and named place.

    Uses the first route for which the template, place, table and rule together cover every word
    of the question. No SQL is generated if no route qualifies.
    """

    places: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, place_lookup: Lookup) -> TemplateSqlWriter:
        """Resolve the place in each exchange; 'there' refers to the session's most recent place.

        A name missing from ``known_places`` is treated as a place with no matching rows.
        """
        question = normalize_phrase("question")
        extracted = normalize_phrase(extract_location("question"))
        normalized = turns.select(
            "message_id", "session_id", "turn", question, extracted
        )
        normalized = normalized.toDF(
            "message_id", "session_id", "turn", "wording", "stranger"
        )
        longest = F.max(struct(length("place"), "place"))["place"].alias("place")
        matches = (
            join_on_phrases(normalized, "wording", place_lookup)
            .groupBy("message_id")
            .agg(longest)
        )

        name = coalesce("place", "stranger")
        is_known = col("place").isNotNull()
        mention = struct("turn", name.alias("name"), is_known.alias("is_known"))
        with_place = normalized.join(matches, "message_id", "left")
        with_place = with_place.withColumn("place", when(name.isNotNull(), mention))
        sessions = OrderedGroups.of(turns, ["session_id"], ["turn"])
        with_previous = sessions.with_running(
            with_place, earlier=greatest_before(col("place"))
        )
        refers_back = col("wording").rlike(r"(?<!\bare |\bis )\bthere\b")
        place = coalesce("place", when(refers_back, col("earlier")))
        is_unresolved = (refers_back & place.isNull()).alias("is_lost")
        return cls(
            checkpoint(
                with_previous.select("message_id", place.alias("place"), is_unresolved)
            )
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        route, place = col("route"), col("place.name")
        # A place consists of letters, digits and spaces, so it needs no quoting or escaping.
        location_sql = r"trim(regexp_replace(lower(location), r'[^\p{L}\p{Nd}]+', ' '))"
        place_pattern = concat_parts(
            WORD_START, replace(place, lit(" "), lit(r"\W+")), WORD_END
        )
        question = normalize_question("question")
        conditions = (
            build_condition(
                concat_parts("`", route["column_name"], "`"),
                "=",
                route["code"].cast("string"),
            ),
            build_condition(location_sql, "=", concat_parts("'", place, "'")),
        )
        # An unknown place matches no rows, so additional filters cannot change the result.
        widens_scope = is_negated("question") | col("wording").rlike(
            r",|\b(?:and|or|than|outside)\b"
        )
        is_always_empty = coalesce(~col("place.is_known") & ~widens_scope, lit(False))

        def is_covered(remaining: Column) -> Column:
            rule_words = coalesce(route["rule_words"], array())
            route_words = array_union(route["table_words"], rule_words)
            rule_applies = route["label"].isNull() | arrays_overlap(
                remaining, rule_words
            )
            no_extra_words = is_always_empty | (
                size(array_except(remaining, route_words)) == 0
            )
            return (
                ~col("is_lost")
                & arrays_overlap(remaining, route_words)
                & rule_applies
                & no_extra_words
            )

        parts = parse_query_parts(
            col("wording"), route["table_name"], conditions, is_covered
        )
        return (
            spread(requests.join(self.places, "message_id"), "message_id")
            .withColumn(
                "wording",
                coalesce(regexp_replace(question, place_pattern, ""), question),
            )
            .withColumn("route", explode_outer("routes"))
            .select("message_id", "route.rank", parts.alias(PARTS))
            .groupBy("message_id")
            .agg(min_by(PARTS, nvl2(PARTS, "rank", lit(None))).alias(PARTS))
            .withColumn("sql_text", build_sql_statement(col(PARTS)))
        )


@dataclass(frozen=True)
class LlmSqlWriter:
    """Generates SQL with an LLM, called through a hook that receives rows with a ``prompt``.

    The prompt contains the routed tables and their rules, the session history from ``turns``,
    and the error from the previous attempt.
    """

    turns: DataFrame
    model: Hook
    failures: FailureCounter

    def __call__(self, requests: DataFrame) -> DataFrame:
        histories = build_chat_histories(self.turns).select("message_id", "context")
        routes = transform(
            "routes", lambda route: route.dropFields("table_words", "rule_words")
        )
        prompt = concat_ws(
            "\n",
            lit(INSTRUCTIONS),
            concat(lit("TABLES: "), to_json(routes)),
            concat(lit("MESSAGES: "), to_json("context")),
            concat(lit("THE LAST ATTEMPT FAILED: "), "error"),
        )
        prompts = requests.join(histories, "message_id").select(
            "message_id", prompt.alias("prompt")
        )
        reply_field = StructField("reply", StringType())
        responses = call_in_batches(
            prompts, self.model, ["message_id"], reply_field, self.failures.calls
        )
        replies = self.failures.admit(responses, "model")
        return replies.select(
            "message_id", strip_fences(col("reply")).alias("sql_text")
        )


def answer(
    routed: DataFrame, writer: SqlWriter, tables: TableLoaders, max_attempts: int
) -> DataFrame:
    """Answer exchanges with ``routes``, adding the final ``sql_text``, ``outcome`` and ``answer``.

    ``preview_rows`` counts the rows shown, and ``value`` holds the result if it is a single number.
    Only ``tables`` may be read. If a statement references another table, the exchange is retried
    with the error, provided a fallback route remains. Identical statements run once per attempt.
    """
    passthrough_cols = routed.drop("routes").columns
    pending = routed.withColumn("error", lit(None).cast("string"))
    allowed_tables = lit(list(tables)).cast("array<string>")
    unknown_table = get(
        array_except(extract_table_names("sql_text"), allowed_tables), 0
    )
    outcome = when(unknown_table.isNotNull(), "unknown_table").otherwise(col("outcome"))
    table_error = concat(lit(f"[{TABLE_NOT_FOUND}] "), unknown_table)
    status_cols = {
        "outcome": outcome,
        "unknown": unknown_table,
        "error": coalesce("error", table_error),
    }
    fallbacks = _fallback_routes(col("unknown"))
    is_retryable = col("unknown").isNotNull() & get(fallbacks, 0).isNotNull()

    completed_dfs = []
    for attempt in range(1, max_attempts + 1):
        generated = checkpoint(
            pending.join(writer(pending), "message_id").drop("error")
        )
        result_lookup = Lookup.of(
            _execute_generated_sql(generated, tables).withColumns(status_cols),
            "sql_text",
        )
        results = result_lookup.attach(generated.drop(PARTS)).fillna(
            {"outcome": "not_understood"}
        )

        should_retry = is_retryable & lit(attempt < max_attempts)
        completed = results.filter(~should_retry).withColumns(
            {"attempts": lit(attempt), "answer": _reply()}
        )
        result_cols = (
            "attempts",
            "sql_text",
            "outcome",
            *_preview_summary_columns(),
            "answer",
        )
        completed_dfs.append(completed.select(*passthrough_cols, *result_cols))
        pending = results.filter(should_retry).select(
            *passthrough_cols, fallbacks.alias("routes"), "error"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, completed_dfs)


def _execute_generated_sql(generated: DataFrame, tables: TableLoaders) -> DataFrame:
    if PARTS not in generated.columns:
        return run_statements(generated.select("sql_text").dropna().distinct(), tables)
    statements = generated.select("sql_text", PARTS).filter(col("sql_text").isNotNull())
    return run_templated(statements.dropDuplicates(["sql_text"]), tables)


def _fallback_routes(missing_table: Column) -> Column:
    """Return the other ``routes`` about as likely as the missing table's, or all if it had none.

    A less likely table would answer a different question from the one asked.
    """
    failed_route = get(
        F.filter("routes", lambda route: route["table_name"] == missing_table), 0
    )
    min_evidence = _ROUTE_LIKELIHOOD_RATIO * coalesce(failed_route["evidence"], lit(0))
    return F.filter(
        "routes",
        lambda r: (r["table_name"] != missing_table) & (r["evidence"] >= min_evidence),
    )


def _preview_summary_columns() -> tuple[Column, Column]:
    cells = flatten("preview")
    value = when(array_size(cells) == 1, get(cells, 0).try_cast("double"))
    return array_size("preview").alias("preview_rows"), value.alias("value")


def _reply() -> Column:
    lines = concat(array("preview_columns"), "preview")
    table = array_join(
        transform(lines, lambda line: array_join(line, " | ", "NULL")), "\n"
    )
    outcome = col("outcome")
    return (
        when(outcome == "rows", table)
        .when(outcome == "empty", NO_RESULTS)
        .when(
            outcome == "refused", "Only statements that read a described table are run."
        )
        .when(
            outcome == "not_understood",
            "No statement could be written for this message.",
        )
        .otherwise(concat(lit(f"{ERROR_PREFIX} "), "error"))
    )
