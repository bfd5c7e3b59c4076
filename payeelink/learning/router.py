"""Route questions to tables and business rules with a model trained on the chat log.

The log records which table and rule answered each question, so a phrase like 'have left us' can
map to the churn rule even though no description mentions it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    when,
)

from payeelink.cluster import checkpoint, run_in_parallel, spread
from payeelink.columns import EMBEDDING, FEATURES
from payeelink.functions.sql_text import extract_table_names, strip_fences
from payeelink.functions.text import words
from payeelink.learning.meanings import (
    Vectors,
    build_table_profiles,
    match_rule_by_vector,
    match_rule_by_words,
    with_rule_directions,
)
from payeelink.operators.conversations import (
    SQL_TOOL,
    build_exchanges,
    validate_table_references,
)
from payeelink.operators.lookup import Lookup
from payeelink.operators.ordered import top_n_per_group
from payeelink.search.index import explode_hits
from payeelink.search.vectors import VectorIndex
from payeelink.sources.stages import Stages

WORDS_TABLE = "question_router"
MEANINGS_TABLE = "table_meanings"

# Sample weights for a table's name and purpose, relative to one logged question.
_NAME_WEIGHT, _PURPOSE_WEIGHT = 3.0, 1.0

# Sentinel token added to every question so the fallback label always matches.
_ANY_WORD = ""


def answered_questions(messages: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return exchanges that queried a catalog table, each with its last such statement and table."""
    statement = when(col("call.name") == SQL_TOOL, strip_fences(col("call.query")))
    calls = (
        messages.select("*", posexplode_outer("tool_calls").alias("call_index", "call"))
        .withColumn("sql_text", statement)
        .withColumn("table_ref", get(extract_table_names("sql_text"), 0))
    )
    query = struct(
        "position", "call_index", "sql_text", col("table_ref").alias("table_name")
    )
    last_query = F.max(when(col("verdict") == "described", query)).alias("used")
    exchanges = build_exchanges(
        validate_table_references(calls, descriptions), last_query
    )
    answered = exchanges.filter(col("question").isNotNull() & col("used").isNotNull())
    return answered.select(
        "message_id", "sent_at", "question", "used.sql_text", "used.table_name"
    )


@dataclass(frozen=True)
class WordModel:
    """Bag-of-words classifier that maps each ``word`` to weighted ``labels``."""

    weights: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> WordModel:
        """Train on a DataFrame of (text, label, weight) rows.

        A word's weight for a label is the square root of its relative document frequency in that
        label, times its specificity (one minus its normalized entropy across labels). Labels come
        from the catalog, so each word's group is bounded in size.
        """
        grouped = train_df.toDF("text", "label", "weight").groupBy("text", "label")
        train_df = checkpoint(grouped.agg(F.sum("weight").alias("weight")))
        totals = Lookup.of(
            train_df.groupBy("label").agg(F.sum("weight").alias("total")), "label"
        )
        word_counts = (
            train_df.withColumn("word", explode(array_distinct(words("text"))))
            .groupBy("word", "label")
            .agg(F.sum("weight").alias("held"))
        )
        freq = col("held") / col("total")
        word_window = Window.partitionBy("word")
        freq_sum = F.sum(freq).over(word_window)
        entropy = log(freq_sum) - F.sum(freq * log(freq)).over(word_window) / freq_sum
        specificity = 1 - entropy / math.log(totals.size.rows + 2)
        # Integer sums are order-independent, so ties between labels break deterministically.
        weight = F.round(1000 * sqrt(freq) * specificity).cast("bigint").alias("weight")
        weights = totals.attach(word_counts, costly=True).select(
            "word", "label", weight
        )
        labels = collect_list(struct("label", "weight")).alias("labels")
        return cls.of(weights.filter(col("weight") > 0).groupBy("word").agg(labels))

    @classmethod
    def of(cls, weights: DataFrame) -> WordModel:
        """Create a model from a weights table."""
        return cls(Lookup.of(weights, "word"))

    def falling_back_on(self, label: str) -> WordModel:
        """Return a model that falls back to ``label`` for questions with no known words."""
        fallback = struct(
            lit(label).alias("label"), lit(0).cast("bigint").alias("weight")
        )
        one_row = self.weights.frame.sparkSession.range(0, 1, numPartitions=1)
        return self.of(
            self.weights.frame.union(one_row.select(lit(_ANY_WORD), array(fallback)))
        )

    def evidence(self, questions: DataFrame) -> DataFrame:
        """Sum word weights into ``evidence`` per distinct ``question`` and matching ``label``."""
        word = explode(array_union(words("question"), lit([_ANY_WORD]))).alias("word")
        tokens = spread(questions, "question").select("question", word)
        label_weights = self.weights.attach(tokens, "inner").select(
            "question", inline("labels")
        )
        return label_weights.groupBy("question", "label").agg(
            F.sum("weight").alias("evidence")
        )

    def best(self, questions: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` labels by evidence per distinct question, with their ``rank``."""
        order = [desc("evidence"), "label"]
        return top_n_per_group(self.evidence(questions), ["question"], order, k)


def fit_table_classifier(answered: DataFrame, descriptions: DataFrame) -> WordModel:
    """Fit a model that predicts lowercase table names. Descriptions cover unqueried tables."""
    catalog = descriptions.distinct()
    table = lower("table_name")
    return WordModel.fit(
        answered.select("question", "table_name", lit(1.0))
        .union(catalog.select("table_name", table, lit(_NAME_WEIGHT)))
        .union(catalog.select("table_purpose", table, lit(_PURPOSE_WEIGHT)))
    )


@dataclass(frozen=True)
class Router:
    """Routes a question to tables by its embedding, or by keywords if it has no embedding."""

    words: WordModel
    meanings: Lookup
    vectors: Vectors | None = None

    @classmethod
    def fit(
        cls, answered: DataFrame, descriptions: DataFrame, embed: Vectors | None = None
    ) -> Router:
        """Train on the table descriptions and any ``answered_questions`` rows."""
        answered = checkpoint(answered)

        def build_profile_lookup() -> Lookup:
            tables = build_table_profiles(answered, descriptions)
            if embed:
                tables = with_rule_directions(checkpoint(tables), embed)
            return Lookup.of(tables, "table_name")

        tasks = [
            lambda: fit_table_classifier(answered, descriptions),
            build_profile_lookup,
        ]
        return cls(*run_in_parallel(answered.sparkSession, tasks), embed)

    @classmethod
    def open(cls, store: Stages, embed: Vectors | None = None) -> Router | None:
        """Load the router saved with the store's run stamp, or return None if there is none."""
        tables = store.tables
        if not all(
            tables.is_stamped(name, store.run) for name in (WORDS_TABLE, MEANINGS_TABLE)
        ):
            return None
        profiles = Lookup.of(tables.read(MEANINGS_TABLE), "table_name")
        return cls(WordModel.of(tables.read(WORDS_TABLE)), profiles, embed)

    def saved(self, store: Stages) -> Router:
        """Save the router's tables and return the router."""
        store.store(WORDS_TABLE, self.words.weights.frame)
        store.store(MEANINGS_TABLE, self.meanings.frame)
        return self

    def route(self, df: DataFrame, k: int) -> Lookup:
        """Return ``routes``, best first, for each ``question`` with an embedding or a known word.

        A route holds a table, its business rules and the single matched rule, if any.
        ``table_words`` and ``rule_words`` are the terms associated with that table and rule.
        """
        questions = df.dropna().distinct()
        question = col("question")
        rule = match_rule_by_words(question)
        if self.vectors:
            embedded = checkpoint(
                self.vectors(questions.toDF("text")).toDF("question", "vector")
            )
            by_words = self._by_words(
                questions.join(embedded, "question", "left_anti"), k
            )
            tables = self._by_vector(embedded, k).unionByName(
                by_words, allowMissingColumns=True
            )
            rule = coalesce(rule, match_rule_by_vector(question, col("vector")))
        else:
            tables = self._by_words(questions, k)

        route = struct(
            *("rank", "table_name", "business_rules"),
            *("rule.label", "rule.column_name", "rule.code"),
            *("evidence", "table_words", col("rule.words").alias("rule_words")),
        )
        routes = self.meanings.attach(spread(tables, "question")).withColumn(
            "rule", rule
        )
        sorted_routes = sort_array(collect_list(route)).alias("routes")
        return Lookup.of(routes.groupBy("question").agg(sorted_routes), "question")

    def _by_words(self, questions: DataFrame, k: int) -> DataFrame:
        return self.words.best(questions, k).withColumnRenamed("label", "table_name")

    def _by_vector(self, embedded: DataFrame, k: int) -> DataFrame:
        entries = self.meanings.frame.select(
            "table_name", col(EMBEDDING).alias(FEATURES)
        )
        hits = explode_hits(
            VectorIndex(entries, k).search(embedded, "question", col("vector"))
        )
        evidence = F.round(1000 * col("similarity")).cast("bigint")
        return hits.withColumn("evidence", evidence).drop("similarity")
