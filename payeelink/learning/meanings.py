"""Learn how questions refer to each catalog table and its business rules.

Keywords are learned from the chat log: question terms missing from the SQL are treated as synonyms
for the table or the applied rule. Embeddings need no log: a rule's direction vector is its sentence
embedding minus the mean embedding of the table's rule sentences.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_prepend,
    array_union,
    arrays_overlap,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from payeelink.cluster import checkpoint
from payeelink.columns import EMBEDDING
from payeelink.functions.questions import (
    QUERY_KEYWORDS,
    FILLER_WORDS,
    is_negated,
    singular,
    terms,
)
from payeelink.functions.text import has_phrase, normalize_phrase, words
from payeelink.operators.lookup import Lookup
from payeelink.operators.rules import CONDITION_PATTERN, extract_rule_sentences

# Takes distinct, non-null ``text`` rows, adds ``embedding`` and drops rows without a valid one.
Vectors = Callable[[DataFrame], DataFrame]

# Thresholds for associating a word with a rule or table noun: the minimum fraction of its logged
# questions that contain the word, and the minimum fraction of the word's uses it accounts for.
_COMMON, _SPECIFIC = 0.08, 0.8

# Minimum cosine similarity between a question and a rule's direction vector to count as a match.
_MIN_RULE_SCORE = 0.25

_NO_RULE = ""


def build_table_profiles(answered: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return one row per lowercase ``table_name`` with descriptions, ``table_words`` and ``rules``.

    Each rule has ``words`` and ``cues``, the subset that distinguishes it from the table's other
    rules and from questions with no rule. Each cue records whether it is used in negated questions.
    """
    catalog = checkpoint(
        descriptions.groupBy(lower("table_name").alias("table_name")).agg(
            F.min("business_rules").alias("business_rules"),
            F.min("table_purpose").alias("table_purpose"),
        )
    )
    rules = extract_rule_sentences(catalog).drop("sentence").distinct()
    word_counts = checkpoint(_count_unexplained_words(answered, rules))
    by_table = _with_rule_keywords(rules, word_counts).groupBy("table_name")
    rule = struct("label", "column_name", "code", "words", "cues")
    empty_array = array().cast("array<string>")
    cues = flatten(transform("rules", lambda rule: rule["cues"]["word"]))
    synonyms = array_except(
        coalesce("other_names", empty_array), coalesce(cues, empty_array)
    )
    return (
        catalog.withColumn("noun", _table_noun())
        .join(
            by_table.agg(sort_array(collect_list(rule)).alias("rules")),
            "table_name",
            "left",
        )
        .join(_table_synonyms(word_counts), "noun", "left")
        .withColumn("table_words", array_union(terms("table_name"), synonyms))
        .drop("noun", "other_names")
    )


def match_rule_by_words(question: Column) -> Column:
    """Return the rule whose cue appears in the question, or null unless exactly one matches.

    Evaluated on ``build_table_profiles`` rows. A word is ignored as a cue when it ends a phrase
    that appears in the table's purpose, such as 'days open'.
    """
    tokens = words(question)
    purpose = coalesce(normalize_phrase("table_purpose"), lit(""))

    def to_cue(word: Column, prev: Column) -> Column:
        in_purpose = ~prev.isin("", *FILLER_WORDS) & has_phrase(
            purpose, concat_ws(" ", prev, word)
        )
        return when(~in_purpose, _cue_struct(singular(word), is_negated(question)))

    question_cues = array_compact(zip_with(tokens, array_prepend(tokens, ""), to_cue))
    matches = F.filter(
        "rules", lambda rule: arrays_overlap(rule["cues"], question_cues)
    )
    return get(flatten(F.filter(array(matches), lambda rules: size(rules) == 1)), 0)


def with_rule_directions(tables: DataFrame, embed: Vectors) -> DataFrame:
    """Add each description's ``embedding`` and a ``directions`` map keyed by rule label."""
    table_texts = tables.withColumn(
        "text", concat_ws(" ", "table_purpose", "business_rules")
    )
    sentences = extract_rule_sentences(tables).withColumnRenamed("sentence", "text")
    embeddings = checkpoint(
        embed(table_texts.select("text").union(sentences.select("text")).distinct())
    )

    value = col("value")
    table_window = Window.partitionBy("table_name", "dimension")
    ordered_values = sort_array(collect_list(struct("dimension", "value")))["value"]
    directions = (
        sentences.join(embeddings, "text")
        .select(
            "table_name", "label", posexplode(EMBEDDING).alias("dimension", "value")
        )
        .withColumn("value", value - avg(value).over(table_window))
        .groupBy("label", "dimension")
        .agg(avg(value).alias("value"))
        .groupBy("label")
        .agg(ordered_values.alias("direction"))
    )
    by_label = map_from_entries(collect_set(struct("label", "direction"))).alias(
        "directions"
    )
    by_table = sentences.join(directions, "label").groupBy("table_name").agg(by_label)
    return (
        table_texts.join(embeddings, "text", "left")
        .drop("text")
        .join(by_table, "table_name", "left")
    )


def match_rule_by_vector(question: Column, vector: Column) -> Column:
    """Return the rule with the highest cosine similarity, or null if it is below the threshold.

    Evaluated on ``with_rule_directions`` rows. Embeddings miss negation and phrases like 'days
    open', so negated questions and those with a rule label term are left to ``match_rule_by_words``.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def score_rule(rule: Column) -> Column:
        direction = try_element_at("directions", rule["label"])
        norm_product = sqrt(dot(direction, direction) * dot(vector, vector))
        cosine = try_divide(dot(direction, vector), norm_product)
        return struct(cosine.alias("cosine"), rule.alias("rule"))

    def is_match(best: Column) -> Column:
        mentions_label = arrays_overlap(terms(best["rule"]["label"]), terms(question))
        return (
            (best["cosine"] >= _MIN_RULE_SCORE)
            & ~is_negated(question)
            & ~mentions_label
        )

    return get(F.filter(array(array_max(transform("rules", score_rule))), is_match), 0)[
        "rule"
    ]


def _table_noun() -> Column:
    return substring_index("table_name", ".", -1)


def _cue_struct(word: Column, negated: Column) -> Column:
    return struct(word.alias("word"), negated.alias("negated"))


def _count_unexplained_words(answered: DataFrame, rules: DataFrame) -> DataFrame:
    """Count words absent from the SQL by ``label`` and ``noun``; a null word counts all questions."""
    labels = rules.groupBy("table_name", "column_name", "code").agg(
        F.min("label").alias("label")
    )
    predicates = arrays_zip(
        regexp_extract_all("sql_text", lit(CONDITION_PATTERN), 1).alias("column_name"),
        regexp_extract_all("sql_text", lit(CONDITION_PATTERN), 2)
        .cast("array<int>")
        .alias("code"),
    )
    exchange_keys = ["question", "sql_text", "table_name"]
    conditions = (
        answered.groupBy(*exchange_keys).count().select("*", inline_outer(predicates))
    )
    sql_terms = array_union(terms("sql_text"), lit(QUERY_KEYWORDS))
    unmatched_terms = array_append(
        array_except(terms("question"), sql_terms), lit(None)
    )
    return (
        Lookup.of(labels, "table_name", "column_name", "code")
        .attach(conditions, costly=True)
        .groupBy(*exchange_keys, "count")
        .agg(coalesce(F.min("label"), lit(_NO_RULE)).alias("label"))
        .withColumns({"noun": _table_noun(), "negated": is_negated("question")})
        .withColumn("names_table", arrays_overlap(terms("noun"), terms("question")))
        .withColumn("word", explode(unmatched_terms))
        .groupBy("word", "label", "noun", "negated", "names_table")
        .agg(F.sum("count").alias("uses"))
    )


def _typical_words(
    word_counts: DataFrame, key: str, condition: Column, among: list[str]
) -> DataFrame:
    """Return words that are frequent within a ``key`` group and mostly satisfy ``condition``.

    Key values come from the catalog, so each word's window partition is bounded in size.
    """
    count, word = col("uses"), col("word")
    totals = (
        word_counts.filter(word.isNull()).groupBy(key).agg(F.sum(count).alias("total"))
    )
    negated = F.sum(count * col("negated").cast("int"))
    matched = F.sum(when(condition, count)).over(Window.partitionBy("word", *among))
    return (
        word_counts.filter(word.isNotNull())
        .withColumn(
            "specific",
            matched >= _SPECIFIC * F.sum(count).over(Window.partitionBy("word")),
        )
        .filter("specific")
        .groupBy("word", key)
        .agg(F.sum(count).alias("uses"), negated.alias("negated"))
        .join(totals, key)
        .filter((count >= _COMMON * col("total")) & (count >= least(lit(2), "total")))
    )


def _with_rule_keywords(rules: DataFrame, word_counts: DataFrame) -> DataFrame:
    keywords = _typical_words(word_counts, "label", col("label") != _NO_RULE, among=[])
    freq = col("uses") / col("total")
    table_window = Window.partitionBy("table_name", "word")
    cue = _cue_struct(col("word"), 2 * col("negated") > col("uses"))
    label_word = singular(lower("label"))
    label_cue = _cue_struct(label_word, lit(False))
    return (
        rules.join(keywords, "label", "left")
        .withColumn(
            "cue", when(freq >= _SPECIFIC * F.sum(freq).over(table_window), cue)
        )
        .groupBy(*rules.columns)
        .agg(
            array_union(array(label_word), collect_list("word")).alias("words"),
            array_union(array(label_cue), collect_list("cue")).alias("cues"),
        )
    )


def _table_synonyms(word_counts: DataFrame) -> DataFrame:
    """Return the synonyms that questions use for each table noun."""
    synonyms = _typical_words(word_counts, "noun", ~col("names_table"), among=["noun"])
    return synonyms.groupBy("noun").agg(collect_list("word").alias("other_names"))
