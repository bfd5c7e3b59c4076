"""Parse business rules from free-text catalog descriptions and compute counts based on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from payeelink.cluster import checkpoint
from payeelink.columns import ROW_COUNT
from payeelink.functions.text import has_phrase, normalize_phrase, strip_white_space
from payeelink.functions.values import total
from payeelink.operators.lookup import Lookup

_LABEL_PATTERN = r"(?<!\w)([A-Z]{3,})(?!\w)"
CONDITION_PATTERN = r"(?<!\w)(\w+) *= *(-?[0-9]{1,9})(?!\w)"

_CODE_KEY_COLUMNS = ["table_name", "column_name", "code"]


def business_rules(descriptions: DataFrame) -> DataFrame:
    """Parse each table's distinct rules into ``label``, ``column_name`` and ``code``.

    For example, 'Rows with stage_id=2 are OVERDUE.' yields OVERDUE, stage_id and 2.
    """
    return extract_rule_sentences(descriptions).drop("sentence").distinct()


def extract_rule_sentences(descriptions: DataFrame) -> DataFrame:
    """Return each ``sentence`` that defines a rule, with its table name and the parsed rule."""
    sentences = descriptions.select(
        "table_name", explode(split("business_rules", r"\.")).alias("sentence")
    )
    rules = sentences.select(
        "table_name",
        regexp_extract("sentence", _LABEL_PATTERN, 1).alias("label"),
        regexp_extract("sentence", CONDITION_PATTERN, 1).alias("column_name"),
        regexp_extract("sentence", CONDITION_PATTERN, 2).try_cast("int").alias("code"),
        strip_white_space("sentence").alias("sentence"),
    )
    return rules.filter((col("label") != "") & col("code").isNotNull())


def get_column_rules(descriptions: DataFrame, table: str, column: str) -> Column:
    """Return a column's rules as a literal array of ``label`` and ``code`` structs.

    The rules come from a single description, so they are small enough to collect.
    """
    rules = business_rules(descriptions.filter(col("table_name") == table))
    column_rules = (
        rules.filter(col("column_name") == column).select("label", "code").collect()
    )
    pairs = (struct(lit(label), lit(code)) for label, code in sorted(column_rules))
    return array(*pairs).cast("array<struct<label:string,code:int>>")


def count_by_rule(
    members: DataFrame, rules: Column, code_col: str, group_col: str
) -> DataFrame:
    """Count matching ``members`` per rule and group, including zeros. Expects distinct members."""
    by_code = members.groupBy(group_col, code_col).count().select("*", inline(rules))
    match_count = total(when(col(code_col) == col("code"), col("count")))
    return by_code.groupBy("label", "code", group_col).agg(match_count.alias("members"))


def count_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per ``table_name``, ``column_name`` and ``code``, including nulls."""
    combinations = df.groupBy("table_name", *columns).count()
    codes = combinations.unpivot(
        ["table_name", "count"], list(columns), "column_name", "code"
    )
    return codes.groupBy(*_CODE_KEY_COLUMNS).agg(F.sum("count").alias(ROW_COUNT))


def audit_codes(counts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return ``labels``, row count and ``verdict`` for each code found in the data or in a rule.

    The verdict is 'no_table' if the table has no rows, 'undescribed' if it has no description,
    'unexplained' for a code without a rule, 'unused' for one without rows, and otherwise 'ok'.
    """
    counts = checkpoint(counts)
    labels = array_join(sort_array(collect_list("label")), ",").alias("labels")
    rules = business_rules(descriptions).groupBy(*_CODE_KEY_COLUMNS).agg(labels)
    codes = counts.filter(col("code").isNotNull()).join(
        rules, _CODE_KEY_COLUMNS, "full"
    )
    for flag_col, tables in (("has_rows", counts), ("is_described", descriptions)):
        flagged = tables.select("table_name", lit(True).alias(flag_col)).distinct()
        codes = Lookup.of(flagged, "table_name").attach(codes, costly=True)
    verdict = (
        when(col("has_rows").isNull(), "no_table")
        .when(col("is_described").isNull(), "undescribed")
        .when(col("labels").isNull(), "unexplained")
        .when(col(ROW_COUNT).isNull(), "unused")
        .otherwise("ok")
    )
    audited = codes.select(
        *_CODE_KEY_COLUMNS, "labels", ROW_COUNT, verdict.alias("verdict")
    )
    return audited.fillna({"labels": "", ROW_COUNT: 0})


def join_on_phrases(texts: DataFrame, column: str, phrase_lookup: Lookup) -> DataFrame:
    """Join each row to every lookup phrase that occurs in its normalized text ``column``.

    Each text is split into word n-grams of the same lengths as the lookup phrases, and these are
    used as join keys. Cost therefore scales with the texts rather than with texts times phrases.
    """
    (key,) = phrase_lookup.keys
    lengths = phrase_lookup.frame.select(size(split(key, " "))).distinct().collect()
    tokens = col("_words")

    def build_ngrams(length: int) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - length + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(tokens, start, length), " ")
        )

    ngrams = concat(array(lit("")), *(build_ngrams(length) for (length,) in lengths))
    exploded = texts.withColumn("_words", split(column, " ")).select(
        *texts.columns, explode(array_distinct(ngrams)).alias(key)
    )
    return phrase_lookup.attach(exploded, "inner")


def answer_counts(
    questions: DataFrame, subject: str, members: DataFrame, rules: Column, code_col: str
) -> DataFrame:
    """Answer questions containing 'how many', the subject, a rule label and a member location.

    Returns the ``members`` count for each question and each rule and ``place`` it mentions.
    """
    locations = members.select(
        normalize_phrase("location").alias("place"), code_col
    ).filter(col("place") != "")
    by_place = count_by_rule(locations, rules, code_col, "place").groupBy("place")
    counts = by_place.agg(
        collect_list(struct("label", "code", "members")).alias("figures")
    )

    normalized = questions.select(
        "message_id", normalize_phrase("question").alias("wording")
    )
    count_questions = normalized.filter(
        has_phrase("wording", lit("how many")) & has_phrase("wording", lit(subject))
    )
    return (
        join_on_phrases(count_questions, "wording", Lookup.of(counts, "place"))
        .select("message_id", "wording", "place", inline("figures"))
        .filter(has_phrase("wording", lower("label")))
        .select("message_id", "label", "code", "place", "members")
    )
