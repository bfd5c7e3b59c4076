"""Rule-based text-to-SQL for simple questions that do not need an LLM.

A statement is generated only if it covers every meaningful term in the question. Dropping a
condition that cannot be parsed would silently produce a plausible but incorrect result.
"""

import calendar
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    ifnull,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from payeelink.functions.text import words

# Column name synonyms. Other phrases map to column names by replacing spaces with underscores.
COLUMN_WORDS = {
    "spend": "total_spend",
    "status": "status_code",
    "login": "last_login_date",
    "owner": "owner_id",
}

# Stop words that do not affect the meaning of a question.
FILLER_WORDS = (
    "a all an and are as do does for from has have in is me of on our please thanks that the there "
    "us we what which who with"
).split()

# Keywords that indicate the query type rather than a row filter.
QUERY_KEYWORDS = (
    "above add average below break by count each highest how latest list many number per show total"
).split()

_NEGATION_PATTERN = r"(?i)\b(?:no|not|non|never|neither|without|except)\b|n['’]t\b"
_NUMBER_WORDS = "one two three four five six seven eight nine ten".split()
_COMPARISONS = {"above": ">", "below": "<"}

_COLUMN_NAME_PATTERN = r"([a-z]+(?: [a-z]+)?)"
_COLUMN_END_LOOKAHEAD = r"(?= of | in | by |\W*$)"
_COUNT_PATTERN = r"\b(?:how many|number of|break down)\b|^count\b"
_SUM_PATTERN = rf"\b(?:total|add up the|show(?=.* by )) {_COLUMN_NAME_PATTERN}{_COLUMN_END_LOOKAHEAD}"
_AVG_PATTERNS = (
    rf"\baverage {_COLUMN_NAME_PATTERN}{_COLUMN_END_LOOKAHEAD}",
    r"\b([a-z]+) on average\b",
)
_GROUP_BY_PATTERN = r"\b(?:by|per|each) ([a-z]+)"
_ORDER_BY_PATTERN = r"\b(?:highest|latest) ([a-z]+)"
_ROW_LIMIT_PATTERN = rf"\b(?:the|top) ({'|'.join(_NUMBER_WORDS)})\b"
_LIST_PATTERN = r"\b(?:list|show)\b"
_COMPARISON_TEMPLATE = rf"\bwith (?:an? )?{_COLUMN_NAME_PATTERN} %s (-?\d+(?:,\d\d\d)*(?:\.\d+)?)(?![\w%%])"
_MONTH_OR_DAY_PATTERN = "|".join([*calendar.month_name[1:], *calendar.day_name])
_LOCATION_PATTERN = rf"\b[Ii]n (?!(?:{_MONTH_OR_DAY_PATTERN})\b)(\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)*)\b"


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. Return null if any column is null."""
    return concat(*map(lit, parts))


def normalize_question(question: Column | str) -> Column:
    """Lowercase a question and normalize its whitespace and phrasing for ``parse_query_parts``."""
    normalized = trim(regexp_replace(lower(question), r"\s+", " "))
    return regexp_replace(normalized, r"\bcounts? as\b", "are")


def singular(word: Column) -> Column:
    """Strip a trailing 's' so that singular and plural forms compare equal."""
    return regexp_replace(word, r"(?<=..)s$", "")


def terms(text: Column | str) -> Column:
    """Tokenize text, remove stop words and return the distinct terms in ``singular`` form."""
    return array_distinct(
        transform(array_except(words(text), lit(FILLER_WORDS)), singular)
    )


def is_negated(question: Column | str) -> Column:
    """Return whether a question contains a negation."""
    return regexp_like(question, lit(_NEGATION_PATTERN))


def extract_location(question: Column | str) -> Column:
    """Extract the capitalized name after 'in', excluding month and day names; null if absent."""
    return _extract_first_match(question, _LOCATION_PATTERN)


def build_condition(expr: Column | str, operator: str, literal: Column) -> Column:
    """Build a struct comparing a SQL expression to a SQL literal. It is ignored if either is null."""
    fields = (
        lit(expr).alias("subject"),
        lit(operator).alias("sign"),
        literal.alias("literal"),
    )
    return struct(*fields)


def build_sql_statement(parts: Column) -> Column:
    """Render the output of ``parse_query_parts`` as SQL. Return null for null input."""

    def concat_or_empty(*fragments: Column | str) -> Column:
        return ifnull(concat_parts(*fragments), lit(""))

    def render_condition(condition: Column) -> Column:
        return concat_parts(
            condition["subject"], " ", condition["sign"], " ", condition["literal"]
        )

    where = nullif(
        array_join(transform(parts["conditions"], render_condition), " AND "), lit("")
    )
    return concat_parts(
        *(
            "SELECT ",
            concat_or_empty(parts["group"], ", "),
            ifnull(parts["figure"], lit("*")),
        ),
        *(
            " FROM (SELECT DISTINCT * FROM ",
            parts["table"],
            concat_or_empty(" WHERE ", where),
            ")",
        ),
        when(parts["group"].isNotNull(), " GROUP BY 1 ORDER BY 2 DESC, 1")
        .when(parts["figure"].isNotNull(), "")
        .when(
            parts["ranked"].isNotNull(),
            concat_parts(" ORDER BY ", parts["ranked"], " DESC, 1"),
        )
        .otherwise(" ORDER BY ALL"),
        concat_or_empty(" LIMIT ", parts["top"].cast("string")),
    )


def parse_query_parts(
    question: Column,
    table: Column,
    conditions: Sequence[Column],
    are_terms_covered: Callable[[Column], Column],
) -> Column:
    """Parse a question into a count, sum, average, ranking or list query over distinct rows.

    Return a struct with ``table`` and ``conditions`` and, where applicable, an aggregate
    (``figure``) and grouping column (``group``), or a sort column (``ranked``) and row limit
    (``top``). The given ``conditions`` are combined with parsed comparisons such as 'with net
    amount above 50'. Return null for other question types, or if the ``terms`` left unparsed do
    not satisfy ``are_terms_covered``.
    """
    comparison_patterns = {
        _COMPARISON_TEMPLATE % word: op for word, op in _COMPARISONS.items()
    }
    comparisons = (
        build_condition(
            _extract_column_name(question, pattern), op, _number(question, pattern)
        )
        for pattern, op in comparison_patterns.items()
    )
    valid_conditions = F.filter(
        array(*conditions, *comparisons),
        lambda condition: condition["subject"].isNotNull()
        & condition["literal"].isNotNull(),
    )

    aggregates = {
        _COUNT_PATTERN: when(question.rlike(_COUNT_PATTERN), "COUNT(*) n"),
        **{
            pattern: concat_parts(
                "ROUND(AVG(", _extract_column_name(question, pattern), "), 2) average"
            )
            for pattern in _AVG_PATTERNS
        },
        _SUM_PATTERN: concat_parts(
            "ROUND(SUM(", _extract_column_name(question, _SUM_PATTERN), "), 2) total"
        ),
    }
    group_column = _extract_column_name(question, _GROUP_BY_PATTERN)
    row_limit = array_position(
        lit(_NUMBER_WORDS), _extract_first_match(question, _ROW_LIMIT_PATTERN)
    )
    sort_column = _extract_column_name(question, _ORDER_BY_PATTERN)

    def build_candidate(*patterns: str, **values: Column) -> Column:
        unparsed = reduce(
            _remove_first_match, [*patterns, *comparison_patterns], question
        ).alias("rest")
        fields = "figure", "group", "ranked", "top", "listed"
        return struct(*(lit(values.get(name)).alias(name) for name in fields), unparsed)

    candidates = array(
        *(
            build_candidate(pattern, _GROUP_BY_PATTERN, figure=agg, group=group_column)
            for pattern, agg in aggregates.items()
        ),
        build_candidate(
            _ORDER_BY_PATTERN,
            _ROW_LIMIT_PATTERN,
            _LIST_PATTERN,
            ranked=sort_column,
            top=row_limit,
        ),
        build_candidate(_LIST_PATTERN, listed=when(question.rlike(_LIST_PATTERN), "*")),
    )

    def is_complete(candidate: Column) -> Column:
        target_expr = coalesce(
            candidate["figure"], candidate["ranked"], candidate["listed"]
        )
        return target_expr.isNotNull() & are_terms_covered(terms(candidate["rest"]))

    def to_query_parts(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("figure", "group", "ranked", "top")
        )
        return struct(
            table.alias("table"), valid_conditions.alias("conditions"), *fields
        )

    return when(
        table.isNotNull(),
        get(transform(F.filter(candidates, is_complete), to_query_parts), 0),
    )


def _extract_first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def _number(question: Column, pattern: str) -> Column:
    return translate(_extract_first_match(question, pattern, 2), ",", "")


def _remove_first_match(text: Column, pattern: str) -> Column:
    """Remove only the first match. Later matches are not parsed, so they must stay in the text."""
    return regexp_replace(text, f"^(.*?)(?:{pattern})", "$1 ")


def _extract_column_name(question: Column, pattern: str) -> Column:
    """Map the phrase captured by the pattern to a quoted column name; null if there is no match."""
    phrase = _extract_first_match(question, pattern)
    synonyms = map_from_arrays(lit([*COLUMN_WORDS]), lit([*COLUMN_WORDS.values()]))
    name = coalesce(try_element_at(synonyms, phrase), translate(phrase, " ", "_"))
    return concat_parts("`", name, "`")
