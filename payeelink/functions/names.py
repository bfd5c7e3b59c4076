"""Expressions for cleaning raw company names and validating legal entity names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_like,
    regexp_replace,
    trim,
    try_divide,
    upper,
    when,
)

from payeelink.config import Cleaning, Config
from payeelink.functions.text import WORD_END, WORD_START, normalize, strip_white_space


def denoise(name: Column | str, cleaning: Cleaning) -> Column:
    """Remove one leading code and all noise words from a name, and convert it to title case.

    Spaces and punctuation around removed words are preserved because logged replies are keyed by
    this exact text: '#B7 Velmo, Inc.' becomes 'Velmo, .'.
    """
    text = regexp_replace(upper(name), cleaning.code_pattern, "")
    if cleaning.noise_words:
        text = regexp_replace(text, _whole_words_pattern(cleaning.noise_words), "")
    return initcap(trim(text))


def _whole_words_pattern(words: Sequence[str]) -> str:
    """Build a whole-word regex. A first-character lookahead cheaply rejects most positions."""
    longest_first = sorted((word.upper() for word in words), key=len, reverse=True)
    initials = re.escape("".join(sorted({word[0] for word in longest_first})))
    alternation = "|".join(map(re.escape, longest_first))
    return f"(?=[{initials}]){WORD_START}(?:{alternation}){WORD_END}"


def keyword(name_clean: Column | str) -> Column:
    """Extract a cleaned name's text up to the first whitespace, which is usually the brand."""
    return regexp_extract(name_clean, r"^\S*", 0)


def normalized_key(name: Column | str) -> Column:
    """Return the normalized name, or null if it is empty."""
    return nullif(normalize(name), lit(""))


def cleaned_key(name: Column | str, cleaning: Cleaning) -> Column:
    """Return the cleaned name, or null if it is shorter than the minimum length."""
    cleaned = denoise(name, cleaning)
    return when(F.length(cleaned) >= cleaning.min_name_length, cleaned)


def digit_share(name: Column | str) -> Column:
    """Return the fraction of characters that are ASCII digits, or null for an empty name."""
    return try_divide(regexp_count(name, lit("[0-9]")), F.length(name))


def name_validation_status(name: Column | str, config: Config) -> Column:
    """Classify a candidate name as 'valid', 'blank', 'too_short' or 'mostly_digits'."""
    length = coalesce(F.length(name), lit(0))
    return (
        when(length == 0, "blank")
        .when(length < config.cleaning.min_name_length, "too_short")
        .when(digit_share(name) >= config.scoring.max_digit_share, "mostly_digits")
        .otherwise("valid")
    )


def candidate_name(legal_name: Column | str, config: Config) -> Column:
    """Return the trimmed legal name, or null if it is not a valid candidate."""
    name = strip_white_space(legal_name)
    return when(name_validation_status(name, config) == "valid", name)


def looks_numeric(name: Column | str) -> Column:
    """Return whether a name consists only of digits, dots and hyphens. Never returns null."""
    return coalesce(regexp_like(name, lit(r"\A[0-9.-]+\z")), lit(False))
