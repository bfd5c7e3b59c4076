"""Text normalization helpers shared by name, question and SQL statement processing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    upper,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Use explicit word boundaries because the behavior of \b depends on the Java version.
WORD_START = r"(?<![\p{L}\p{Nd}_])"
WORD_END = r"(?![\p{L}\p{Nd}_])"


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Uppercase, keep only A-Z, digits, underscores and ASCII whitespace, then trim spaces."""
    return trim(regexp_replace(upper(text), r"[^\w\s]", ""))


def normalized_words(text: Column | str) -> Column:
    """Return the distinct words of the normalized text."""
    return array_distinct(regexp_extract_all(normalize(text), lit(r"\S+"), 0))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def normalize_phrase(text: Column | str) -> Column:
    """Join the text's tokens with single spaces, normalizing case and punctuation."""
    return array_join(words(text), " ")


def pad_with_spaces(text: Column | str) -> Column:
    """Pad the text with one space on each side."""
    return concat(lit(" "), text, lit(" "))


def has_phrase(text: Column | str, phrase: Column | str) -> Column:
    """Check whether ``text`` contains ``phrase`` as consecutive space-delimited words."""
    return contains(pad_with_spaces(text), pad_with_spaces(phrase))
