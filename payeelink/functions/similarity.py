"""Trigram similarity, vector validation and conversion to the 0-100 score used by thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    flatten,
    floor,
    greatest,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
)

from payeelink.functions.text import normalize, pad_with_spaces

# Epsilon that makes exact ties round up without affecting other values. It is well above
# floating-point error and well below the gap between a tie and any other ratio of set sizes.
_TIE_MARGIN = 1e-9


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigram hashes of the normalized, space-padded text.

    The hashes are collision-free for all trigrams that can occur in normalized text. Null input
    returns an empty array.
    """

    def hash_trigrams(ascii_bytes: Column) -> Column:
        starts = sequence(lit(1), length(ascii_bytes) - 2)
        return transform(starts, lambda start: F.hash(substring(ascii_bytes, start, 3)))

    # Wrap the text in a single-element array so it is normalized once rather than per trigram.
    wrapped_text = array(pad_with_spaces(normalize(text)).cast("binary"))
    non_empty = F.filter(wrapped_text, lambda ascii_bytes: length(ascii_bytes) > 2)
    return array_distinct(flatten(transform(non_empty, hash_trigrams)))


def intersection_size(left: Column | str, right: Column | str) -> Column:
    """Count the elements that two sets have in common."""
    return size(array_intersect(left, right))


def dice(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient of two sets, or 0 if either is empty."""
    return (
        2 * intersection_size(left, right) / greatest(size(left) + size(right), lit(1))
    )


def to_score(similarity: Column) -> Column:
    """Scale a similarity by 100 and round half up to two decimals, correcting for float error."""
    return floor(similarity * 10_000 + (0.5 + _TIE_MARGIN)) / 100


def min_similarity_for_score(score: float) -> float:
    """Return a lower bound on the similarity needed to reach a score, allowing for rounding."""
    return (score - 0.005) / 100 - _TIE_MARGIN


def valid_vector_or_null(vector: Column, dimensions: int) -> Column:
    """Return the vector if it has the expected size and finite values, not all zero; else null."""
    infinity = float("inf")
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_complete = (size(vector) == dimensions) & (
        size(array_compact(vector)) == dimensions
    )
    # Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    is_finite = (min_value > -infinity) & (max_value < infinity)
    return when(is_complete & is_finite & ((min_value != 0) | (max_value != 0)), vector)
