"""Expressions for building LLM prompts and parsing free-text replies.

Unless noted otherwise, parsers return an empty string for a missing marker and null for a null
reply.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract,
    to_json,
    translate,
    trim,
    when,
)

from payeelink.config import Model

# Field extraction patterns for the two reply formats, and markup characters to strip from names.
BANDED_NAME = r"MATCHED_NAME:\s*(.*)"
BANDED_EXPLANATION = r"EXPLANATION:\s*(.*)"
BANDED_MARKUP = "*[]"
TAGGED_NAME = r"\[MATCH\]:\s*([^|]+)"
TAGGED_EXPLANATION = r"\[REASON\]:\s*(.*)"
TAGGED_MARKUP = "*[]\"'"

# Labels for the input name and its candidates, by prompt style.
PROMPT_LABELS = {
    "banded": ("Raw Name: ", "Candidates: "),
    "tagged": ("RAW INPUT: ", "CANDIDATES: "),
}


class ParsedReply(NamedTuple):
    """The matched name and explanation extracted from an LLM reply."""

    name: Column
    explanation: Column


def prompt(
    style: str, model: Model, name: Column | str, candidates: Column | str
) -> Column:
    """Build a prompt from the model's template, a name and its JSON-serialized candidates."""
    name_label, candidates_label = PROMPT_LABELS[style]
    return concat(
        lit(model.opening + name_label),
        name,
        lit("\n" + candidates_label),
        to_json(candidates),
        lit(model.closing),
    )


def parse_banded(reply: Column | str) -> ParsedReply:
    """Parse a two-line reply leniently, without trimming. A blank field captures the next line."""
    return ParsedReply(
        translate(regexp_extract(reply, BANDED_NAME, 1), BANDED_MARKUP, ""),
        regexp_extract(reply, BANDED_EXPLANATION, 1),
    )


def parse_banded_strict(reply: Column | str) -> ParsedReply:
    """Parse a two-line reply, returning nulls unless a name is on the same line as its marker."""
    line = regexp_extract(reply, "MATCHED_NAME:(.*)", 1)
    name = nullif(btrim(translate(line, BANDED_MARKUP, ""), lit(" \t")), lit(""))
    return ParsedReply(name, when(name.isNotNull(), parse_banded(reply).explanation))


def parse_tagged(reply: Column | str) -> ParsedReply:
    """Parse a one-line reply. The name extends to the next '|', even across line breaks."""
    return ParsedReply(
        trim(translate(regexp_extract(reply, TAGGED_NAME, 1), TAGGED_MARKUP, "")),
        trim(regexp_extract(reply, TAGGED_EXPLANATION, 1)),
    )
