"""Expressions for cleaning and inspecting LLM-generated SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    translate,
)

from payeelink.functions.text import WORD_START, strip_white_space

# Markdown code fences, in removal order.
FENCES = ("```sql", "```")

# Messages the SQL tool returns to the LLM when a statement fails or returns no rows.
ERROR_PREFIX = "SQL Execution Error:"
NO_RESULTS = "The query returned no results."
TABLE_NOT_FOUND = "TABLE_OR_VIEW_NOT_FOUND"

_TABLE_REFERENCE_PATTERN = WORD_START + r"(?i:FROM|JOIN)\s+([A-Za-z0-9_.`]+)"


def strip_fences(statement: Column) -> Column:
    """Remove Markdown code fences and surrounding whitespace from a statement."""
    for fence in FENCES:
        statement = replace(statement, lit(fence))
    return strip_white_space(statement)


def extract_table_names(statement: Column | str) -> Column:
    """Extract the table names after FROM or JOIN, in order, lowercased and without backticks."""
    table_refs = regexp_extract_all(statement, lit(_TABLE_REFERENCE_PATTERN), 1)
    return transform(table_refs, lambda table_ref: lower(translate(table_ref, "`", "")))


def is_fully_qualified(table_name: Column) -> Column:
    """Return whether a table name has the form catalog.schema.table."""
    return table_name.rlike(r"\A[^.]+\.[^.]+\.[^.]+\z")
