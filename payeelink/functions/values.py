"""Column helpers for dates, monetary amounts and status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_from_unix_date,
    floor,
    lit,
    trim,
    try_element_at,
    unix_seconds,
    upper,
    when,
)

# Customer status codes and their business labels.
CHURNED, ACTIVE, PROSPECT = 0, 1, 2
STATUS_LABELS = {CHURNED: "Churned", ACTIVE: "Active", PROSPECT: "Prospect"}

_SECONDS_PER_DAY = 86_400


def status_label(code: Column) -> Column:
    """Map a status code to its label, or null if the code is unknown."""
    map_args = [lit(item) for pair in STATUS_LABELS.items() for item in pair]
    return try_element_at(create_map(*map_args), code)


def location_key(location: Column | str) -> Column:
    """Normalize a location to a trimmed, uppercase key, treating null as an empty string."""
    return upper(trim(coalesce(location, lit(""))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def money_total(amount: Column | str) -> Column:
    """Return the exact decimal sum of amounts, treating nulls as zero."""
    return total(amount).cast("decimal(24,2)")
