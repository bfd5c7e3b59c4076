"""Decision rules for resolving a name from its score, top candidate and LLM reply."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    length,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

from payeelink.columns import ENTITY_NAME, EXPLANATION, LEVEL
from payeelink.config import Bands, Config, Rollup
from payeelink.functions.names import looks_numeric
from payeelink.functions.replies import (
    ParsedReply,
    parse_banded,
    parse_banded_strict,
    parse_tagged,
)

AUTO = "auto"
REVIEW = "review"
REJECT = "reject"
UNSEARCHED = "unsearched"

# Downstream consumers of the output tables depend on these match levels and messages.
CHILD = "CHILD"
PARENT = "PARENT"
UNMATCHED = "UNMATCHED"
NO_MATCH = "No Clear Match"
REFUSALS = ("Invalid", NO_MATCH)
ACCEPTED_TEXT = "High confidence direct vector match."
REJECTED_TEXT = "Vector search score below threshold for AI review."
CHILD_AUDIT_TEXT = "High Confidence S&P Match (>={child:g})"
PARENT_AUDIT_TEXT = "Parent/Legal Entity Roll-up ({parent:g}-{below_child:g})"
UNMATCHED_AUDIT_TEXT = "Unmatched - Review required"


def confidence_band(score: Column, low: Column | float, high: Column | float) -> Column:
    """Bucket a score as 'auto' (>= high), 'review' (>= low), 'reject' or 'unsearched' (null)."""
    return (
        when(score.isNull(), UNSEARCHED)
        .when(score < low, REJECT)
        .when(score < high, REVIEW)
        .otherwise(AUTO)
    )


def banded_outcome(
    band: Column, candidate: Column, reply: Column, bands: Bands
) -> dict[str, Column]:
    """Return the name, match level and explanation by band. Only the review band uses the reply."""
    parsed = _parse_strict_reply(reply) if bands.strict else parse_banded(reply)
    return outcome_by_band(band, candidate, parsed)


def outcome_by_band(
    band: Column, candidate: Column, parsed: ParsedReply
) -> dict[str, Column]:
    """Resolve to the top candidate for 'auto', the parsed reply for 'review', else no match."""

    def select_by_band(review: Column, auto: Column | str, reject: str) -> Column:
        return (
            when(band == REVIEW, review)
            .when(band == AUTO, auto)
            .when(band == REJECT, reject)
        )

    name = select_by_band(parsed.name, candidate, NO_MATCH)
    level_if_matched = select_by_band(lit(PARENT), CHILD, UNMATCHED)
    return {
        ENTITY_NAME: name,
        LEVEL: when(~name.isin(*REFUSALS), level_if_matched).otherwise(UNMATCHED),
        EXPLANATION: select_by_band(parsed.explanation, ACCEPTED_TEXT, REJECTED_TEXT),
    }


def _parse_strict_reply(reply: Column) -> ParsedReply:
    name, explanation = parse_banded_strict(reply)
    is_no_match = lower(name).isin([refusal.lower() for refusal in REFUSALS])
    return ParsedReply(when(is_no_match, NO_MATCH).otherwise(name), explanation)


def is_refusal(name: Column) -> Column:
    """Return whether the name in a tagged reply is the ``UNMATCHED`` sentinel, ignoring case."""
    return upper(name) == UNMATCHED


def reply_outcome(reply: Column, config: Config) -> dict[str, Column]:
    """Return the LLM's matched name (null if invalid or unmatched) and its explanation."""
    parsed = parse_tagged(reply)
    matched_name = _valid_name_or_null(parsed.name, ~is_refusal(parsed.name), config)
    return {ENTITY_NAME: matched_name, EXPLANATION: parsed.explanation}


def fallback_name(score: Column, candidate: Column, config: Config) -> Column:
    """Return the fallback for a name the LLM left unresolved: a high-scoring candidate or no match."""
    is_eligible = (score >= config.scoring.fallback_score) & ~looks_numeric(candidate)
    return coalesce(_valid_name_or_null(candidate, is_eligible, config), lit(NO_MATCH))


def reply_first_outcome(
    score: Column, candidate: Column, reply: Column, config: Config
) -> dict[str, Column]:
    """Resolve to the LLM's match, falling back to a high-scoring candidate and then to no match."""
    outcome = reply_outcome(reply, config)
    fallback = fallback_name(score, candidate, config)
    return outcome | {ENTITY_NAME: coalesce(outcome[ENTITY_NAME], fallback)}


def _valid_name_or_null(name: Column, is_eligible: Column, config: Config) -> Column:
    return when(is_eligible & (length(name) >= config.cleaning.min_name_length), name)


def level_from_score(score: Column, rollup: Rollup) -> Column:
    """Map a score to CHILD, PARENT or UNMATCHED using the rollup thresholds."""
    return (
        when(score >= rollup.child, CHILD)
        .when(score >= rollup.parent, PARENT)
        .otherwise(UNMATCHED)
    )


def audit_text(level: Column, rollup: Rollup) -> Column:
    """Return the audit message for a match level, formatted with the rollup thresholds."""
    thresholds = {**vars(rollup), "below_child": math.ceil(rollup.child) - 1}
    entries = [
        CHILD,
        CHILD_AUDIT_TEXT.format(**thresholds),
        PARENT,
        PARENT_AUDIT_TEXT.format(**thresholds),
    ]
    message = try_element_at(create_map(*map(lit, entries)), level)
    return coalesce(message, lit(UNMATCHED_AUDIT_TEXT))
