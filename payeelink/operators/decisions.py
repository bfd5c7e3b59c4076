"""Resolve search results to match decisions by confidence band, model reply or ownership."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, transform, when

from payeelink.columns import (
    CLEAN,
    CONFIDENCE,
    ENTITY_ID,
    ENTITY_NAME,
    EXPLANATION,
    HITS,
    LEVEL,
    NORMALIZED,
    PARENT_ID,
    REPLY,
)
from payeelink.config import Bands, Config, Rollup
from payeelink.functions.decisions import (
    CHILD,
    PARENT,
    REVIEW,
    audit_text,
    banded_outcome,
    confidence_band,
    level_from_score,
    reply_first_outcome,
)
from payeelink.functions.similarity import to_score
from payeelink.operators.lookup import Lookup
from payeelink.search.index import best_hit, best_score


def with_bands(search_results: DataFrame, bands: Bands) -> DataFrame:
    """Add scored ``candidates``, the best score and its confidence ``band`` to search results."""
    candidates = transform(
        HITS,
        lambda hit: struct(
            hit[ENTITY_NAME].alias("name"), to_score(hit["similarity"]).alias("score")
        ),
    )
    scored = search_results.withColumns(
        {"candidates": candidates, CONFIDENCE: best_score()}
    )
    return scored.withColumn(
        "band", confidence_band(col(CONFIDENCE), bands.low, bands.high)
    )


def filter_uncertain(banded_names: DataFrame) -> DataFrame:
    """Return the names in the review band, which need model adjudication."""
    return banded_names.filter(col("band") == REVIEW)


def decide_by_band(
    banded_names: DataFrame, replies: DataFrame, bands: Bands
) -> DataFrame:
    """Add each name's model reply, if any, and its resolved name, match level and explanation."""
    outcome = banded_outcome(col("band"), best_hit()[ENTITY_NAME], col(REPLY), bands)
    return banded_names.join(replies, NORMALIZED, "left").withColumns(outcome)


def decide_by_reply(
    candidates: DataFrame, replies: DataFrame, config: Config
) -> DataFrame:
    """Resolve each cleaned name from its model reply or best candidate, with an explanation."""
    score = col("raw_vector_score")
    candidate = col("top_candidate_name")
    outcome = reply_first_outcome(score, candidate, col(REPLY), config)
    return (
        candidates.join(replies, CLEAN, "left")
        .withColumns(outcome)
        .select(CLEAN, *outcome)
    )


def build_parent_lookup(master: DataFrame) -> Lookup:
    """Build a lookup on the master table for finding a hit's parent entity by ID."""
    entity = struct(ENTITY_ID, ENTITY_NAME).alias("_owner")
    return Lookup.of(
        master.select(col(ENTITY_ID).alias("_owner_id"), entity), "_owner_id"
    )


def decide_by_ownership(
    search_results: DataFrame, parents: Lookup, rollup: Rollup
) -> DataFrame:
    """Add a match level and entity: the best hit for a confident match, its parent for a near one.

    Hits must include the parent ID. If the parent is not in the master table, the hit is used.
    """
    hit = struct(*(best_hit()[name].alias(name) for name in (ENTITY_ID, ENTITY_NAME)))
    level = col(LEVEL)
    entity = when(level == CHILD, hit).when(level == PARENT, coalesce("_owner", hit))
    matches = search_results.withColumns(
        {
            LEVEL: level_from_score(best_score(), rollup),
            "_owner_id": best_hit()[PARENT_ID],
        }
    )
    return (
        parents.attach(matches, costly=True)
        .withColumns({ENTITY_ID: entity[ENTITY_ID], ENTITY_NAME: entity[ENTITY_NAME]})
        .drop("_owner_id", "_owner")
    )


def with_audit_text(matches: DataFrame, rollup: Rollup) -> DataFrame:
    """Add the explanation required by the audit trail, based on each row's match level."""
    return matches.withColumn(EXPLANATION, audit_text(col(LEVEL), rollup))
