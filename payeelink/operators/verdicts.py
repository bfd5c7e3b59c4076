"""Override entity resolution results with data stewards' verdicts on name matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from payeelink.columns import (
    ENTITY_ID,
    ENTITY_NAME,
    EXPLANATION,
    LEVEL,
    NORMALIZED,
    RAW,
)
from payeelink.functions.decisions import CHILD, NO_MATCH, UNMATCHED
from payeelink.functions.names import normalized_key
from payeelink.operators.changes import get_latest_records
from payeelink.operators.lookup import Lookup

REVIEW_ORDER = ("reviewed_at", "review_id")

CONFIRMED_TEXT = "Confirmed by a data steward."
VETOED_TEXT = "A data steward rejected the match."


def get_latest_verdicts(verdicts_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return the latest verdict per normalized name and master entity, skipping unnamed entities."""
    normalized_df = verdicts_df.withColumn(NORMALIZED, normalized_key(RAW)).dropna(
        subset=NORMALIZED
    )
    latest_df = get_latest_records(
        normalized_df.drop(RAW), [NORMALIZED, ENTITY_ID], REVIEW_ORDER
    )
    entity_lookup = Lookup.of(master_df.dropna(subset=ENTITY_NAME), ENTITY_ID)
    return entity_lookup.attach(latest_df, "inner", costly=True)


def get_confirmed_outcomes(latest_verdicts_df: DataFrame) -> DataFrame:
    """Return the outcome for each confirmed name, using its most recently confirmed entity."""
    confirmed_df = get_latest_records(
        latest_verdicts_df.filter("is_match"), [NORMALIZED], REVIEW_ORDER
    )
    explanation = lit(CONFIRMED_TEXT).alias(EXPLANATION)
    return confirmed_df.select(
        NORMALIZED, ENTITY_NAME, lit(CHILD).alias(LEVEL), explanation
    )


def apply_vetoes(decisions_df: DataFrame, latest_verdicts_df: DataFrame) -> DataFrame:
    """Mark names as unmatched where a steward rejected the entity they resolved to.

    Entities are compared by normalized name because model responses do not include an ID.
    """
    entity_key = normalized_key(ENTITY_NAME).alias("_form")
    rejected_df = (
        latest_verdicts_df.filter(~col("is_match"))
        .select(NORMALIZED, entity_key)
        .distinct()
    )
    joined_df = decisions_df.select("*", entity_key).join(
        rejected_df.withColumn("_rejected", lit(True)), [NORMALIZED, "_form"], "left"
    )
    is_vetoed = col("_rejected") & (col(LEVEL) != UNMATCHED)
    overrides = {ENTITY_NAME: NO_MATCH, LEVEL: UNMATCHED, EXPLANATION: VETOED_TEXT}
    outcome_cols = {
        name: when(is_vetoed, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return joined_df.withColumns(outcome_cols).select(*decisions_df.columns)
