"""Deduplicate source rows into distinct names and join the match decisions back.

Source tables are large but contain few distinct name variants. Rows are therefore counted by
variant first, so each variant is cleaned once and each resulting name is resolved once. Decisions
are then applied to the source rows in a single join on the raw name.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from payeelink.cluster import checkpoint
from payeelink.columns import CLEAN, NORMALIZED, RAW, ROW_COUNT
from payeelink.config import Cleaning
from payeelink.functions.names import cleaned_key, normalized_key
from payeelink.operators.lookup import Lookup


def count_name_variants(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the ``row_count`` of each raw name, including null, optionally per group."""
    return df.groupBy(*group_cols, RAW).agg(count("*").alias(ROW_COUNT))


def most_common_variant() -> Column:
    """Aggregate to the variant with the highest row count, breaking ties by the smallest name."""
    return F.min(struct(-col(ROW_COUNT), RAW))[RAW]


@dataclass(frozen=True)
class NameVariants:
    """Raw names with row counts and a search ``key``, which is null for unsearchable names."""

    frame: DataFrame
    key: str

    @classmethod
    def normalized(cls, counts: DataFrame) -> NameVariants:
        """Key the variant counts by normalized name."""
        return cls(
            checkpoint(counts.withColumn(NORMALIZED, normalized_key(RAW))), NORMALIZED
        )

    @classmethod
    def cleaned(cls, counts: DataFrame, cleaning: Cleaning) -> NameVariants:
        """Key the variant counts by cleaned name, with codes and noise words removed."""
        return cls(
            checkpoint(counts.withColumn(CLEAN, cleaned_key(RAW, cleaning))), CLEAN
        )

    def searchable(self) -> DataFrame:
        """Return the variants with a non-null search key."""
        return self.frame.filter(col(self.key).isNotNull())

    def names(self) -> DataFrame:
        """Return the distinct search keys."""
        return self.searchable().select(self.key).distinct()

    def counted_names(self, *extra_aggs: Column) -> DataFrame:
        """Return one row per key with its ``row_count`` and ``extra_aggs`` over its variants."""
        return (
            self.searchable()
            .groupBy(self.key)
            .agg(F.sum(ROW_COUNT).alias(ROW_COUNT), *extra_aggs)
        )

    def decided(self, decisions: DataFrame) -> DataFrame:
        """Left-join all variants to ``decisions``, which must have one row per key."""
        return Lookup.of(decisions, self.key).attach(self.frame)


@dataclass(frozen=True)
class Resolution:
    """The match outcome for each name variant, ready to join to source rows."""

    by_spelling: Lookup
    unsearched: Mapping[str, str]
    names_searched: int

    @classmethod
    def of(
        cls, variants: NameVariants, decisions: DataFrame, unsearched: Mapping[str, str]
    ) -> Resolution:
        """Join decisions to ungrouped variants; rows without one default to ``unsearched``."""
        by_name = Lookup.of(decisions, variants.key)
        outcomes = by_name.attach(variants.frame.select(RAW, variants.key), "inner")
        by_spelling = Lookup.of(outcomes.drop(variants.key), RAW).expecting(
            variants.frame
        )
        return cls(by_spelling, unsearched, by_name.size.rows)

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the outcome columns to ``df`` without dropping or duplicating rows."""
        outcome_cols = self.by_spelling.frame.drop(RAW).columns
        resolved = self.by_spelling.attach(df, repetitive=True).fillna(
            dict(self.unsearched)
        )
        return resolved.select(*df.columns, *outcome_cols)
