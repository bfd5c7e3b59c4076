"""Estimate the probability that a raw name matches an entity, based on past review decisions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, size

from payeelink.cluster import checkpoint
from payeelink.columns import ENTITY_NAME, RAW
from payeelink.config import Cleaning
from payeelink.functions.names import denoise, keyword
from payeelink.functions.similarity import dice, intersection_size, trigrams
from payeelink.learning.logistic import PROBABILITY, fit_logistic


def _containment_ratio(part: str, whole: str) -> Column:
    return intersection_size(part, whole) / greatest(size(part), lit(1))


# Maps each feature to its similarity metric and the two trigram columns it compares.
_FEATURES = {
    "whole_similarity": (dice, "_raw", "_entity"),
    "cleaned_similarity": (dice, "_raw_clean", "_entity_clean"),
    "brand_similarity": (dice, "_raw_brand", "_entity_brand"),
    "raw_covered": (_containment_ratio, "_raw_clean", "_entity"),
    "entity_covered": (_containment_ratio, "_entity_clean", "_raw"),
    "brand_covered": (_containment_ratio, "_entity_brand", "_raw"),
}


def _with_features(pairs: DataFrame, cleaning: Cleaning) -> DataFrame:
    trigram_df = pairs
    for side, name in (("raw", RAW), ("entity", ENTITY_NAME)):
        trigram_df = trigram_df.withColumn(
            "_clean", denoise(name, cleaning)
        ).withColumns(
            {
                f"_{side}": trigrams(name),
                f"_{side}_clean": trigrams("_clean"),
                f"_{side}_brand": trigrams(keyword("_clean")),
            }
        )
    features = (
        metric(*columns).alias(name) for name, (metric, *columns) in _FEATURES.items()
    )
    return trigram_df.select(*pairs.columns, *features)


@dataclass(frozen=True)
class MatchScorer:
    """Match classifier for (raw name, entity name) pairs."""

    model: PipelineModel
    cleaning: Cleaning

    @classmethod
    def fit(cls, train_df: DataFrame, cleaning: Cleaning) -> MatchScorer:
        """Train on pairs labeled with ``is_match``."""
        model = fit_logistic(
            _with_features(train_df, cleaning), list(_FEATURES), "is_match"
        )
        return cls(model, cleaning)

    @classmethod
    def load(cls, path: str, cleaning: Cleaning) -> MatchScorer:
        """Load a saved model. ``cleaning`` should match the config used for training."""
        return cls(PipelineModel.load(path), cleaning)

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        self.model.write().overwrite().save(path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``match_probability`` column to the pairs."""
        scored = self.model.transform(_with_features(pairs, self.cleaning))
        return scored.select(
            *pairs.columns, col(PROBABILITY).alias("match_probability")
        )


def calibrate(train_df: DataFrame) -> DataFrame:
    """Calibrate each ``score`` to a probability of ``is_match`` using isotonic regression.

    Rows are aggregated by score first, so the regression sees at most 10,001 points.
    """
    counts = count("*").alias("reviews"), count_if("is_match").alias("matches")
    bins = checkpoint(train_df.groupBy("score").agg(*counts))
    if bins.isEmpty():
        return bins.withColumn("match_probability", lit(0.0))
    regression = IsotonicRegression(
        featuresCol="score", labelCol="share", weightCol="reviews"
    )
    model = regression.fit(bins.withColumn("share", col("matches") / col("reviews")))
    return model.transform(bins).withColumnRenamed("prediction", "match_probability")
