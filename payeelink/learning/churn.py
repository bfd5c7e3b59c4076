"""Customer churn probability scoring."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from payeelink.cluster import checkpoint, run_in_parallel
from payeelink.functions.values import finite_or_null, location_key
from payeelink.learning.logistic import PROBABILITY, fit_logistic
from payeelink.operators.lookup import Lookup

_MEASURES = ("login_day", "spend")
_KNOTS = [0.01, 0.1, 0.3, 0.6, 0.99]

# A location's log-odds offset is shrunk by half when its sum of p * (1 - p) equals this value.
_LOCATION_SHRINKAGE = 10.0


def churn_probabilities(customers: DataFrame, num_folds: int = 3) -> DataFrame:
    """Predict churn from location, spend and last login.

    Returns ``customer_id``, ``churned`` and ``churn_probability``. Each fold is scored by a model
    trained on the other folds, so a customer's own label never leaks into their score.
    """
    input_df = checkpoint(
        customers.select(
            "customer_id",
            "churned",
            pmod(xxhash64("customer_id"), lit(num_folds)).alias("fold"),
            location_key("location").alias("location"),
            unix_date("last_login_date").alias("login_day"),
            finite_or_null(col("total_spend")).alias("spend"),
        )
    )
    features: dict[str, Column] = {}
    for name, knots in zip(
        _MEASURES, input_df.approxQuantile(_MEASURES, _KNOTS, 0.001)
    ):
        features |= _ramp_features(name, sorted(set(knots)))
    score = partial(_score_fold, input_df.withColumns(features), list(features))
    scored = run_in_parallel(
        customers.sparkSession, (partial(score, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.union, scored)


def _ramp_features(name: str, knots: Sequence[float]) -> dict[str, Column]:
    """Build piecewise-linear features between knots, clipped to [0, 1] to limit outlier leverage."""
    ramps = {f"{name}_missing": col(name).isNull().cast("double")}
    for index, (low, high) in enumerate(zip(knots, knots[1:])):
        scaled = (col(name) - low) / (high - low)
        ramps[f"{name}_{index}"] = least(greatest(scaled, lit(0.0)), lit(1.0))
    return ramps


def _score_fold(customers: DataFrame, features: Sequence[str], fold: int) -> DataFrame:
    """Score a held-out fold on spend and login, offsetting log-odds by per-location residuals."""
    train_df = customers.filter(col("fold") != fold)
    model = fit_logistic(train_df, features, "churned")
    prob = col(PROBABILITY)
    residual_sum = F.sum(col("churned").cast("double") - prob)
    offset = residual_sum / (F.sum(prob * (1 - prob)) + _LOCATION_SHRINKAGE)
    offsets = model.transform(train_df).groupBy("location").agg(offset.alias("shift"))

    holdout_df = model.transform(customers.filter(col("fold") == fold))
    negative_weight = (1 - prob) * exp(-coalesce("shift", lit(0.0)))
    churn_prob = (prob / (prob + negative_weight)).alias("churn_probability")
    return (
        Lookup.of(offsets, "location")
        .attach(holdout_df)
        .select("customer_id", "churned", churn_prob)
    )
