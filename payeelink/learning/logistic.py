"""Logistic regression on a small set of numeric features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payeelink.cluster import checkpoint

PROBABILITY = "probability"


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model that predicts the ``probability`` of a boolean label from features in [0, 1].

    Iteratively reweighted least squares needs only a few passes over the data. A weak prior (one
    all-zero negative row and one all-one positive row) keeps the fit defined for any input.
    """
    columns = (*feature_cols, label_col)
    prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        *(col("id").alias(name) for name in columns)
    )
    numeric_df = train_df.select(*(col(name).cast("double") for name in columns)).union(
        prior_df
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="_features",
        labelCol=label_col,
        predictionCol=PROBABILITY,
        regParam=0.005,
        maxIter=10,
        tol=1e-2,
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_features")
    return Pipeline(stages=[assembler, regression]).fit(checkpoint(numeric_df))
