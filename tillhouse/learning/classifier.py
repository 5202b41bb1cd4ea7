"""Training, persistence and scoring of logistic regression models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, lit, log1p

from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.scratch import cached, materialize

L2_PENALTY = 1e-4
PRIOR_WEIGHT = 0.01


def log_size(amount: Column) -> Column:
    """Apply ``ln(1 + x)`` to reduce skewness. Negative and null amounts are treated as 0."""
    return log1p(greatest(amount.cast("double"), lit(0.0)))


def fit(examples: DataFrame, num_features: int, model_path: str) -> None:
    """Fit and save a logistic regression of ``label`` on ``features`` (length ``num_features``).

    Iteratively reweighted least squares (IRLS) takes about ten passes, each of which aggregates the
    examples into one small matrix. Four low-weight pseudo-observations keep the fit well defined
    when a class is missing or a feature has zero variance.
    """
    prior_df = literal_frame(
        examples.sparkSession,
        [
            (label, [value] * num_features, PRIOR_WEIGHT)
            for label in (0, 1)
            for value in (0.0, 1.0)
        ],
        "label int, features array<double>, weight double",
    )
    weighted_df = union_by_name(
        [examples.select("label", "features", lit(1.0).alias("weight")), prior_df]
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=L2_PENALTY,
        tol=1e-3,
        predictionCol="score",
    )
    with cached(
        weighted_df.withColumn("features", array_to_vector("features"))
    ) as train_df:
        estimator.fit(train_df).write().overwrite().save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the probability of label 1 predicted by the model at ``model_path``."""
    model = (
        GeneralizedLinearRegressionModel.read()
        .session(examples.sparkSession)
        .load(model_path)
    )
    return model.transform(examples.withColumn("features", array_to_vector("features")))


def train_and_score(
    df: DataFrame,
    key_col: str,
    features: Iterable[Column],
    is_training: Column,
    model_path: str,
) -> DataFrame:
    """Fit a model on the training rows; return the key, label and score of the holdout rows.

    Null features are imputed with 0.
    """
    feature_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    examples = materialize(
        df.select(
            key_col,
            col("label").cast("int"),
            array(*feature_cols).alias("features"),
            is_training.alias("is_training"),
        )
    )
    fit(examples.filter("is_training"), len(feature_cols), model_path)
    return score(examples.filter(~col("is_training")), model_path).select(
        key_col, "label", "score"
    )
