"""Training, persistence and scoring for binary classifiers."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType


def fit(
    examples: DataFrame, n_features: int, penalty: float = 0.001
) -> LogisticRegressionModel:
    """Fit a logistic regression on the ``label``, ``weight`` and ``signals`` columns.

    ``signals`` is an array or vector of length ``n_features``. A weak prior of one low-weight
    example per class keeps the fit well-defined when a class is missing.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS label",
        "0.001D AS weight",
        f"array_repeat(0D, {n_features}) AS signals",
    )
    with_prior = _with_features(examples.select(*prior.columns)).union(
        _with_features(prior)
    )
    train_df = with_prior.withColumn("label", expr("double(label)"))
    return LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-4).fit(
        train_df
    )


def save(model: LogisticRegressionModel, models_dir: str) -> str:
    """Save a model to a new subdirectory, keeping earlier versions, and return its path."""
    path = f"{models_dir}/{uuid.uuid4().hex}"
    model.save(path)
    return path


def predict(
    model: LogisticRegressionModel | str, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``signals`` with the positive-class probability, given a model or its saved path."""
    if isinstance(model, str):
        model = LogisticRegressionModel.load(model)
    scored = model.transform(_with_features(df))
    passthrough_cols = df.drop("signals").columns
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )


def _with_features(df: DataFrame) -> DataFrame:
    is_array = isinstance(df.schema["signals"].dataType, ArrayType)
    features = array_to_vector("signals") if is_array else col("signals")
    return df.withColumn("features", features).drop("signals")
