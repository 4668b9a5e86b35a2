"""Scoring tables with fitted linear models, and model reports.

Scores are column expressions (a dot product, a logistic function and a
comparison), so scoring is a projection in generated code with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.logistic import LinearModel
from tabclass.operators.metrics import predicted


def _feature_columns(model: LinearModel, features: str | Sequence[str] | None) -> list[Column]:
    if features is None:
        return [F.col(n) for n in model.names]
    if isinstance(features, str):
        return [F.col(features)[i] for i in range(len(model.coefficients))]
    return [F.col(c) for c in features]


def score_table(model: LinearModel, df: DataFrame, features: str | Sequence[str] | None = None,
                threshold: float | None = None) -> DataFrame:
    """Append ``margin``, ``probability`` (logistic models) and ``prediction``.

    ``features`` is an array column, a list of columns, or None for columns
    named like the model's terms. The prediction compares the probability
    (logistic) or the margin (SVM) with the threshold, strictly; the default
    threshold is 0.5 for logistic models and 0.0 for SVMs.
    """
    cols = _feature_columns(model, features)
    out = df.withColumn("margin", model.margin(cols))
    if model.kind == "logistic":
        out = out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        score, default = F.col("probability"), 0.5
    else:
        score, default = F.col("margin"), 0.0
    t = default if threshold is None else threshold
    return out.withColumn("prediction", predicted(score, t))


def predict_threshold(model: LinearModel, df: DataFrame, threshold: float,
                      features: str | Sequence[str] | None = None) -> DataFrame:
    """Append ``score`` and its 0/1 ``prediction`` at ``threshold`` (strictly above).

    The score is the probability for a logistic model and the raw margin for an SVM.
    """
    cols = _feature_columns(model, features)
    score = model.probability(cols) if model.kind == "logistic" else model.margin(cols)
    return df.withColumn("score", score).withColumn(
        "prediction", predicted(F.col("score"), threshold))


def model_report(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Coefficients by term and then the intercept, as (position, term, value)."""
    return spark.createDataFrame(model.terms(), "position int, term string, value double")


def misclassified(scored: DataFrame, label: str, prediction: str,
                  cols: Sequence[str]) -> DataFrame:
    """Rows whose prediction differs from the label, with the chosen columns."""
    return scored.filter(F.col(prediction) != F.col(label).cast("double")).select(*cols)
