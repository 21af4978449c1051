"""Shared helpers for supervised models: feature assembly, fitting and risk score evaluation."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.ordering import sort_within_groups, running_sum

LinearModel = GeneralizedLinearRegressionModel

# A small ridge penalty keeps the fit stable when features are collinear.
_REG_PARAM = 1e-3


def feature_array(*features: Column) -> Column:
    """Assemble the ``features`` array column that this module's functions expect."""
    return F.array(*(feature.cast("double") for feature in features)).alias("features")


def fit_linear(examples: DataFrame, label: Column, family: str) -> LinearModel | None:
    """Fit a "gaussian" or "binomial" (logistic) model on ``features``; return None on empty input.

    With so few features, Newton's method needs far fewer passes over the data than gradient descent.
    """
    if examples.isEmpty():
        return None
    training_data = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        label.cast("double").alias("label"),
    )
    return GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-3
    ).fit(training_data)


def linear_score(model: LinearModel) -> Column:
    """Return the linear predictor as a native column expression, so it runs within codegen."""
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def predict_probability(model: LinearModel | None) -> Column:
    """Return a binomial model's predicted probability, or 0.5 if there is no model."""
    return F.lit(0.5) if model is None else 1 / (1 + F.exp(-linear_score(model)))


def evaluate_risk_scores(
    predictions: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Return one row with the row count, ``auc``, mean predicted risk and observed positive rate.

    The area under the ROC curve is exact, with ties counting half.
    """
    positives = F.col("hits")
    negatives = F.col("misses")
    counts_by_score = predictions.groupBy(score_column).agg(
        F.count_if(label_column).cast("double").alias("hits"),
        F.count_if(~F.col(label_column)).cast("double").alias("misses"),
    )
    ranked = (
        sort_within_groups(counts_by_score, [score_column])
        .scan(misses_so_far=running_sum(negatives))
        .rows
    )
    row_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("misses_so_far") - negatives / 2))
    return ranked.agg(
        F.zeroifnull(row_count).cast("bigint").alias("rows"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "auc"
        ),
        F.try_divide(
            F.sum(F.col(score_column) * (positives + negatives)), row_count
        ).alias("mean_risk"),
        F.try_divide(F.sum(positives), row_count).alias("observed_share"),
    )
