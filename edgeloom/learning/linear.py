"""Fit linear models on named columns and apply them as native Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LinearEstimator = LinearRegression | LogisticRegression


@dataclass(frozen=True)
class LinearScore:
    """A weighted sum of feature columns plus an intercept."""

    intercept: float
    weights: Mapping[str, float]

    def column(self) -> Column:
        """Return the score as an expression that supports whole-stage code generation."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit(
    estimator: LinearEstimator,
    examples: DataFrame,
    features: Sequence[str],
    default: LinearScore,
) -> LinearScore:
    """Fit a model on the rows with a non-null ``label``.

    Returns ``default`` if there are fewer than two distinct labels.
    """
    labelled = examples.dropna(subset="label").withColumn(
        "label", F.col("label").cast("double")
    )
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return default
    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    weight_cols = [estimator.getWeightCol()] if estimator.isSet("weightCol") else []
    model = estimator.fit(
        labelled.select("label", vector.alias("features"), *weight_cols)
    )
    return LinearScore(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def assign_fold(*key_cols: Column | str) -> Column:
    """Return a boolean column that deterministically splits rows into two folds by ``key_cols``."""
    return F.xxhash64(*key_cols) < 0


def cross_fit(
    estimator: LinearEstimator,
    examples: DataFrame,
    features: Sequence[str],
    default: LinearScore,
) -> Column:
    """Fit one model per fold, given by the ``half`` column, and return out-of-fold scores.

    This prevents label leakage: no row is scored by a model that was trained on it.
    """
    in_first_fold = F.col("half")
    first_model = fit(estimator, examples.filter(in_first_fold), features, default)
    second_model = fit(estimator, examples.filter(~in_first_fold), features, default)
    return F.when(in_first_fold, second_model.column()).otherwise(first_model.column())


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))
