"""Linear models fitted with MLlib and scored with plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import write_scratch

# Enough L2 regularization to keep weights bounded with collinear features or separable classes.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def margin(self) -> Column:
        terms = (
            f"{weight!r}D * double({name})" for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.margin()))


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model, its predictions and its metrics on held-out data."""

    model: LinearModel
    predictions: DataFrame
    metrics: dict[str, float | None]


def fit_regression(
    examples: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit a ridge regression in a single pass. With no examples, the model predicts 0."""
    if examples.isEmpty():
        return LinearModel(0.0, {})
    estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    return _fit(estimator, examples, features, target)


def classify(
    examples: DataFrame, features: Sequence[str], label: str
) -> EvaluationResult:
    """Fit a logistic regression on labeled examples that are not ``held_out``, then score all rows.

    The predictions add ``score`` and ``predicted`` columns to the examples. The metrics are
    ``accuracy``, ``precision`` and ``recall`` on the held-out examples.
    """
    scratch = write_scratch(
        examples,
        F.expr(f"count_if({label} AND NOT held_out) AS positive"),
        F.expr(f"count_if(NOT {label} AND NOT held_out) AS negative"),
    )
    positive_count = scratch.metrics["positive"]
    negative_count = scratch.metrics["negative"]
    if positive_count and negative_count:
        training = scratch.read().filter(f"{label} IS NOT NULL AND NOT held_out")
        estimator = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=25, tol=1e-4)
        model = _fit(estimator, training, features, label)
    else:
        model = LinearModel(log((positive_count + 1) / (negative_count + 1)), {})

    scored = scratch.read().withColumn("score", model.probability())
    predictions = scored.selectExpr("*", "score >= 0.5 AS predicted")
    metrics = predictions.filter("held_out").selectExpr(
        f"avg(int(predicted = {label})) AS accuracy",
        f"avg(if(predicted, int({label}), NULL)) AS precision",
        f"avg(if({label}, int(predicted), NULL)) AS recall",
    )
    return EvaluationResult(model, predictions, metrics.first().asDict())


def _fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    feature_array = F.expr(
        f"array({', '.join(f'double({name})' for name in features)})"
    )
    training = examples.select(
        array_to_vector(feature_array), F.expr(f"double({label})")
    )
    model = estimator.fit(training.toDF("features", "label"))
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))
