"""Logistic regression by plain gradient descent, for per-epoch training history and online learning."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from millrace.functions.numbers import sigmoid
from millrace.ml.linear import PENALTIES, LinearModel
from millrace.ml.metrics import PROBABILITY_EPSILON, log_loss
from millrace.operators.passes import training_rows


class Epoch(NamedTuple):
    """The model for one penalty type after an epoch. `loss` is the summed cross-entropy plus the penalty."""

    penalty: str
    epoch: int
    intercept: float
    weights: list[float]
    loss: float
    accuracy: float


class GradientStepResult(NamedTuple):
    """The updated model, the batch size, and the batch's mean loss before the update."""

    model: LinearModel
    row_count: int
    mean_loss: float | None


def trace_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    epochs: int,
    learning_rate: float,
    reg_param: float,
) -> Iterator[Epoch]:
    """Run gradient descent from zero weights for every penalty type, yielding each model after each epoch.

    The penalty is `reg_param` times the sum of absolute (L1) or squared (L2) weights. All penalty types share one
    pass per epoch, which both evaluates the previous step and computes the next gradient.
    """
    reg_weights = reg_param * (np.arange(len(features) + 1) > 0)
    l1, l2 = (
        np.outer([penalty == kind for penalty in PENALTIES], reg_weights)
        for kind in ("l1", "l2")
    )
    parameters = np.zeros_like(l1)
    with training_rows(
        df, array(label, lit(1), *features).cast("array<double>")
    ) as training:
        for epoch in range(epochs + 1 if training.count else 0):
            sums = training.total(partial(_measure, parameters)).reshape(
                len(PENALTIES), -1
            )
            if epoch:
                losses = sums[:, 0] + (
                    l1 * np.abs(parameters) + l2 * parameters**2
                ).sum(axis=1)
                for index, (intercept, *weights) in enumerate(parameters.tolist()):
                    accuracy = sums[index, 1] / training.count
                    yield Epoch(
                        PENALTIES[index],
                        epoch,
                        intercept,
                        weights,
                        losses[index],
                        accuracy,
                    )
            penalty_gradient = l1 * np.sign(parameters) + 2 * l2 * parameters
            parameters = parameters + learning_rate * (
                sums[:, 2:] / training.count - penalty_gradient
            )


def _measure(parameters: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return each model's summed loss, number of correct predictions and summed log-likelihood gradient."""
    labels, inputs = matrix[:, 0], matrix[:, 1:]
    probability = 1 / (1 + np.exp(np.minimum(-parameters @ inputs.T, 700)))
    clipped = np.clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    losses = -np.log(np.where(labels == 1, clipped, 1 - clipped)).sum(axis=1)
    return np.column_stack(
        [
            losses,
            ((probability >= 0.5) == labels).sum(axis=1),
            (labels - probability) @ inputs,
        ]
    )


def apply_gradient_step(
    model: LinearModel, batch: DataFrame, label: str, learning_rate: float
) -> GradientStepResult:
    """Update a model with the mean gradient of a new batch. An empty batch leaves it unchanged."""
    scored_df = batch.withColumn("_probability", sigmoid(model.score()))
    error = col(label) - col("_probability")
    grad_exprs = [avg(error), *(avg(error * col(name)) for name in model.features)]
    row_count, loss, *gradient = scored_df.agg(
        count("*"), log_loss(label, col("_probability")), *grad_exprs
    ).first()
    parameters = [model.intercept, *model.weights]
    intercept, *weights = (
        value + learning_rate * (grad or 0.0)
        for value, grad in zip(parameters, gradient, strict=True)
    )
    return GradientStepResult(
        LinearModel(model.features, intercept, weights), row_count, loss
    )
