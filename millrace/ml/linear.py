"""Logistic regression and linear SVMs for low-dimensional dense features, fitting many configurations at once.

Each pass over the data aggregates the loss, gradient and Hessian of every unconverged fit, followed by a Newton
step. A search over hundreds of fits therefore needs no more passes than a single fit. The L1 penalty is also
supported for the hinge loss, which MLlib does not offer.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from millrace.functions.arrays import weighted_sum
from millrace.ml.newton import NewtonFit, EvaluationPoint
from millrace.ml.tuning import Trial
from millrace.operators.passes import NotConvergedError, TrainingRows, training_rows

PENALTIES = ("none", "l1", "l2")
MAX_PASSES = 60

# Cached row layout: fold, binary label, then the inputs (a constant 1 for the intercept, followed by the features).
_FOLD, _LABEL, _INPUTS = 0, 1, slice(2, None)


class LinearSetting(NamedTuple):
    """The training objective: the mean `loss` ('logistic' or 'hinge') plus a regularisation penalty.

    The penalty is `strength` times sum(|w|) for 'l1' or sum(w^2) / 2 for 'l2'. If `per_row` is set, the strength is
    first divided by the number of training rows.
    """

    features: tuple[str, ...]
    loss: str = "logistic"
    penalty: str = "none"
    strength: float = 0.0
    per_row: bool = False

    @classmethod
    def logistic(
        cls, features: tuple[str, ...], penalty: str, inverse_strength: float
    ) -> "LinearSetting":
        """Configure logistic regression, weighting the summed loss by `inverse_strength` relative to the penalty."""
        return cls(features, "logistic", penalty, 1 / inverse_strength, per_row=True)

    @classmethod
    def hinge(
        cls, features: tuple[str, ...], penalty: str, strength: float
    ) -> "LinearSetting":
        """Configure a linear SVM. Without a penalty, `strength` is set to 0 so equivalent settings compare equal."""
        return cls(features, "hinge", penalty, 0.0 if penalty == "none" else strength)

    def start(self, rows: float) -> NewtonFit:
        """Initialise the solver for the given number of training rows. The intercept is never penalised."""
        strength = self.strength / rows if self.per_row else self.strength
        strengths = np.array([0.0, *[strength] * len(self.features)])
        l1_ratio, l2_ratio = {"none": (0, 0), "l1": (1, 0), "l2": (0, 1)}[self.penalty]
        return NewtonFit(self.loss, l1_ratio * strengths, l2_ratio * strengths)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    features: Sequence[str]
    intercept: float
    weights: Sequence[float]

    def score(self) -> Column:
        """Return the decision function for each row. Positive scores predict label 1."""
        return self.intercept + weighted_sum(self.features, self.weights)


class _TrainingSubset(NamedTuple):
    """The folds and input column indices that a fit is trained on."""

    folds: tuple[int, ...]
    inputs: tuple[int, ...]


@dataclass(frozen=True)
class LinearTrainer:
    """Fits and evaluates linear models on cached rows. Create instances with `linear_trainer`."""

    rows: TrainingRows
    features: Sequence[str]
    fold_sizes: np.ndarray

    def fit(self, settings: Sequence[LinearSetting]) -> list[LinearModel]:
        """Fit one model per setting on all rows."""
        folds = tuple(range(len(self.fold_sizes)))
        coefficients = self._solve([Trial(setting, folds, ()) for setting in settings])
        return [
            LinearModel(
                setting.features, float(row[0]), row[self._inputs(setting)[1:]].tolist()
            )
            for setting, row in zip(settings, coefficients, strict=True)
        ]

    def accuracies(self, trials: Sequence[Trial]) -> list[float | None]:
        """Fit each trial on its training folds and return its accuracy on its test folds."""
        coefficients = self._solve(trials)
        is_test_fold = np.array(
            [np.isin(np.arange(len(self.fold_sizes)), trial.test) for trial in trials]
        )

        def count_correct(matrix: np.ndarray) -> np.ndarray:
            is_correct = (coefficients @ matrix[:, _INPUTS].T >= 0) == matrix[:, _LABEL]
            return (is_correct & is_test_fold[:, matrix[:, _FOLD].astype(int)]).sum(
                axis=1
            )

        correct_counts = self.rows.total(count_correct)
        test_sizes = is_test_fold @ self.fold_sizes
        return [
            float(correct_counts[i] / size) if size else None
            for i, size in enumerate(test_sizes)
        ]

    def _inputs(self, setting: LinearSetting) -> list[int]:
        return [0, *(1 + self.features.index(name) for name in setting.features)]

    def _solve(self, trials: Sequence[Trial]) -> np.ndarray:
        """Return one row of coefficients per trial, with zeros for unused features."""
        train_sizes = {
            trial: self.fold_sizes[list(trial.train)].sum() for trial in trials
        }
        fits = {
            trial: trial.setting.start(size)
            for trial, size in train_sizes.items()
            if size
        }
        subsets = {
            trial: _TrainingSubset(trial.train, tuple(self._inputs(trial.setting)))
            for trial in fits
        }
        for _ in range(MAX_PASSES):
            unconverged = [trial for trial, fit in fits.items() if not fit.finished]
            if not unconverged:
                break
            sums = self.rows.total(
                partial(
                    _measure,
                    [(subsets[trial], fits[trial].probe()) for trial in unconverged],
                )
            )
            for trial in unconverged:
                trial_sums, sums = np.split(sums, [fits[trial].measure_length])
                fits[trial].advance(trial_sums / train_sizes[trial])
        else:
            raise NotConvergedError(
                f"Some linear fits have not settled after {MAX_PASSES} passes."
            )

        coefficients = np.zeros((len(trials), 1 + len(self.features)))
        for row, trial in zip(coefficients, trials, strict=True):
            row[self._inputs(trial.setting)] = fits[trial].best if trial in fits else 0
        return coefficients


@contextmanager
def linear_trainer(
    rows: DataFrame, features: Sequence[str], label: str, folds: int = 1
) -> Iterator[LinearTrainer]:
    """Yield a trainer for rows with finite features and a 0/1 label. Requires a `fold` column if `folds` > 1."""
    values = array(col("fold") if folds > 1 else lit(0), label, lit(1), *features).cast(
        "array<double>"
    )
    with training_rows(
        rows, values, task_rows=3000 if folds > 1 else 20_000
    ) as cached_rows:
        fold_sizes = cached_rows.total(
            lambda matrix: np.bincount(matrix[:, _FOLD].astype(int), minlength=folds)
        )
        yield LinearTrainer(
            cached_rows, list(features), np.broadcast_to(fold_sizes, folds)
        )


def _measure(
    probes: Sequence[tuple[_TrainingSubset, EvaluationPoint]], matrix: np.ndarray
) -> np.ndarray:
    signed_rows = matrix[:, _INPUTS] * (2 * matrix[:, [_LABEL]] - 1)
    subsets = {subset for subset, _ in probes}
    rows_by_subset = {
        subset: signed_rows[np.isin(matrix[:, _FOLD], subset.folds)][:, subset.inputs]
        for subset in subsets
    }
    return np.concatenate(
        [point.measure(rows_by_subset[subset]) for subset, point in probes]
    )
