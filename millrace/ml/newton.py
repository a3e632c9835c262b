"""Proximal Newton solver for linear classifiers: per-task loss aggregation and the parameter update.

Both losses have the form softness * ln(1 + exp((margin - y * score) / softness)), where softness is a smoothing
parameter. The logistic loss has margin 0 and softness 1. The hinge loss has margin 1 and is the limit as softness
tends to 0, so it is approximated in stages of decreasing softness.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Loss(NamedTuple):
    """A smoothed loss. A stage converges when the predicted decrease is below `tolerance` times its softness."""

    margin: float
    stages: tuple[float, ...]
    tolerance: float


# The final hinge stage is within 0.005 of the exact hinge loss everywhere.
LOSSES = {
    "logistic": Loss(0.0, (1.0,), 1e-6),
    "hinge": Loss(1.0, (0.25, 0.125, 0.03, 0.006), 0.01),
}


class EvaluationPoint(NamedTuple):
    """The parameters and loss settings to evaluate in the next pass."""

    parameters: np.ndarray
    margin: float
    softness: float

    def measure(self, signed_rows: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian summed over rows of y * (1, features), as one flat array."""
        violation = (self.margin - signed_rows @ self.parameters) / self.softness
        exp_neg_abs = np.exp(-np.abs(violation))
        loss = self.softness * (np.maximum(violation, 0) + np.log1p(exp_neg_abs)).sum()
        sigmoid = np.where(violation > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
        hessian = (
            signed_rows.T * (sigmoid * (1 - sigmoid) / self.softness)
        ) @ signed_rows
        return np.concatenate([[loss], -sigmoid @ signed_rows, hessian.ravel()])


class NewtonFit:
    """Solver state for one fit between passes. `best` holds the best intercept and weights so far."""

    def __init__(self, loss: str, l1: np.ndarray, l2: np.ndarray) -> None:
        self._loss = LOSSES[loss]
        self._l1 = l1
        self._l2 = l2
        self._stage_results: list[np.ndarray] = []
        self._best_objective = np.inf
        self.best = self._proposal = np.zeros(len(l1))

    @property
    def finished(self) -> bool:
        """Whether the last stage has converged."""
        return len(self._stage_results) == len(self._loss.stages)

    @property
    def measure_length(self) -> int:
        """The length of the array that `EvaluationPoint.measure` returns for this fit."""
        return 1 + len(self.best) + len(self.best) ** 2

    def probe(self) -> EvaluationPoint:
        """Return the point to evaluate in the next pass."""
        return EvaluationPoint(
            self._proposal,
            self._loss.margin,
            self._loss.stages[len(self._stage_results)],
        )

    def advance(self, mean_stats: np.ndarray) -> None:
        """Take the next step, given the mean loss, gradient and Hessian at the current evaluation point."""
        params, _, softness = self.probe()
        (loss,), gradient, hessian = np.split(mean_stats, [1, 1 + len(params)])
        objective = loss + self._l1 @ np.abs(params) + self._l2 @ params**2 / 2
        if objective > self._best_objective + 1e-12:
            self._proposal = self.best + (params - self.best) / 4
            return

        gradient = gradient + self._l2 * params
        # Damping keeps the step finite when features are collinear or the loss is flat.
        damping = 1e-9 + 1e-3 * np.abs(gradient).max()
        hessian = hessian.reshape(len(params), -1) + np.diag(self._l2 + damping)
        self.best, self._best_objective = params, objective
        self._proposal = _minimise_quadratic(params, gradient, hessian, self._l1)
        predicted_decrease = gradient @ (params - self._proposal) + self._l1 @ (
            np.abs(params) - np.abs(self._proposal)
        )
        if predicted_decrease < self._loss.tolerance * softness:
            self._finish_stage()

    def _finish_stage(self) -> None:
        self.best, self._best_objective = self._proposal, np.inf
        self._stage_results.append(self.best)
        num_completed = len(self._stage_results)
        if num_completed >= 2 and not self.finished:
            self._proposal = _extrapolate(
                self._loss.stages[num_completed - 2 : num_completed + 1],
                *self._stage_results[-2:]
            )


def _extrapolate(
    softness: Sequence[float], previous: np.ndarray, current: np.ndarray
) -> np.ndarray:
    """Extrapolate a warm start from the last two stages, since the optimum is nearly linear in the softness."""
    return current + (current - previous) * (softness[2] - softness[1]) / (
        softness[1] - softness[0]
    )


def _minimise_quadratic(
    params: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model around `params` plus the L1 penalty, using an active-set method.

    With the weight signs fixed, the problem is a linear system. A weight that would change sign is clamped to 0,
    and a zero weight enters the active set when its gradient magnitude exceeds its penalty (Lee et al., 2006).
    """
    rhs = hessian @ params - gradient
    unpenalised = l1 == 0
    point, signs = params.copy(), np.sign(params)
    for _ in range(10 * len(params)):
        active = unpenalised | (signs != 0)
        solution = np.zeros(len(params))
        solution[active] = np.linalg.solve(
            hessian[active][:, active], (rhs - l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(~unpenalised & (solution * signs < 0))
        if len(sign_flips):
            step_sizes = point[sign_flips] / (point - solution)[sign_flips]
            point += step_sizes.min() * (solution - point)
            point[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        point = solution
        neg_gradient = rhs - hessian @ solution
        kkt_violation = np.where(active, 0, np.abs(neg_gradient) - l1)
        if kkt_violation.max() <= 1e-12:
            break
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    return point
