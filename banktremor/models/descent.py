"""Optimisers for iterative fitting. Each evaluation is a full pass over the data, so they minimise evaluations."""

import logging
import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from banktremor.errors import ConvergenceError

logger = logging.getLogger(__name__)

MAX_PASSES = 2_000

_NEWTON_DECREMENT = 1e-7
_LOSS_NOISE = 1e-12
_MAX_HISTORY_STEPS = 20
_MAX_HISTORY_BYTES = 256 << 20
_STALL_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the total negative log-likelihood of 0/1 labels."""
    return np.logaddexp(0, (1 - 2 * labels) * margins).sum()


def invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric matrix using the pseudo-inverse.

    With some OpenBLAS builds, ``numpy.linalg.inv`` hangs in a process that has forked, as PySpark processes do.
    """
    return np.linalg.pinv(matrix, hermitian=True)


class NewtonSearch:
    """Damped Newton's method with an L2 penalty of half the squared weights, excluding the intercept at index 0.

    The caller evaluates the loss at ``point``, so that several searches can share each pass over the data.
    """

    def __init__(self, start: np.ndarray):
        self.point = self._accepted = start
        self.converged = False
        self._least, self._passes = math.inf, 0
        self._penalised = np.arange(len(start)) > 0

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half if the previous step increased the objective."""
        self._passes += 1
        if self._passes > MAX_PASSES:
            raise ConvergenceError(
                f"A Newton search did not converge in {MAX_PASSES} passes"
            )
        weights = self.point * self._penalised
        objective = loss + weights @ weights / 2
        if not math.isfinite(objective):
            raise ArithmeticError("The features are too large to fit a model on")
        if objective > self._least * (1 + _LOSS_NOISE):
            self.point = (self.point + self._accepted) / 2
            return
        step = invert_symmetric(hessian + np.diag(self._penalised)) @ (
            gradient + weights
        )
        self._accepted, self._least = self.point, objective
        self.point = self.point - step
        self.converged = (gradient + weights) @ step < _NEWTON_DECREMENT


class ObjectiveEvaluation(NamedTuple):
    """An objective's value and gradient at a point, with a preconditioner approximating the inverse Hessian."""

    value: float
    gradient: np.ndarray
    precondition: Callable[[np.ndarray], np.ndarray]


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return np.einsum("i,i", a.ravel(), b.ravel())


def minimize(
    objective: Callable[[np.ndarray], ObjectiveEvaluation],
    start: np.ndarray,
    tolerance: float,
    max_passes: int = MAX_PASSES,
) -> np.ndarray:
    """Run preconditioned L-BFGS (Nocedal 1980), for models with too many weights for Newton's method.

    With an L2 penalty of at least half the squared weights, half the squared gradient norm bounds the optimality
    gap. The search stops when that bound, or the improvement over the last twenty steps, is within ``tolerance``
    relative to the objective value. Raises ``ConvergenceError`` if this takes more than ``max_passes``.
    """
    point, current = start, objective(start)
    history_size = min(
        _MAX_HISTORY_STEPS, max(_MAX_HISTORY_BYTES // (2 * start.nbytes), 2)
    )
    history = deque(maxlen=history_size)
    recent_values = deque([math.inf], maxlen=_STALL_STEPS)
    step = -current.precondition(current.gradient) / 2
    for passes in range(1, max_passes + 1):
        logger.info("Objective after %d passes: %.10g", passes, current.value)
        if (
            min(
                _dot(current.gradient, current.gradient) / 2,
                recent_values[0] - current.value,
            )
            <= tolerance * current.value
        ):
            return point
        trial = objective(point + step)
        if trial.value > current.value + _SUFFICIENT_DECREASE * _dot(
            current.gradient, step
        ):
            step = step / 2
            continue
        gradient_delta = trial.gradient - current.gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        point, current = point + step, trial
        recent_values.append(current.value)
        step = -_apply_inverse_hessian(current, history)
    raise ConvergenceError(
        f"The fit did not reach its tolerance of {tolerance:g} in {max_passes} passes"
    )


def _apply_inverse_hessian(current: ObjectiveEvaluation, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = current.gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction = direction - alphas[-1] * gradient_delta
    direction = current.precondition(direction)
    if history:
        _, gradient_delta, curvature = history[-1]
        direction = direction * (
            curvature / _dot(gradient_delta, current.precondition(gradient_delta))
        )
    for step, gradient_delta, curvature in history:
        direction = direction + step * (
            alphas.pop() - _dot(gradient_delta, direction) / curvature
        )
    return direction
