"""Newton's method for L2-regularised losses where each derivative evaluation takes a pass over the data.

The objective is ``|w|^2 / 2 + C * loss(w)``, with the intercept included in the weights. MLlib does not
regularise the intercept, so it converges to a different optimum. It also needs several times as many passes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from riskloom.errors import FitError

MAX_PASSES = 1000

# Convergence is quadratic: the error after a Newton step is roughly the square of the step size.
_STEP_TOLERANCE = 1e-5


class Derivatives(Protocol):
    """The loss, gradient and Newton system solver at a given weight vector."""

    loss: float
    gradient: np.ndarray

    def solve(self, c_value: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(I + C * Hessian) x = rhs`` for ``x``."""


@dataclass(frozen=True)
class DenseDerivatives:
    """Derivatives with the full Hessian held in memory."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray, num_weights: int) -> "DenseDerivatives":
        """Unpack a flat array that concatenates the loss, gradient and Hessian."""
        return cls(
            packed[0],
            packed[1 : 1 + num_weights],
            packed[1 + num_weights :].reshape(num_weights, num_weights),
        )

    def solve(self, c_value: float, rhs: np.ndarray) -> np.ndarray:
        return np.linalg.solve(np.eye(len(rhs)) + c_value * self.hessian, rhs)


@dataclass(frozen=True)
class ImplicitDerivatives:
    """Derivatives whose Hessian is too large to build; each Hessian-vector product takes a pass over the data."""

    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    hessian_times: Callable[[np.ndarray], np.ndarray]

    def solve(self, c_value: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the Newton system by conjugate gradients with a diagonal (Jacobi) preconditioner."""
        preconditioner = 1 + c_value * self.diagonal
        solution, residual = np.zeros_like(rhs), rhs
        direction = residual / preconditioner
        initial_norm_sq = norm_sq = residual @ direction
        while norm_sq > 1e-6 * initial_norm_sq:
            matvec = direction + c_value * self.hessian_times(direction)
            step_size = norm_sq / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            previous_norm_sq = norm_sq
            norm_sq = residual @ (residual / preconditioner)
            direction = (
                residual / preconditioner + norm_sq / previous_norm_sq * direction
            )
        return solution


def minimize(
    compute_derivatives: Callable[[list[int], np.ndarray], Sequence[Derivatives]],
    c_values: Sequence[float],
    num_weights: int,
) -> np.ndarray:
    """Return the optimal weights of several fits, one row per fit.

    ``compute_derivatives(fit_indices, weights)`` is called once per pass with all unconverged fits.
    """
    weights = np.zeros((len(c_values), num_weights))
    steps = np.zeros_like(weights)
    objectives = np.full(len(c_values), np.inf)
    unconverged = list(range(len(c_values)))
    for _ in range(MAX_PASSES):
        if not unconverged:
            return weights + steps
        trial_weights = weights + steps
        fit_indices, unconverged = unconverged, []
        for i, derivatives in zip(
            fit_indices, compute_derivatives(fit_indices, trial_weights[fit_indices])
        ):
            objective = (
                trial_weights[i] @ trial_weights[i] / 2 + c_values[i] * derivatives.loss
            )
            if not np.isfinite(objective):
                raise FitError(
                    "the loss is not finite; some feature is too large to work with"
                )
            # The tolerance covers floating-point error from summing over a very large number of rows.
            if objective > objectives[i] * (1 + 1e-12):
                steps[i] /= 2
            else:
                weights[i], objectives[i] = trial_weights[i], objective
                steps[i] = -derivatives.solve(
                    c_values[i], trial_weights[i] + c_values[i] * derivatives.gradient
                )
            if np.abs(steps[i]).max() > _STEP_TOLERANCE:
                unconverged.append(i)
    raise FitError(f"the fit did not converge in {MAX_PASSES} passes")
