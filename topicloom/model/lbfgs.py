"""Vector-free L-BFGS for convex objectives whose vectors are never collected to the driver.

The search direction is a linear combination of the stored steps, their gradient differences and
the latest gradient, together called the basis. Its coefficients depend only on the inner products
of the basis vectors (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014).
"""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

_HISTORY_SIZE = 10
# Armijo condition: a step must achieve this fraction of the decrease its initial slope predicts.
_ARMIJO_C1 = 1e-4
# Gradient norms at or below this threshold are treated as zero.
_FLAT_TOLERANCE = 1e-8


class Point(NamedTuple):
    """An iterate: the folder that stores its vector and gradient, and its loss."""

    folder: str
    loss: float


class Objective(Protocol):
    # Relative rounding error of the loss.
    precision: float

    def start(self) -> Point:
        """Return the initial point."""

    def differentiate(self, path: Sequence[Point]) -> np.ndarray:
        """Store the latest gradient and return the Gram matrix rows at ``latest_basis_indices``."""

    def move(self, path: Sequence[Point], coefficients: np.ndarray) -> Point:
        """Return the latest point plus a linear combination of the basis vectors."""

    def release(self, point: Point) -> None:
        """Free the storage of a point that is no longer needed."""


def minimise(
    objective: Objective, max_iterations: int | None, tolerance: float
) -> tuple[Point, list[float]]:
    """Return the final point and strictly decreasing loss history, including the initial loss."""
    path = [objective.start()]
    losses, gram = [path[0].loss], np.empty((0, 0))
    while len(losses) - 1 != max_iterations:
        gram = _update_inner_products(gram, objective.differentiate(path))
        if np.sqrt(gram[-1, -1]) <= max(tolerance * losses[-1], _FLAT_TOLERANCE):
            break
        if (next_point := _line_search(objective, path, gram)) is None:
            break
        path.append(next_point)
        losses.append(next_point.loss)
        if len(path) > _HISTORY_SIZE + 1:
            objective.release(path.pop(0))
            if path[0].loss - next_point.loss <= tolerance * next_point.loss:
                break
    return path[-1], losses


def latest_basis_indices(size: int) -> list[int]:
    """Return the basis indices of the latest step, gradient difference and gradient."""
    return [size // 2 - 1, size - 2, size - 1] if size > 1 else [0]


def _update_inner_products(
    prev_gram: np.ndarray, latest_rows: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of the basis, reusing ``prev_gram`` entries for the older vectors."""
    size = latest_rows.shape[1]
    retained = np.arange(1 - size // 2, 0)
    old_idx = np.concatenate(
        [retained + len(prev_gram) // 2, retained + len(prev_gram) - 1]
    )
    new_idx = np.delete(np.arange(size), latest_idx := latest_basis_indices(size))
    gram = np.empty((size, size))
    gram[np.ix_(new_idx, new_idx)] = prev_gram[np.ix_(old_idx, old_idx)]
    gram[latest_idx], gram[:, latest_idx] = latest_rows, latest_rows.T
    return gram


def _line_search(
    objective: Objective, path: Sequence[Point], gram: np.ndarray
) -> Point | None:
    """Backtrack until the Armijo condition holds, or return None if only rounding error remains."""
    direction = _compute_search_direction(gram)
    loss = path[-1].loss
    step_size = 1.0
    while (
        predicted := -step_size * (direction @ gram[-1])
    ) > objective.precision * max(loss, 1):
        trial = objective.move(path, step_size * direction)
        decrease = loss - trial.loss
        if decrease >= _ARMIJO_C1 * predicted:
            return trial
        objective.release(trial)
        # Shrink the step by quadratic interpolation, clamping the factor to [0.1, 0.5].
        step_size *= min(0.5, max(0.1, predicted / (2 * (predicted - decrease))))
    return None


def _compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion on basis coefficients rather than on full vectors."""
    num_pairs = len(gram) // 2
    pairs = [
        (s_idx, num_pairs + s_idx)
        for s_idx in range(num_pairs)
        if gram[s_idx, num_pairs + s_idx] > 0
    ]
    direction = np.zeros(len(gram))
    direction[-1] = -1
    if not pairs:
        return direction / np.sqrt(gram[-1, -1])
    alphas = {}
    for s_idx, y_idx in reversed(pairs):
        alphas[s_idx] = direction @ gram[s_idx] / gram[s_idx, y_idx]
        direction[y_idx] -= alphas[s_idx]
    s_idx, y_idx = pairs[-1]
    direction *= gram[s_idx, y_idx] / gram[y_idx, y_idx]
    for s_idx, y_idx in pairs:
        direction[s_idx] += alphas[s_idx] - direction @ gram[y_idx] / gram[s_idx, y_idx]
    return direction
