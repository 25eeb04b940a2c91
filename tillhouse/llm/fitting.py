"""Loss minimisation for small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 12
_ARMIJO_CONSTANT = 1e-4
_MIN_STEP_SIZE = 1e-12


def minimise(
    loss_fn: LossFunction,
    num_weights: int,
    max_iterations: int = 80,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the weights that minimise a convex loss by L-BFGS. `loss_fn` returns (loss, gradient)."""
    weights = np.zeros(num_weights)
    loss, gradient = loss_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_fn(weights + step))[
            0
        ] > loss + _ARMIJO_CONSTANT * gradient @ step:
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return weights
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        weights, (loss, gradient) = weights + step, trial
        if improvement <= tolerance * abs(loss):
            break
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
