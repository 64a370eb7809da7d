"""Numerical optimization helpers for fitting small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    objective: Objective,
    initial_weights: np.ndarray,
    max_iter: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns a loss and its gradient."""
    weights = initial_weights
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            return weights
        weights = weights + step
        if loss - new_loss <= tolerance * abs(loss):
            return weights
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
