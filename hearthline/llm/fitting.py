"""Numerical optimisation helpers shared by the models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# Decay rate for both Adam moments (beta1 and beta2). Fast decay keeps steps large as gradients shrink in a short run.
_DECAY = 0.9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex ``objective`` with L-BFGS. The objective must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_inverse_hessian_times(gradient, history)
        if -gradient @ step < 1e-9:
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x, (value, gradient) = x + step, trial
    return x


def minimize_adam(
    parameters: list[np.ndarray],
    gradient_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly from ``rate`` to 0."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps) / (1 - _DECAY**step) ** 0.5
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += (1 - _DECAY) * (gradient - m)
            v += (1 - _DECAY) * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _inverse_hessian_times(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the approximate inverse Hessian to ``gradient`` by two-loop recursion over (step, gradient delta) pairs."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
