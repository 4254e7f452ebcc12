"""Shared training utilities: bounded sampling and a small L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

SAMPLE_HASH_RANGE = 1 << 52
LBFGS_HISTORY_SIZE = 12
MIN_STEP_SIZE = 1e-12

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, selected and ordered by hash so partitioning has no effect."""
    row_hash = pmod(xxhash64(*df.columns), SAMPLE_HASH_RANGE)
    fraction = min(1.0, max_rows / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * SAMPLE_HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-9
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS. The objective must be bounded below and return its value and gradient.

    Runs until a step's relative improvement is at most ``tolerance``; there is no iteration limit.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        direction = _descent_direction(gradient, history)
        step = 1.0
        while (
            not (trial := objective(x + step * direction))[0]
            <= value + 1e-4 * step * gradient @ direction
        ):
            if (step := step / 2) < MIN_STEP_SIZE:
                return x
        delta_x = step * direction
        delta_grad = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + delta_x, trial
        if improvement <= tolerance * max(abs(value), 1.0):
            return x
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        else:
            history.clear()


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction from the stored position and gradient deltas (two-loop recursion)."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction = direction - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction = direction + delta_x * (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        )
    return direction
