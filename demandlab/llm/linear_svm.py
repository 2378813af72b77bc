"""A linear support vector machine on sparse rows, with Platt scaling to calibrate its margins."""

from collections.abc import Sequence

import numpy as np

# The column indices and values of a row's non-zero entries.
SparseRow = tuple[np.ndarray, np.ndarray]

_MAX_EPOCHS = 200
_TOLERANCE = 0.05
_NEWTON_STEPS = 50


def fit_hinge(
    rows: Sequence[SparseRow], signs: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Fit the weights that minimise |w|^2 / 2 + cost * sum(max(0, 1 - sign * w.x)).

    Uses dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, 2008): each step
    solves exactly for one row's dual variable. Shrinking removes rows far from the margin from the
    active set until the others converge, then rechecks them. Every row needs a non-zero entry.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros(n_features)
    alphas = np.zeros(len(rows))
    squared_norms = [float(values @ values) for _, values in rows]
    active = list(range(len(rows)))
    for _ in range(_MAX_EPOCHS):
        visited = rng.permutation(active).tolist()
        active = []
        max_violation = 0.0
        for i in visited:
            columns, values = rows[i]
            gradient = signs[i] * (weights[columns] @ values) - 1
            new_alpha = min(max(alphas[i] - gradient / squared_norms[i], 0.0), cost)
            if new_alpha != alphas[i]:
                weights[columns] += (new_alpha - alphas[i]) * signs[i] * values
                alphas[i], max_violation = new_alpha, max(max_violation, abs(gradient))
            elif abs(gradient) > 4 * _TOLERANCE:
                continue
            active.append(i)
        if max_violation < _TOLERANCE:
            if len(visited) == len(rows):
                break
            active = list(range(len(rows)))
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept from margins to log odds, with smoothed targets (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return float(
            np.sum(np.logaddexp(0, design @ coefs) - targets * (design @ coefs))
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - probs))[0]
        coefs = min(
            (coefs + step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)), key=loss
        )
    return float(coefs[0]), float(coefs[1])
