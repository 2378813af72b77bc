"""Find the convex combination of donor series that best fits a target series."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-11
# Singular values below this fraction of the largest are treated as rounding error.
_RANK_CUTOFF = 1e-12
_MAX_NEWTON_STEPS = 500


class SimplexFit(NamedTuple):
    """Best-fit weights. If not ``converged``, they may not be the minimum-norm solution."""

    weights: np.ndarray
    converged: bool


def qr_compress(series: np.ndarray) -> np.ndarray:
    """Reduce the matrix to no more rows than columns, preserving norms of linear combinations.

    Uses the R factor of a QR decomposition, which preserves all inner products without squaring
    the condition number. Duplicate series remain bitwise identical, so ties are preserved.
    """
    if len(series) <= series.shape[1]:
        return series
    seen: dict[bytes, int] = {}
    first_indices = [
        seen.setdefault(column.tobytes(), i) for i, column in enumerate(series.T)
    ]
    unique_indices, inverse_indices = np.unique(first_indices, return_inverse=True)
    return np.linalg.qr(series[:, unique_indices], mode="r")[:, inverse_indices]


def _solve_affine_min_norm(points: np.ndarray) -> np.ndarray:
    """Return weights (any sign, summing to 1) of the columns' minimum-norm affine combination."""
    other_weights = np.linalg.lstsq(points[:, 1:] - points[:, :1], -points[:, 0])[0]
    return np.concatenate(([1 - other_weights.sum()], other_weights))


def _solve_convex_min_norm(diffs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return weights of the minimum-norm point in the columns' convex hull (Wolfe, 1976)."""
    active = np.array([norms.argmin()])
    weights = np.ones(1)
    prev_sq_norm = np.inf
    while True:
        point = diffs[:, active] @ weights
        violations = point @ point - point @ diffs
        candidate = violations.argmax()
        if (
            point @ point >= prev_sq_norm
            or violations[candidate] <= 0
            or candidate in active
        ):
            return np.bincount(active, weights, diffs.shape[1])
        prev_sq_norm = point @ point
        active = np.append(active, candidate)
        weights = np.append(weights, 0)
        while (affine := _solve_affine_min_norm(diffs[:, active])).min() < 0:
            steps = np.full(len(active), np.inf)
            steps[affine < 0] = weights[affine < 0] / (weights - affine)[affine < 0]
            weights = np.maximum(weights + steps.min() * (affine - weights), 0)
            active = np.delete(active, steps.argmin())
            weights = np.delete(weights, steps.argmin())
        weights = affine


def _solve_least_norm(
    constraints: np.ndarray, rhs: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Solve the constraints to full precision for minimum-norm weights on ``active`` columns."""
    weights = np.zeros(len(active))
    weights[active] = np.linalg.lstsq(constraints[:, active], rhs, _RANK_CUTOFF)[0]
    return (
        weights
        if weights.min() >= 0
        else _solve_least_norm(constraints, rhs, weights > 0)
    )


def _find_min_norm_weights(diffs: np.ndarray, weights: np.ndarray) -> np.ndarray | None:
    """Return the minimum-norm simplex weights that give the same fitted series as ``weights``.

    The solution is the positive part of a vector in the constraints' row space, found by damped
    Newton steps on the dual (Mangasarian, 2004). Returns None if rounding prevents convergence.
    """
    constraints = np.vstack((diffs, np.ones(len(weights))))
    _, singular_values, basis = np.linalg.svd(constraints, full_matrices=False)
    basis = basis[singular_values > _RANK_CUTOFF * singular_values[0]]
    if len(basis) == len(weights):
        return weights
    rhs = basis @ weights

    def compute_residual(dual: np.ndarray) -> np.ndarray:
        return rhs - basis @ np.maximum(dual @ basis, 0)

    multipliers, damping = rhs, 1e-2
    for _ in range(_MAX_NEWTON_STEPS):
        residual = compute_residual(multipliers)
        if np.abs(residual).max() < 1e-14 * (1 + np.linalg.norm(multipliers)):
            return _solve_least_norm(
                constraints, constraints @ weights, multipliers @ basis > 0
            )
        active = basis[:, multipliers @ basis > 0]
        step = np.linalg.solve(
            active @ active.T + damping * np.eye(len(basis)), residual
        )
        while compute_residual(multipliers + step) @ step < -0.1 * abs(residual @ step):
            step, damping = step / 2, damping * 2
        multipliers = multipliers + step
        damping = max(damping / 10, 1e-14)
    return None


def fit_simplex_weights(donors: np.ndarray, target: np.ndarray) -> SimplexFit:
    """Fit non-negative weights that sum to 1 and minimise ``|donors @ weights - target|``.

    If there are ties, as with duplicate donors or more donors than hours, pick the minimum norm.
    """
    diffs = donors - target[:, None]
    norms = np.sqrt(np.einsum("ij,ij->j", diffs, diffs))
    weights = _solve_convex_min_norm(diffs, norms)
    point = diffs @ weights
    # Only donors on the same face of the hull as the nearest point can have non-zero weight.
    tolerance = _TOLERANCE * (norms @ weights) * np.maximum(norms, norms @ weights)
    is_tied = (point @ diffs - point @ point <= tolerance) | (weights > 0)
    min_norm_weights = _find_min_norm_weights(diffs[:, is_tied], weights[is_tied])
    if min_norm_weights is not None:
        weights[is_tied] = min_norm_weights
    return SimplexFit(weights / weights.sum(), min_norm_weights is not None)
