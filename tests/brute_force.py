"""Slow, row-level reference implementations of the estimators, following their definitions."""

from itertools import combinations

import numpy as np
import pandas as pd


def fit_count_regression(x: np.ndarray, y: np.ndarray, dispersion: float) -> np.ndarray:
    """Fit log-link coefficients by damped Fisher scoring, iterating well past convergence."""
    coefficients = np.linalg.lstsq(x, np.log(y + 0.5))[0]
    for _ in range(400):
        mean = np.exp(x @ coefficients)
        sqrt_weight = np.sqrt(mean / (1 + dispersion * mean))
        step = np.linalg.lstsq(
            x * sqrt_weight[:, None], sqrt_weight * (y - mean) / mean
        )[0]
        coefficients += step / 2
    return coefficients


def fit_did_regression(panel: pd.DataFrame, treated_zones, event_time) -> dict:
    """Fit a difference-in-differences OLS model with HC3 errors on the unaggregated panel."""
    panel = panel.sort_values(["pickup_zone", "pickup_hour"])
    hours = panel.pickup_hour.dt
    treated = panel.pickup_zone.isin(treated_zones)
    post = panel.pickup_hour >= pd.Timestamp(event_time)
    indicators = {
        "intercept": True,
        "treated": treated,
        "post": post,
        "treated_post": treated & post,
    }
    design = pd.concat(
        [
            pd.DataFrame(indicators),
            pd.get_dummies(hours.hour, prefix="hour", drop_first=True),
            pd.get_dummies(hours.weekday, prefix="weekday", drop_first=True),
        ],
        axis=1,
    )
    x = design.to_numpy(float)
    y = panel.demand_count.to_numpy(float)
    x_pinv = np.linalg.pinv(x, rcond=1e-10)
    residuals = y - x @ (x_pinv @ y)
    leverage = np.einsum("ij,ji->i", x, x_pinv)
    rank = np.linalg.matrix_rank(x)
    nans = np.full(x.shape[1], np.nan)
    is_full_rank = rank == x.shape[1]
    has_std_errors = is_full_rank and leverage.max() < 1 - 1e-9
    std_errors = (
        np.sqrt(x_pinv**2 @ (residuals / (1 - leverage)) ** 2)
        if has_std_errors
        else nans
    )
    covariance = (
        x_pinv * (residuals / (1 - leverage)) ** 2 @ x_pinv.T
        if has_std_errors
        else None
    )
    return {
        "estimate": pd.Series(x_pinv @ y if is_full_rank else nans, design.columns),
        "std_error": pd.Series(std_errors, design.columns),
        "covariance": covariance,
        "residuals": residuals,
        "rank": rank,
        "r_squared": 1 - residuals.var() / y.var(),
    }


def solve_simplex_weights(donors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Search all donor subsets for the best feasible weights, breaking ties by minimum norm."""
    n = donors.shape[1]
    candidates = []
    for size in range(1, n + 1):
        for subset in map(list, combinations(range(n), size)):
            centroid = donors[:, subset].mean(axis=1)
            deviations = donors[:, subset] - centroid[:, None]
            weights = np.zeros(n)
            weights[subset] = 1 / size
            if np.abs(deviations).max() > 1e-9:
                weights[subset] += np.linalg.pinv(deviations, rcond=1e-11) @ (
                    target - centroid
                )
            if weights.min() > -1e-10:
                candidates.append((np.sum((donors @ weights - target) ** 2), weights))
    min_loss = min(loss for loss, _ in candidates)
    best_weights = [
        weights
        for loss, weights in candidates
        if loss <= min_loss * (1 + 1e-12) + 1e-14
    ]
    return min(best_weights, key=lambda weights: weights @ weights)


def find_min_inertia(points: np.ndarray, k: int, n_init: int = 300) -> float:
    """Return the lowest within-cluster sum of squares over ``n_init`` runs of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                (centroids, rng.choice(points, p=min_distances / min_distances.sum()))
            )
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        min_inertia = min(min_inertia, distances.min(axis=1).sum())
    return min_inertia


def arima_errors(
    values: np.ndarray, ar1: float, ar2: float, ma1: float, ma2: float
) -> np.ndarray:
    """Return ARIMA(2,1,2) one-step forecast errors, with all presample terms set to 0."""
    diffs = [0.0, 0.0, *np.diff(values)]
    errors = [0.0, 0.0]
    for t in range(2, len(diffs)):
        predicted = (
            ar1 * diffs[t - 1]
            + ar2 * diffs[t - 2]
            + ma1 * errors[-1]
            + ma2 * errors[-2]
        )
        errors.append(diffs[t] - predicted)
    return np.array(errors[2:])


def is_within_rank_error(
    sorted_values: np.ndarray, value: float, quantile: float, rank_error: float
) -> bool:
    """Return whether the rank of ``value`` is within ``rank_error`` of the target quantile."""
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    tolerance = rank_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )
