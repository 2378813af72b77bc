"""Least squares from grouped aggregates, for designs with few columns and any number of rows."""

import math
from dataclasses import dataclass

import numpy as np

# A column is collinear if earlier ones leave at most this share of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-11
_FULL_LEVERAGE_THRESHOLD = 1 - 1e-9
# A residual sum of squares below this share of the label's sum of squares is rounding error.
_PERFECT_FIT_TOLERANCE = 1e-20
_MIN_P_VALUE = 1e-12


def two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value for a z-score, rounding negligible values to 0."""
    p_value = math.erfc(abs(z) / math.sqrt(2))
    return p_value if p_value >= _MIN_P_VALUE else 0.0


def find_independent_columns(gram: np.ndarray) -> list[int]:
    """Return indices of columns linearly independent of earlier ones, given their Gram matrix."""
    residual_gram = gram.astype(float)
    independent_cols = []
    for index in range(len(gram)):
        pivot = residual_gram[index, index]
        if pivot > _COLLINEARITY_TOLERANCE * gram[index, index]:
            independent_cols.append(index)
            residual_gram -= np.outer(
                residual_gram[index], residual_gram[index] / pivot
            )
    return independent_cols


@dataclass(frozen=True)
class LeastSquaresFit:
    """An ordinary least squares fit. Columns collinear with earlier ones get coefficient 0."""

    coefficients: np.ndarray
    # HC3 covariance; None if the coefficients are not unique or any row has leverage 1.
    covariance: np.ndarray | None
    rank: int
    n_obs: int
    residual_squares: float
    total_squares: float

    @property
    def std_errors(self) -> np.ndarray | None:
        """Robust standard errors of the coefficients, or None if the covariance is undefined."""
        return None if self.covariance is None else np.sqrt(np.diag(self.covariance))

    def joint_f(self) -> float | None:
        """Return the Wald F-statistic for all coefficients but the first being zero, if defined."""
        if self.covariance is None:
            return None
        slopes = self.coefficients[1:]
        covariance = self.covariance[1:, 1:]
        if np.linalg.matrix_rank(covariance, hermitian=True) < len(slopes):
            return None
        return float(slopes @ np.linalg.solve(covariance, slopes)) / len(slopes)

    @property
    def is_unique(self) -> bool:
        """Whether the design has full column rank, so the solution is unique."""
        return self.rank == len(self.coefficients)

    @property
    def is_perfect(self) -> bool:
        """Whether all residuals are zero."""
        return self.residual_squares == 0

    @property
    def r_squared(self) -> float | None:
        """Centred R-squared, or None if the label is constant."""
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )


def fit_grouped_ols(
    design: np.ndarray, counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> LeastSquaresFit:
    """Fit OLS with HC3 standard errors (MacKinnon and White, 1985) from one design row per group.

    All rows in a group share the same fitted value and leverage, so each group's row count, label
    sum and label sum of squares are sufficient to reproduce the row-level result exactly.
    """
    independent_cols = find_independent_columns(design.T @ design)
    x = design[:, independent_cols]
    gram_inv = np.linalg.inv((x.T * counts) @ x)
    coefs = np.zeros(design.shape[1])
    means = sums / counts
    # Iterative refinement: the second pass corrects rounding error from very uneven group sizes.
    for _ in range(2):
        coefs[independent_cols] += gram_inv @ (
            x.T @ (counts * (means - design @ coefs))
        )

    within_ss = np.maximum(sum_squares - sums * means, 0)
    rss = within_ss + counts * (means - design @ coefs) ** 2
    if rss.sum() <= _PERFECT_FIT_TOLERANCE * sum_squares.sum():
        rss[:] = 0
    n_obs = int(counts.sum())
    tss = float(within_ss.sum() + counts @ (means - sums.sum() / max(n_obs, 1)) ** 2)

    influence = x @ gram_inv
    leverage = (influence * x).sum(axis=1)
    covariance = None
    if (
        len(independent_cols) == design.shape[1]
        and leverage.max() < _FULL_LEVERAGE_THRESHOLD
    ):
        covariance = influence.T * (rss / (1 - leverage) ** 2) @ influence
    return LeastSquaresFit(
        coefs, covariance, len(independent_cols), n_obs, float(rss.sum()), tss
    )
