"""Outlier-robust covariance estimation using the minimum covariance determinant (MCD).

Follows Rousseeuw and Van Driessen (1999): concentration steps from several initial subsets, a
consistency correction for the normal distribution, and one reweighting step. A variance floor keeps
the estimate nonsingular when most points share a feature value, as with counts of rare events.
"""

from statistics import NormalDist

import numpy as np

RANDOM_STARTS = 8
MAX_STEPS = 30


def chi_squared_quantile(upper_tail: float, dof: int) -> float:
    """Return the upper-tail chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance - NormalDist().inv_cdf(upper_tail) * variance**0.5) ** 3


def squared_mahalanobis_distances(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Return the squared Mahalanobis distance of each point."""
    deviations = points - center
    return np.einsum("ij,ij->i", deviations @ np.linalg.inv(covariance), deviations)


def fit_robust_covariance(
    points: np.ndarray, std_floor: np.ndarray, support: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a robust center and covariance, assuming an inlier fraction of at least `support`.

    `std_floor` holds one standard deviation per feature, whose square is added to its variance.
    """
    n_features = points.shape[1]
    center, covariance = _mean_and_covariance(
        points[find_min_determinant_subset(points, std_floor, support)], std_floor
    )
    distances = squared_mahalanobis_distances(points, center, covariance)
    consistency_factor = max(
        np.median(distances) / chi_squared_quantile(0.5, n_features), 1
    )
    is_inlier = distances <= consistency_factor * chi_squared_quantile(
        0.025, n_features
    )
    return _mean_and_covariance(points[is_inlier], std_floor)


def find_min_determinant_subset(
    points: np.ndarray, std_floor: np.ndarray, support: float
) -> np.ndarray:
    """Return the indices of the subset with the smallest covariance determinant found.

    `support` is the fraction of the points to include in the subset.
    """
    (n_samples, n_features), rng = points.shape, np.random.default_rng(0)
    size = int(np.ceil(support * n_samples))
    distances_to_median = np.square(
        (points - np.median(points, axis=0)) / std_floor
    ).sum(axis=1)
    initial_subsets = [np.argpartition(distances_to_median, size - 1)[:size]]
    initial_subsets += list(
        rng.integers(n_samples, size=(RANDOM_STARTS, n_features + 1))
    )
    candidates = (
        _run_concentration_steps(points, subset, size, std_floor, steps=2)
        for subset in initial_subsets
    )
    _, best_subset = min(candidates, key=lambda result: result[0])
    return _run_concentration_steps(points, best_subset, size, std_floor, MAX_STEPS)[1]


def _run_concentration_steps(
    points: np.ndarray, subset: np.ndarray, size: int, std_floor: np.ndarray, steps: int
) -> tuple[float, np.ndarray]:
    """Refit on the `size` nearest points until the determinant converges, at most `steps` times."""
    moments = _mean_and_covariance(points[subset], std_floor)
    log_det = np.inf
    for _ in range(steps):
        subset = np.argpartition(
            squared_mahalanobis_distances(points, *moments), size - 1
        )[:size]
        moments = _mean_and_covariance(points[subset], std_floor)
        prev_log_det = log_det
        log_det = np.linalg.slogdet(moments[1])[1]
        if prev_log_det - log_det < 1e-6:
            break
    return log_det, subset


def _mean_and_covariance(
    points: np.ndarray, std_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    center = points.mean(axis=0)
    deviations = points - center
    return center, deviations.T @ deviations / len(points) + np.diag(std_floor**2)
