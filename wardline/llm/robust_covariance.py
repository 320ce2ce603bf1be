"""Minimum covariance determinant (MCD) estimation for one block of points.

Concentration steps follow Rousseeuw and Van Driessen (1999). As in Boudt et al. (2020), the identity
is added to every covariance, so a statistic that is constant in most rows cannot make it singular.
"""

import functools

import numpy as np

from wardline.llm import chi_square

_REWEIGHTING_COVERAGE = 0.975


def find_inliers(points: np.ndarray) -> np.ndarray:
    """Return a mask of the points in the MCD tolerance ellipsoid. The MCD support is always included."""
    support = find_mcd_support(points)
    dimensions = points.shape[1]
    scatter = _scatter_matrix(
        points[support], _consistency_factor(len(support) / len(points), dimensions)
    )
    is_inlier = _squared_distances(
        points, points[support].mean(axis=0), scatter
    ) <= _cutoff(dimensions)
    is_inlier[support] = True
    return is_inlier


def find_mcd_support(points: np.ndarray) -> np.ndarray:
    """Return the indices of the subset (just over half) with the lowest determinant across initialisations."""
    num_points, dimensions = points.shape
    size = min(num_points, (num_points + dimensions + 1) // 2)
    abs_deviations = np.abs(points - np.median(points, axis=0))
    initial_distances = (
        (abs_deviations**2).sum(axis=1),
        (abs_deviations / (1 + np.median(abs_deviations, axis=0))).max(axis=1),
        _squared_distances(points, points.mean(axis=0), _scatter_matrix(points)),
    )
    return min(
        (
            _run_concentration_steps(points, distances, size)
            for distances in initial_distances
        ),
        key=lambda fit: fit[0],
    )[1]


def _run_concentration_steps(
    points: np.ndarray, distances: np.ndarray, size: int
) -> tuple[float, np.ndarray]:
    """Refit on the nearest points until the determinant stops decreasing."""
    best_log_det, best_support = np.inf, None
    while True:
        support = np.sort(np.argsort(distances, kind="stable")[:size])
        scatter = _scatter_matrix(points[support])
        log_det = np.linalg.slogdet(scatter).logabsdet
        if log_det >= best_log_det:
            return best_log_det, best_support
        best_log_det, best_support = log_det, support
        distances = _squared_distances(points, points[support].mean(axis=0), scatter)


def _scatter_matrix(points: np.ndarray, factor: float = 1.0) -> np.ndarray:
    centred = points - points.mean(axis=0)
    return factor * centred.T @ centred / len(points) + np.eye(points.shape[1])


def _squared_distances(
    points: np.ndarray, centre: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    centred = points - centre
    return (centred @ np.linalg.inv(scatter) * centred).sum(axis=1)


@functools.lru_cache(maxsize=4096)
def _consistency_factor(share: float, dimensions: int) -> float:
    """Return the correction for a Gaussian covariance estimated from only the central `share` of the data."""
    return share / chi_square.cdf(
        chi_square.quantile(share, dimensions), dimensions + 2
    )


@functools.cache
def _cutoff(dimensions: int) -> float:
    return chi_square.quantile(_REWEIGHTING_COVERAGE, dimensions)
