"""Full-covariance Gaussian mixtures, fitted by expectation-maximisation (EM) in shared passes.

A component's log density is linear in a point's polynomial features up to degree two, and its
sufficient statistics are weighted sums of the same features. Each pass therefore needs two matrix
products per task, regardless of the number of mixtures. MLlib's estimator supports neither multiple
starts nor the variance floor that the mostly-zero postage and return features need.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, exp

from buyerlens.arrays import iter_row_slices
from buyerlens.clustering.kmeans import seed_centroids
from buyerlens.clustering.points import PointSet
from buyerlens.functions.geometry import affine, array_argmin
from buyerlens.model import TrainingSettings
from buyerlens.schema import CUSTOMER_ID

STARTS = 5
MAX_ITERATIONS = 500
# A start has converged when its log-likelihood per point changes by less than this in an iteration.
TOLERANCE = 1e-3
VARIANCE_FLOOR = 1e-6

# Clip log odds at this lower bound to avoid slow arithmetic on denormal numbers.
_MIN_LOG_ODDS = -80.0


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters and the total log-likelihood under those exact parameters."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    converged: bool = False

    @property
    def parameter_count(self) -> int:
        """The number of free parameters."""
        n_components, n_features = self.means.shape
        return n_components * (n_features + 1) * (n_features + 2) // 2 - 1

    def aic(self) -> float:
        """Return the Akaike information criterion."""
        return 2 * self.parameter_count - 2 * self.log_likelihood

    def bic(self, points: int) -> float:
        """Return the Bayesian information criterion for a sample of size ``points``."""
        return self.parameter_count * math.log(points) - 2 * self.log_likelihood

    def log_peaks(self) -> np.ndarray:
        """Return ``log(weight * density)`` for each component, evaluated at its mean."""
        return (
            np.log(self.weights)
            - np.linalg.slogdet(2 * math.pi * self.covariances)[1] / 2
        )

    def coefficients(self) -> np.ndarray:
        """Return the polynomial coefficients of each component's ``log(weight * density)``."""
        n_components, n_features = self.means.shape
        identities = np.broadcast_to(
            np.eye(n_features), (n_components, n_features, n_features)
        )
        centring = np.concatenate([-self.means[:, :, None], identities], axis=2)
        quad_forms = -(centring.mT @ np.linalg.solve(self.covariances, centring)) / 2
        quad_forms[:, 0, 0] += self.log_peaks()
        rows, columns = np.triu_indices(n_features + 1)
        return (
            np.where(rows == columns, 0.5, 1)
            * (quad_forms + quad_forms.mT)[:, rows, columns]
        )

    def label(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the index of each point's most likely component."""
        return (self.coefficients() @ _expand_quadratic_features(points)).argmax(axis=0)


def fit_mixtures(
    points: PointSet,
    requests: Sequence[TrainingSettings],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Mixture]:
    """Run EM from each k-means start and return the highest-likelihood mixture per request."""
    initial_mixtures = [
        _init_from_centroids(start)
        for settings in requests
        for start in seed_centroids(points, settings)
    ]
    candidates = dict(
        enumerate(updated for _, updated in _run_em_iteration(points, initial_mixtures))
    )
    mixtures = list(candidates.values())
    for _ in range(max_iterations):
        results = _run_em_iteration(points, list(candidates.values()))
        pending = {}
        for (start, candidate), (log_likelihood, updated) in zip(
            candidates.items(), results
        ):
            converged = (
                abs(log_likelihood - mixtures[start].log_likelihood)
                < TOLERANCE * points.size
            )
            mixtures[start] = replace(
                candidate, log_likelihood=log_likelihood, converged=converged
            )
            if not converged:
                pending[start] = updated
        candidates = pending
        if not candidates:
            break
    mixture_iter = iter(mixtures)
    return [
        max(
            islice(mixture_iter, settings.starts),
            key=lambda mixture: mixture.log_likelihood,
        )
        for settings in requests
    ]


def predict_memberships(matrix: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each customer's most likely component and per-component posterior probabilities."""
    features = [name for name in matrix.columns if name != CUSTOMER_ID]
    whitening_matrices = np.linalg.inv(np.linalg.cholesky(mixture.covariances))
    costs = {}
    for i, (mean, whitening, log_peak) in enumerate(
        zip(mixture.means, np.tril(whitening_matrices), mixture.log_peaks())
    ):
        squared_terms = [
            F.pow(affine(features, axis, -axis @ mean), 2) for axis in whitening
        ]
        costs[f"cost_{i}"] = sum(squared_terms) / 2 - float(log_peak)
    min_cost = array_min(array(*costs))
    odds = [exp(min_cost - col(name)) for name in costs]
    return matrix.withColumns(costs).select(
        CUSTOMER_ID,
        array_argmin(array(*costs)).alias("cluster_no"),
        *[
            (odds_col / sum(odds)).alias(f"probability_{i}")
            for i, odds_col in enumerate(odds)
        ],
    )


def _init_from_centroids(centroids: np.ndarray) -> Mixture:
    """Build a mixture with near-zero variances, hard-assigning points to their nearest centroid."""
    n_components, n_features = centroids.shape
    covariances = np.tile(VARIANCE_FLOOR * np.eye(n_features), (n_components, 1, 1))
    return Mixture(np.full(n_components, 1 / n_components), centroids, covariances)


def _run_em_iteration(
    points: PointSet, mixtures: Sequence[Mixture]
) -> list[tuple[float, Mixture]]:
    """Compute each input mixture's log-likelihood and updated parameters in one pass."""
    spans = list(
        pairwise(np.cumsum([0, *(len(mixture.weights) for mixture in mixtures)]))
    )
    coefficients = np.vstack([mixture.coefficients() for mixture in mixtures])
    stats = points.total(
        partial(_compute_sufficient_statistics, coefficients=coefficients, spans=spans)
    )
    return [
        (
            float(stats[begin, -1]),
            _run_m_step(stats[begin:end, :-1], len(points.features)),
        )
        for begin, end in spans
    ]


def _compute_sufficient_statistics(
    points: np.ndarray, coefficients: np.ndarray, spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Sum the quadratic features for each component, weighted by posterior probability.

    Each span is one mixture's row range. Its first row holds the log-likelihood in an extra column.
    """
    stats = np.zeros((len(coefficients), coefficients.shape[1] + 1))
    for rows in iter_row_slices(len(points), coefficients.shape[1]):
        quadratic_features = _expand_quadratic_features(points[rows])
        posteriors = coefficients @ quadratic_features
        for begin, end in spans:
            posteriors[begin:end], log_likelihood = _compute_posteriors(
                posteriors[begin:end]
            )
            stats[begin, -1] += log_likelihood
        stats[:, :-1] += posteriors @ quadratic_features.T
    return stats


def _compute_posteriors(log_densities: np.ndarray) -> tuple[np.ndarray, float]:
    """Return posteriors and log-likelihood from log densities of shape (components, points)."""
    max_log_density = log_densities.max(axis=0)
    # The odds are at most 1, so single precision is enough and makes exp several times faster.
    odds = np.exp(
        np.maximum(log_densities - max_log_density, _MIN_LOG_ODDS, dtype=np.float32)
    )
    evidence = odds.sum(axis=0)
    return odds / evidence, max_log_density.sum() + np.log(evidence).sum(
        dtype=np.float64
    )


def _run_m_step(stats: np.ndarray, n_features: int) -> Mixture:
    """Estimate the mixture parameters from each component's sufficient statistics."""
    sizes = stats[:, 0]
    rows, columns = np.triu_indices(n_features + 1)
    raw_moments = np.empty((len(stats), n_features + 1, n_features + 1))
    raw_moments[:, rows, columns] = raw_moments[:, columns, rows] = (
        stats / sizes[:, None]
    )
    means = raw_moments[:, 0, 1:]
    covariances = raw_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    return Mixture(
        sizes / sizes.sum(), means, covariances + VARIANCE_FLOOR * np.eye(n_features)
    )


def _expand_quadratic_features(points: np.ndarray) -> np.ndarray:
    """Return the constant, linear and quadratic terms, with one column per point."""
    augmented = np.vstack([np.ones(len(points)), np.ascontiguousarray(points.T)])
    return np.concatenate(
        [factor * augmented[i:] for i, factor in enumerate(augmented)]
    )
