"""Multi-start k-means that shares each data pass across all starts and cluster counts.

MLlib fits one start at a time, so fifty starts would need fifty times as many scans. Here Lloyd
iterations are batched across starts: one Spark job per iteration returns the per-cluster sums for
every start that has not yet converged.

Centroids are passed as one array of shape (starts, clusters, features). Starts with fewer clusters
are padded with NaN centroids, which are never assigned any points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from buyerlens.arrays import Moments, moments, nearest, iter_row_slices, squared_norms
from buyerlens.clustering.points import PointSet
from buyerlens.clustering.seeding import sample_initial_centroids
from buyerlens.model import TrainingSettings

# A start has converged when its total squared centroid shift in one iteration is at most this.
TOLERANCE = 1e-4
MAX_ITERATIONS = 300

_STARTS_PER_BATCH = 32
_SENTINEL_DISTANCE = 1e300
_SAME_POINT_TOLERANCE = 1e-12

# Maps padded centroids to the summed moments of each cluster in one pass over the data.
_ClusterSumsFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NearestCentroid:
    """A segmentation that assigns each point to its nearest centroid."""

    centroids: np.ndarray

    def label(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid."""
        return nearest(points, self.centroids)


@dataclass(frozen=True)
class KMeansFit(NearestCentroid):
    """Fitted centroids, with the size and inertia of each cluster."""

    sizes: np.ndarray
    cluster_inertias: np.ndarray
    iterations: int

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their nearest centroid."""
        return float(self.cluster_inertias.sum())


def fit_kmeans(
    points: PointSet, requests: Sequence[TrainingSettings]
) -> list[KMeansFit]:
    """Fit all starts and return the lowest-inertia fit for each request."""
    starts_by_request = [seed_centroids(points, settings) for settings in requests]
    # Deduplicate the starts, since identical initial centroids converge to the same fit.
    unique_starts = {
        _centroid_dedup_key(start): start
        for starts in starts_by_request
        for start in starts
    }
    fits = _run_lloyd(
        list(unique_starts.values()),
        _make_cluster_sums_fn(points),
        spares=points.cells.anchors,
    )
    fits_by_key = dict(zip(unique_starts, fits, strict=True))
    return [
        min(
            (fits_by_key[_centroid_dedup_key(start)] for start in starts),
            key=lambda fit: fit.inertia,
        )
        for starts in starts_by_request
    ]


def refit_kmeans(
    points: PointSet,
    centroids: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Warm-start from ``centroids``, keeping cluster numbers. Empty clusters are not relocated."""
    start = np.array(centroids, dtype=float)
    return _run_lloyd(
        [start], _make_cluster_sums_fn(points), max_iterations=max_iterations
    )[0]


def seed_centroids(points: PointSet, settings: TrainingSettings) -> list[np.ndarray]:
    """Return each start's centroids, best first, pre-fitted on the cells to save full passes."""
    cells = points.cells
    cluster_sums_fn = partial(_compute_cluster_sums, cells.means, cells.moments)
    fits = _run_lloyd(
        sample_initial_centroids(cells, settings), cluster_sums_fn, spares=cells.means
    )
    # Compare in single precision so tied starts keep their sampled order despite rounding errors.
    fits.sort(key=lambda fit: np.float32(fit.inertia))
    return [fit.centroids for fit in fits]


def _run_lloyd(
    starts: Sequence[np.ndarray],
    cluster_sums_fn: _ClusterSumsFn,
    spares: np.ndarray | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm on all starts at once. Move empty clusters to ``spares``, if given."""
    cluster_counts = np.array([len(start) for start in starts])
    is_used = np.arange(cluster_counts.max()) < cluster_counts[:, None]
    centroids = np.full((*is_used.shape, starts[0].shape[1]), np.nan)
    centroids[is_used] = np.concatenate(starts)

    iterations = np.zeros(len(starts), dtype=int)
    active = np.arange(len(starts))
    while active.size and iterations.max() < max_iterations:
        current = centroids[active]
        stats = Moments(cluster_sums_fn(current))
        is_empty = stats.sizes == 0
        updated = np.where(is_empty[:, :, None], current, stats.means)
        if spares is not None:
            for start, cluster in np.argwhere(is_used[active] & is_empty):
                _relocate_empty_clusters(
                    updated[start, : cluster_counts[active[start]]], cluster, spares
                )
        centroids[active] = updated
        iterations[active] += 1
        active = active[np.nansum((updated - current) ** 2, axis=(1, 2)) > TOLERANCE]

    stats = Moments(cluster_sums_fn(centroids))
    sizes = stats.sizes.astype(int)
    inertias = stats.squared_distances_to(centroids)
    return [
        KMeansFit(centroids[i, :k], sizes[i, :k], inertias[i, :k], int(iterations[i]))
        for i, k in enumerate(cluster_counts)
    ]


def _relocate_empty_clusters(
    centroids: np.ndarray, empty_index: int, spares: np.ndarray
) -> None:
    """Move an empty cluster's centroid to the spare point farthest from its nearest centroid."""
    squared_distances = squared_norms(spares - centroids[nearest(spares, centroids)])
    if squared_distances.max() > _SAME_POINT_TOLERANCE:
        centroids[empty_index] = spares[squared_distances.argmax()]


def _make_cluster_sums_fn(points: PointSet) -> _ClusterSumsFn:
    def sum_by_cluster(centroids: np.ndarray) -> np.ndarray:
        return points.total(
            lambda block: _compute_cluster_sums(block, moments(block), centroids)
        )

    return sum_by_cluster


def _compute_cluster_sums(
    locations: np.ndarray, amounts: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """For each start, sum ``amounts`` grouped by the nearest centroid of each location.

    The centroid c nearest to x minimises ``|c|^2 - 2 * dot(c, x)``, so one matrix product scores a
    batch of starts. A second product with the one-hot assignments sums the amounts per cluster.
    """
    n_starts, n_clusters, _ = centroids.shape
    offsets = np.nan_to_num(squared_norms(centroids), nan=_SENTINEL_DISTANCE)
    coefficients = np.concatenate(
        [-2 * np.nan_to_num(centroids), offsets[:, :, None]], axis=2
    )
    augmented = np.vstack([locations.T, np.ones(len(locations))])
    sums = np.zeros((n_clusters, n_starts, amounts.shape[1]))
    for batch_offset in range(0, n_starts, _STARTS_PER_BATCH):
        batch = slice(batch_offset, batch_offset + _STARTS_PER_BATCH)
        weights = coefficients[batch].swapaxes(0, 1).reshape(-1, len(augmented))
        for rows in iter_row_slices(len(locations), len(weights)):
            scores = weights @ augmented[:, rows]
            is_member = _argmin_mask(scores.reshape(n_clusters, -1, scores.shape[1]))
            np.copyto(scores, is_member.reshape(scores.shape))
            sums[:, batch] += (scores @ amounts[rows]).reshape(
                n_clusters, -1, amounts.shape[1]
            )
    return sums.swapaxes(0, 1)


def _argmin_mask(scores: np.ndarray) -> np.ndarray:
    """Return a one-hot mask of the minimum along the first axis. Ties go to the lowest index."""
    mask = scores == scores.min(axis=0)
    is_assigned = mask[0].copy()
    for cluster_mask in mask[1:]:
        cluster_mask &= ~is_assigned
        is_assigned |= cluster_mask
    return mask


def _centroid_dedup_key(centroids: np.ndarray) -> bytes:
    """Return a deduplication key that ignores rounding error and centroid order."""
    rounded = centroids.round(9) + 0.0
    return rounded[np.lexsort(rounded.T)].tobytes()
