"""Greedy k-means++ initialisation (Arthur and Vassilvitskii, 2007) over the cell summaries.

As in k-means||, centroids are sampled from a weighted summary of all points instead of from the
points themselves, so additional initialisations need no extra pass over the customers.
"""

import math

import numpy as np

from buyerlens.arrays import squared_norms
from buyerlens.clustering.cells import Cells
from buyerlens.model import TrainingSettings


def sample_initial_centroids(
    cells: Cells, settings: TrainingSettings
) -> list[np.ndarray]:
    """Sample ``settings.starts`` sets of initial centroids from the cell means.

    The first centroid is sampled in proportion to cell size. Each subsequent one is the best of a
    few candidates, weighted by size times squared distance to the nearest centroid chosen so far.
    """
    means, sizes = cells.means, cells.sizes
    sq_norms = squared_norms(means)
    sq_distances = np.maximum(sq_norms[:, None] - 2 * means @ means.T + sq_norms, 0)
    num_trials = 2 + int(math.log(settings.clusters))
    rng = np.random.default_rng([settings.seed, settings.clusters])

    def sample_centroids() -> np.ndarray:
        first_draws, *remaining_draws = rng.random((settings.clusters, num_trials))
        centroid_indices = [_sample_weighted_indices(sizes, first_draws)[0]]
        min_sq_distances = sq_distances[centroid_indices[0]]
        for uniform_draws in remaining_draws:
            candidates = _sample_weighted_indices(
                sizes * min_sq_distances, uniform_draws
            )
            candidate_sq_distances = np.minimum(
                min_sq_distances, sq_distances[candidates]
            )
            best = (candidate_sq_distances @ sizes).argmin()
            centroid_indices.append(candidates[best])
            min_sq_distances = candidate_sq_distances[best]
        return means[centroid_indices]

    return [sample_centroids() for _ in range(settings.starts)]


def _sample_weighted_indices(
    weights: np.ndarray, uniform_draws: np.ndarray
) -> np.ndarray:
    cumulative_weights = weights.cumsum()
    return np.searchsorted(cumulative_weights, uniform_draws * cumulative_weights[-1])
