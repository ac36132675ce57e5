"""Ward's hierarchical clustering for datasets too large for a distance matrix.

Spark aggregates the customers to the size and mean of each small cell, and the cells are merged
instead of individual customers. Ward's cost depends only on sizes and means, so every merge above
the cell level is exact. With no more distinct points than cells, the whole hierarchy is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from buyerlens.arrays import squared_norms
from buyerlens.clustering.points import PointSet


@dataclass(frozen=True)
class WardLevel:
    """A cut of the dendrogram that maps each cell to a cluster number."""

    cluster_of_cell: np.ndarray

    def label(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the cluster number of each point's cell."""
        return self.cluster_of_cell[cells]


def fit_ward(points: PointSet, cluster_counts: Sequence[int]) -> list[WardLevel]:
    """Build the Ward hierarchy and cut it at each cluster count, capped at the number of cells."""
    sizes = points.cells.sizes
    means = points.cells.means
    labels = np.arange(len(sizes))
    labels_by_k = {len(sizes): labels}
    for num_merges, (target, source) in enumerate(_iter_merges(sizes, means), start=1):
        labels = np.where(labels == source, target, labels)
        labels_by_k[len(sizes) - num_merges] = labels
    return [
        WardLevel(np.unique(labels_by_k[min(k, len(sizes))], return_inverse=True)[1])
        for k in cluster_counts
    ]


def _iter_merges(sizes: np.ndarray, means: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (target, source) cluster pairs to merge, lowest cost first, until one cluster remains."""
    sizes, means = sizes.copy(), means.copy()
    is_inactive = np.zeros(len(sizes), dtype=bool)
    neighbours = np.zeros(len(sizes), dtype=int)
    min_costs = np.empty(len(sizes))

    def update_nearest_neighbour(cluster: int) -> None:
        weights = sizes * sizes[cluster] / (sizes + sizes[cluster])
        costs = np.where(
            is_inactive, np.inf, weights * squared_norms(means - means[cluster])
        )
        costs[cluster] = np.inf
        neighbours[cluster], min_costs[cluster] = costs.argmin(), costs.min()

    for cluster in range(len(sizes)):
        update_nearest_neighbour(cluster)
    for _ in range(len(sizes) - 1):
        target = int(min_costs.argmin())
        source = int(neighbours[target])
        yield target, source
        pair = [target, source]
        means[target] = sizes[pair] @ means[pair] / sizes[pair].sum()
        sizes[target] = sizes[pair].sum()
        is_inactive[source], min_costs[source] = True, np.inf
        # A merge never brings a cluster closer to a third, so other nearest neighbours stay valid.
        is_stale = ~is_inactive & ((neighbours == target) | (neighbours == source))
        for cluster in np.flatnonzero(is_stale):
            update_nearest_neighbour(cluster)
