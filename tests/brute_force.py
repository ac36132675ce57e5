"""Single-node reference implementations of the clustering algorithms and metrics."""

import math
import re
from pathlib import Path

import numpy as np
import pandas as pd

from buyerlens.schema import LOG_TRANSFORM_FEATURES, MODEL_FEATURES


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse text into records according to the CSV grammar, skipping blank lines."""
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n|\Z)')
    records, record, position = [], [], 0
    while position < len(text) or record:
        if not (match := field_pattern.match(text, position)):
            raise ValueError("broken quoting")
        quoted, unquoted, delimiter = match.groups()
        record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            records += [record] * (record != [""] or unquoted is None)
            record = []
        position = match.end()
    return records


def logged(features: pd.DataFrame, feature_order=MODEL_FEATURES) -> pd.DataFrame:
    """Return model features indexed by customer, applying log1p to ``LOG_TRANSFORM_FEATURES``."""
    values = features.set_index("customer_id")[list(feature_order)].astype(float)
    return values.apply(
        lambda x: np.log1p(x) if x.name in LOG_TRANSFORM_FEATURES else x
    )


def standardise_features(features: pd.DataFrame) -> pd.DataFrame:
    return logged(features).apply(
        lambda x: (x - x.mean()) / x.std(ddof=0) if x.nunique() > 1 else x * 0
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    axes = zip(np.asarray(points).T, np.asarray(other_points).T)
    return sum((x[:, None] - y) ** 2 for x, y in axes)


def nearest(points: np.ndarray, centroids) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    assigned_centroids = cluster_means(points, labels)[
        np.unique(labels, return_inverse=True)[1]
    ]
    return float(((points - assigned_centroids) ** 2).sum())


def nearest_centroid_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    return (
        np.unique(labels)[nearest(points, cluster_means(points, labels))] == labels
    ).mean()


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    n = len(points)
    k = len(set(labels))
    within_ss = inertia(points, labels)
    between_ss = inertia(points, np.zeros(n)) - within_ss
    return 1.0 if within_ss < 1e-20 else (between_ss / (k - 1)) / (within_ss / (n - k))


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centroids = cluster_means(points, labels)
    radii = np.array(
        [
            np.linalg.norm(points[labels == label] - centroid, axis=1).mean()
            for label, centroid in zip(np.unique(labels), centroids)
        ]
    )
    distances = np.sqrt(squared_distances(centroids, centroids))
    return float(
        ((radii[:, None] + radii) / np.where(distances > 0, distances, np.inf))
        .max(axis=1)
        .mean()
    )


def silhouettes(
    distances: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's silhouette score and next-best cluster from pairwise distances."""
    clusters, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    is_member = cluster_idx[:, None] == np.arange(len(clusters))
    distance_sums = distances @ is_member
    a = distance_sums[is_member] / np.maximum(sizes[cluster_idx] - 1, 1)
    inter_distances = np.where(is_member, np.inf, distance_sums / sizes)
    b = inter_distances.min(axis=1)
    scores = (b - a) / np.maximum(np.maximum(a, b), 1e-300)
    return (
        np.where(sizes[cluster_idx] > 1, scores, 0),
        clusters[inter_distances.argmin(axis=1)],
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    return float(
        silhouettes(np.sqrt(squared_distances(points, points)), labels)[0].mean()
    )


def adjusted_rand_index(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    contingency = pd.crosstab(labels_a, labels_b).to_numpy()
    s, a, b = (
        sum(math.comb(int(n), 2) for n in counts)
        for counts in (
            contingency.ravel(),
            contingency.sum(axis=1),
            contingency.sum(axis=0),
        )
    )
    expected = a * b / math.comb(len(labels_a), 2)
    return 1.0 if (a + b) / 2 == expected else (s - expected) / ((a + b) / 2 - expected)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, int]:
    for iteration in range(1, max_iter + 1):
        labels = nearest(points, centroids)
        new_centroids = centroids.copy()
        new_centroids[np.unique(labels)] = cluster_means(points, labels)
        centroids, shift = new_centroids, ((new_centroids - centroids) ** 2).sum()
        if shift <= 1e-4:
            break
    return centroids, iteration


def best_kmeans_inertia(
    points: np.ndarray, k: int, n_init: int = 50, seed: int = 0
) -> float:
    rng, best = np.random.default_rng(seed), math.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dist = squared_distances(points, centroids).min(axis=1)
            candidates = points[
                rng.choice(len(points), 3, p=min_sq_dist / min_sq_dist.sum())
            ]
            costs = np.minimum(
                min_sq_dist[:, None], squared_distances(points, candidates)
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[costs.argmin()]])
        best = min(
            best, inertia(points, nearest(points, run_lloyd(points, centroids)[0]))
        )
    return best


def ward_inertias(points: np.ndarray) -> dict[int, float]:
    """Return the inertia of exact Ward clustering for each number of clusters."""
    means = points.copy()
    sizes = np.ones(len(points))
    costs = []
    chain = []
    while len(costs) < len(points) - 1:
        chain = chain or [int(np.flatnonzero(sizes)[0])]
        top = chain[-1]
        cost = (
            sizes
            * sizes[top]
            / (sizes + sizes[top])
            * ((means - means[top]) ** 2).sum(axis=1)
        )
        cost[sizes == 0] = cost[top] = np.inf
        if len(chain) == 1 or cost[chain[-2]] > cost.min():
            chain.append(int(cost.argmin()))
            continue
        neighbour, chain = chain[-2], chain[:-2]
        costs.append(cost[neighbour])
        means[top] = np.average(
            means[[top, neighbour]], axis=0, weights=sizes[[top, neighbour]]
        )
        sizes[top], sizes[neighbour] = sizes[top] + sizes[neighbour], 0
    return dict(zip(range(len(points) - 1, 0, -1), np.cumsum(sorted(costs))))


def weighted_log_densities(
    points: np.ndarray, weights, means, covariances
) -> np.ndarray:
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances):
        offsets = points - mean
        mahalanobis_sq = (offsets * np.linalg.solve(covariance, offsets.T).T).sum(
            axis=1
        )
        log_det = np.linalg.slogdet(2 * math.pi * covariance)[1]
        columns.append(math.log(weight) - (mahalanobis_sq + log_det) / 2)
    return np.column_stack(columns)


def log_likelihood(points: np.ndarray, weights, means, covariances) -> float:
    log_densities = weighted_log_densities(points, weights, means, covariances)
    return float(np.logaddexp.reduce(log_densities, axis=1).sum())


def estimate_mixture_parameters(
    points: np.ndarray, responsibilities: np.ndarray
) -> tuple:
    """Estimate mixture weights, means and covariances from responsibilities (the EM M-step)."""
    regularisation = 1e-6 * np.eye(points.shape[1])
    return (
        responsibilities.mean(axis=0),
        [np.average(points, axis=0, weights=resp) for resp in responsibilities.T],
        [
            np.cov(points.T, aweights=resp, ddof=0) + regularisation
            for resp in responsibilities.T
        ],
    )
