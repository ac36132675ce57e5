"""Business names for clusters.

K-means cluster numbers are arbitrary, so a fixed list of names is only valid for one fit. Instead,
each name has a reference profile, and clusters are numbered and named by the profile they match.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from buyerlens.arrays import squared_norms
from buyerlens.clustering.matching import solve_assignment
from buyerlens.schema import MODEL_FEATURES

# Reference profiles of the six standard segments, in cluster number order. Values are z-scores
# (standard deviations from the mean). Omitted features default to 0.
_STANDARD_SEGMENTS = {
    "Active Regular Customers": {
        "recency": -0.5,
        "frequency": 0.5,
        "monetary_value": 0.5,
        "unique_products": 0.5,
        "customer_tenure_days": 0.5,
    },
    "Lapsed Low-Value Customers": {
        "recency": 0.75,
        "frequency": -0.75,
        "monetary_value": -1.25,
        "unique_products": -1.0,
        "customer_tenure_days": -0.75,
        "average_quantity_per_order": -1.0,
    },
    "Postage-Heavy Occasional Customers": {
        "frequency": -0.25,
        "postage_invoice_share": 3.0,
    },
    "High-Value Loyal Customers": {
        "recency": -1.5,
        "frequency": 2.0,
        "monetary_value": 1.5,
        "unique_products": 1.5,
        "customer_tenure_days": 1.5,
        "average_quantity_per_order": 0.5,
    },
    "High-Return Customers": {"observed_merchandise_return_value_rate": 5.0},
    "Larger-Basket Low-Frequency Customers": {
        "recency": 0.5,
        "frequency": -0.75,
        "customer_tenure_days": -0.75,
        "average_quantity_per_order": 0.75,
    },
}
SEGMENT_NAMES = tuple(_STANDARD_SEGMENTS)
_TYPICAL_PROFILES = np.array(
    [
        [reference.get(name, 0.0) for name in MODEL_FEATURES]
        for reference in _STANDARD_SEGMENTS.values()
    ]
)

# The (low, high) labels used in segment names for each model feature.
_TRAITS = {
    "recency": ("Recent", "Lapsed"),
    "frequency": ("Low-Frequency", "Frequent"),
    "monetary_value": ("Low-Value", "High-Value"),
    "unique_products": ("Narrow-Range", "Broad-Range"),
    "customer_tenure_days": ("Short-Tenure", "Long-Standing"),
    "average_quantity_per_order": ("Small-Basket", "Larger-Basket"),
    "postage_invoice_share": ("Low-Postage", "Postage-Heavy"),
    "observed_merchandise_return_value_rate": ("Low-Return", "High-Return"),
}

# Cosine similarity to the reference profile must exceed this for a cluster to get a standard name.
_MIN_PROFILE_SIMILARITY = 0.7
# Minimum absolute z-score for a trait to appear in a name.
_MIN_TRAIT_DEVIATION = 0.25


def order_and_name_clusters(
    centroids: np.ndarray, sizes: np.ndarray
) -> tuple[list[int], tuple[str, ...]]:
    """Return the numbering order for a new model's clusters, and their names in that order.

    With six clusters, the order is the best match to the standard segments. Otherwise, clusters
    are sorted by descending size and named after their strongest traits.
    """
    if len(centroids) == len(SEGMENT_NAMES):
        squared_distances = squared_norms(_TYPICAL_PROFILES[:, None, :] - centroids)
        return list(solve_assignment(-squared_distances)), SEGMENT_NAMES
    order = np.lexsort([*centroids.round(9).T, -sizes]).tolist()
    return order, _make_names_unique(
        [_build_name_from_traits(centroid) for centroid in centroids[order]]
    )


def generate_segment_names(profiles: np.ndarray) -> tuple[str, ...]:
    """Generate a unique name for each scaled profile that reflects its feature values.

    Each standard name is assigned to the profile nearest its reference, provided the two are
    similar enough. The remaining profiles are named after their strongest traits.
    """
    names = [_build_name_from_traits(profile) for profile in profiles]
    squared_distances = squared_norms(_TYPICAL_PROFILES[:, None, :] - profiles)
    for reference_index, nearest_index in enumerate(squared_distances.argmin(axis=1)):
        reference, profile = _TYPICAL_PROFILES[reference_index], profiles[nearest_index]
        norm_product = np.linalg.norm(reference) * np.linalg.norm(profile)
        is_similar = reference @ profile > _MIN_PROFILE_SIMILARITY * norm_product
        if (
            is_similar
            and squared_distances[:, nearest_index].argmin() == reference_index
        ):
            names[nearest_index] = SEGMENT_NAMES[reference_index]
    return _make_names_unique(names)


def get_strongest_traits(profile: np.ndarray, limit: int = 3) -> list[str]:
    """Return trait labels for the features with the largest absolute z-scores in a profile."""
    top_indices = np.argsort(-np.abs(profile), kind="stable")[:limit]
    return [
        _TRAITS[MODEL_FEATURES[i]][int(profile[i] > 0)]
        for i in top_indices
        if abs(profile[i]) >= _MIN_TRAIT_DEVIATION
    ]


def _build_name_from_traits(profile: np.ndarray) -> str:
    return " ".join([*(get_strongest_traits(profile, 2) or ["Average"]), "Customers"])


def _make_names_unique(names: Sequence[str]) -> tuple[str, ...]:
    counts: Counter[str] = Counter()
    unique_names = []
    for name in names:
        counts[name] += 1
        unique_names.append(name if counts[name] == 1 else f"{name} {counts[name]}")
    return tuple(unique_names)
