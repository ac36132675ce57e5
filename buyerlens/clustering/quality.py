"""Exact inertia, Calinski-Harabasz and Davies-Bouldin metrics for many segmentations at once.

The input has one row per segmentation and customer: a ``key`` column that identifies the
segmentation, ``cluster_no``, and the scaled features.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from buyerlens.functions.geometry import squared_distance_to
from buyerlens.functions.numeric import exact_mean, null_to_zero
from buyerlens.operators.joins import Lookup


def compute_quality_indices(
    labelled_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Compute each segmentation's size, inertia, quality indices, and cluster sizes and means.

    Clusters are sorted by descending size. The indices are null unless there are at least two
    clusters and more customers than clusters.
    """
    return aggregate_quality_indices(
        _compute_cluster_stats(labelled_df, key, features), key, len(features)
    )


def aggregate_quality_indices(
    stats_df: DataFrame, key: str, num_features: int, **extra_aggs: Column
) -> DataFrame:
    """Aggregate cluster statistics into :func:`compute_quality_indices` output plus ``extra_aggs``."""
    feature_means = [
        F.sum(col("size") * col("centre")[i]) / F.sum("size")
        for i in range(num_features)
    ]
    segmentations_df = stats_df.groupBy(key).agg(
        F.sum("size").alias("customers"),
        count("*").cast("int").alias("clusters"),
        F.sum("inertia").alias("inertia"),
        sort_array(collect_list(struct("size", "centre", "radius")), False).alias(
            "each"
        ),
        array(*feature_means).alias("middle"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    n, k, within_ss, global_mean = map(
        col, ["customers", "clusters", "inertia", "middle"]
    )
    between_ss = _array_sum(
        "each",
        lambda cluster: cluster["size"]
        * _squared_distance(cluster["centre"], global_mean),
    )
    calinski_harabasz = when(within_ss == 0, 1.0).otherwise(
        between_ss * (n - k) / (within_ss * (k - 1))
    )

    def max_similarity(cluster: Column) -> Column:
        def similarity(other: Column) -> Column:
            distance = sqrt(_squared_distance(cluster["centre"], other["centre"]))
            return null_to_zero(
                try_divide(cluster["radius"] + other["radius"], distance)
            )

        return array_max(transform("each", similarity))

    is_defined = (k > 1) & (k < n)
    return segmentations_df.select(
        key,
        n,
        k,
        within_ss,
        when(is_defined, calinski_harabasz).alias("calinski_harabasz"),
        when(is_defined, _array_sum("each", max_similarity) / k).alias(
            "davies_bouldin"
        ),
        col("each.size").alias("cluster_sizes"),
        col("each.centre").alias("cluster_means"),
        *extra_aggs,
    )


def _compute_cluster_stats(
    labelled_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Compute each cluster's size, centroid, inertia and radius (mean distance to the centroid)."""
    cluster_keys = [key, "cluster_no"]
    centroid = array(*[exact_mean(col(name)) for name in features])
    centroid_lookup = Lookup.of(
        labelled_df.groupBy(*cluster_keys).agg(centroid.alias("centre"))
    )
    dispersion_df = (
        centroid_lookup.join(labelled_df, cluster_keys)
        .withColumn("squared", squared_distance_to(features, col("centre")))
        .groupBy(*cluster_keys)
        .agg(
            count("*").alias("size"),
            F.sum("squared").alias("inertia"),
            avg(sqrt("squared")).alias("radius"),
        )
    )
    return centroid_lookup.join(dispersion_df, cluster_keys)


def _array_sum(array_col: Column | str, term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + term_fn(x))


def _squared_distance(left: Column, right: Column) -> Column:
    return _array_sum(
        zip_with(left, right, lambda a, b: a - b), lambda diff: diff * diff
    )
