"""Silhouette scores computed in time linear in the number of customers.

A point's mean squared distance to a group equals its squared distance to the group's mean plus the
group's total variance, so the squared silhouette is exact. The Euclidean silhouette is approximated
by applying the same identity to each small (cluster, cell) group, where the root mean square
distance is close to the mean distance. There is no sampling: every customer is scored and counts
as a neighbour.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    greatest,
    shiftleft,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.arrays import to_point_matrix, moments, iter_row_slices, squared_norms
from buyerlens.errors import DataQualityError
from buyerlens.functions.geometry import squared_distance_to
from buyerlens.functions.numeric import exact_mean, is_constant, null_to_zero
from buyerlens.schema import CUSTOMER_ID
from buyerlens.sources.tables import materialize_for_broadcast, repartition_small_scan
from buyerlens.validation import collect_bounded

MAX_GROUPS = 200_000
MAX_CLUSTERS = 10_000

# A group code packs the cell number into this many low bits, with the cluster number above them.
_CELL_BITS = 32
# Squared distances below this are floating-point error between identical points.
_ROUNDING_TOLERANCE = 1e-12
# Digits beyond this precision would vary with task completion order.
_DECIMALS = 9

_SUM_TYPES = {
    "cluster": pa.int32(),
    "centre": pa.list_(pa.float64()),
    "size": pa.int64(),
    **dict.fromkeys(["inertia", "distances", "scores"], pa.float64()),
}


def euclidean_silhouette(
    labelled_df: DataFrame,
    key: str,
    features: Sequence[str],
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Compute each segmentation's customer count, cluster count and mean silhouette.

    See :func:`compute_cluster_metrics` for the expected input.
    """
    metrics_df = compute_cluster_metrics(labelled_df, key, features, max_groups)
    count_aggs = F.sum("size").alias("customers"), count("*").cast("int").alias(
        "clusters"
    )
    return metrics_df.groupBy(key).agg(
        *count_aggs, mean_silhouette().alias("silhouette")
    )


def mean_silhouette() -> Column:
    """Return an expression that aggregates per-cluster metrics into the mean silhouette.

    The result is null unless there are at least two clusters and more customers than clusters.
    """
    n, k = F.sum("size"), count("*")
    return when((k > 1) & (k < n), F.round(F.sum("scores") / n, _DECIMALS))


def compute_cluster_metrics(
    labelled_df: DataFrame,
    key: str,
    features: Sequence[str],
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Compute each cluster's size, centroid, inertia, radius and sum of silhouette scores.

    ``labelled_df`` is a materialized table with the segmentation ``key``, ``cluster_no``, ``cell``
    and the features. The first pass aggregates the groups, which also gives the centroids, and the
    second scores every customer against them. Tasks receive at most ``max_groups`` group summaries;
    above that limit, the segmentations are split across separate passes.
    """
    group_code = shiftleft(col("cluster_no").cast("bigint"), _CELL_BITS) + col("cell")
    members_df = labelled_df.select(key, group_code.alias("code"), *features)
    summary_df = members_df.groupBy(key, "code").agg(
        count("*").alias("size"),
        sum(map(var_pop, features)).alias("spread"),
        *[avg(name).alias(name) for name in features],
    )
    summary_table = summary_df.limit(max_groups + 1).toArrow()
    if summary_table.num_rows > max_groups:
        first_df, second_df = (
            compute_cluster_metrics(half_df, key, features, max_groups)
            for half_df in _split_in_half(labelled_df, key)
        )
        return first_df.unionByName(second_df)

    groups = {
        key_value: _CellSummaries(rows, features)
        for key_value, rows in _group_by_key(summary_table, key)
    }
    schema = pa.schema({key: summary_table[key].type, **_SUM_TYPES})
    partial_sums_df = repartition_small_scan(members_df).mapInArrow(
        partial(_compute_partial_metrics, groups, features, schema),
        from_arrow_schema(schema),
    )
    return partial_sums_df.groupBy(key, "cluster", "centre").agg(
        *[F.sum(name).alias(name) for name in ("size", "inertia", "scores")],
        (F.sum("distances") / F.sum("size")).alias("radius"),
    )


def squared_silhouettes(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each customer's nearest other cluster and squared-Euclidean silhouette.

    The input must hold a single segmentation.
    """
    columns = [col(name) for name in features]
    variances = [
        when(is_constant(column), 0.0).otherwise(var_pop(column)) for column in columns
    ]
    summary_df = labelled_df.groupBy("cluster_no").agg(
        count("*").alias("size"),
        array(*map(exact_mean, columns)).alias("centre"),
        sum(variances).alias("spread"),
    )
    clusters_df = materialize_for_broadcast(
        summary_df, MAX_CLUSTERS, "clusters in one segmentation"
    )

    def build_distance_struct(cluster: Column) -> Column:
        mean_sq_distance = (
            squared_distance_to(features, cluster["centre"]) + cluster["spread"]
        )
        return struct(
            mean_sq_distance.alias("mean"),
            cluster["cluster_no"].alias("number"),
            cluster["size"].alias("size"),
        )

    assigned = F.filter(
        "distances", lambda cluster: cluster["number"] == col("cluster_no")
    )[0]
    neighbour = array_min(
        F.filter("distances", lambda cluster: cluster["number"] != col("cluster_no"))
    )
    # Exclude the customer's zero self-distance from the intra-cluster mean.
    a = try_divide(col("own.mean") * col("own.size"), col("own.size") - 1)
    b = col("other.mean")
    score = when(b.isNotNull(), null_to_zero(try_divide(b - a, greatest(a, b))))
    return (
        labelled_df.withColumn(
            "clusters", clusters_df.agg(collect_list(struct("*"))).scalar()
        )
        .withColumn("distances", transform("clusters", build_distance_struct))
        .withColumns({"own": assigned, "other": neighbour})
        .select(
            CUSTOMER_ID,
            "cluster_no",
            col("other.number").alias("neighbour_cluster_no"),
            score.alias("silhouette"),
        )
    )


class _CellSummaries:
    """Statistics per (cluster, cell) group of one segmentation, used to estimate silhouettes."""

    def __init__(self, summary: pa.Table, features: Sequence[str]) -> None:
        summary = summary.sort_by("code")
        self._codes = summary["code"].to_numpy()
        self._sizes = summary["size"].to_numpy().astype(float)
        _, self._first_groups, self._cluster_of = np.unique(
            self._codes >> _CELL_BITS, return_index=True, return_inverse=True
        )
        self.cluster_sizes = np.add.reduceat(self._sizes, self._first_groups)

        means = to_point_matrix(summary.select(features).columns)
        weights = self._sizes / self.cluster_sizes[self._cluster_of]
        self.centres = np.add.reduceat(means * weights[:, None], self._first_groups)
        # Variance along the direction to the point lengthens as many distances as it shortens.
        orthogonal_variance = summary["spread"].to_numpy() * (1 - 1 / len(features))
        offsets = squared_norms(means) + orthogonal_variance - _ROUNDING_TOLERANCE
        # A point's moments times this matrix give the square of its total distance to each group.
        self._planes = (
            np.vstack([offsets, -2 * means.T, np.ones(len(means))]) * self._sizes**2
        )

    def sums(self, points: np.ndarray, group_codes: np.ndarray) -> list[np.ndarray]:
        """Return per-cluster counts and sums of squared distances, distances and silhouettes.

        Distances are measured from each of the given points to its cluster's centroid.
        """
        group_indices = np.searchsorted(self._codes, group_codes)
        cluster_indices = self._cluster_of[group_indices]
        sq_distances = squared_norms(points - self.centres[cluster_indices])
        sq_distances[sq_distances < _ROUNDING_TOLERANCE**2] = 0
        summands = [
            None,
            sq_distances,
            np.sqrt(sq_distances),
            self._silhouettes(points, group_indices),
        ]
        return [
            np.bincount(cluster_indices, weights, len(self.centres))
            for weights in summands
        ]

    def _silhouettes(self, points: np.ndarray, group_indices: np.ndarray) -> np.ndarray:
        assigned_indices = np.arange(len(points)), self._cluster_of[group_indices]
        distance_sums = self._distances_by_cluster(points, group_indices)
        other_member_counts = self.cluster_sizes[self._cluster_of[group_indices]] - 1
        a = distance_sums[assigned_indices] / np.maximum(other_member_counts, 1)
        distance_sums[assigned_indices] = np.inf
        b = (distance_sums / self.cluster_sizes).min(axis=1)
        denominator = np.maximum(a, b)
        is_defined = (other_member_counts > 0) & (denominator > 0) & np.isfinite(b)
        return np.divide(
            b - a, denominator, out=np.zeros(len(points)), where=is_defined
        )

    def _distances_by_cluster(
        self, points: np.ndarray, group_indices: np.ndarray
    ) -> np.ndarray:
        """Estimate the sum of distances from each point to the members of each cluster."""
        point_moments = moments(points)
        # Correct the estimate for the point's own group, which includes its zero self-distance.
        self_correction = np.sqrt(1 - 1 / self._sizes[group_indices])
        distance_sums = np.empty((len(points), len(self.cluster_sizes)))
        for rows in iter_row_slices(len(points), len(self._codes)):
            group_sums = point_moments[rows] @ self._planes
            np.sqrt(np.maximum(group_sums, 0, out=group_sums), out=group_sums)
            group_sums[
                np.arange(len(group_sums)), group_indices[rows]
            ] *= self_correction[rows]
            distance_sums[rows] = np.add.reduceat(
                group_sums, self._first_groups, axis=1
            )
        return distance_sums


def _compute_partial_metrics(
    groups: Mapping,
    features: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key_value, rows in _group_by_key(batch, schema.names[0]):
            summaries = groups[key_value]
            sums = summaries.sums(
                to_point_matrix(rows.select(features).columns), rows["code"].to_numpy()
            )
            cluster_indices = list(range(len(summaries.centres)))
            columns = [
                [key_value] * len(cluster_indices),
                cluster_indices,
                summaries.centres.tolist(),
                *sums,
            ]
            yield pa.record_batch(columns, schema=schema)


def _group_by_key(rows: pa.Table | pa.RecordBatch, key: str) -> Iterator[tuple]:
    for key_value in pc.unique(rows[key]):
        yield key_value.as_py(), rows.filter(pc.equal(rows[key], key_value))


def _split_in_half(labelled_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    key_rows = sorted(
        collect_bounded(labelled_df.select(key).distinct(), MAX_GROUPS, "segmentations")
    )
    if len(key_rows) == 1:
        raise DataQualityError(
            f"the segmentation {key_rows[0][key]} has too many clusters to score"
        )
    in_first_half = col(key) < key_rows[len(key_rows) // 2][key]
    return labelled_df.where(in_first_half), labelled_df.where(~in_first_half)
