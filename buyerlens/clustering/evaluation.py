"""Cluster quality metrics shared by all algorithms and runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from buyerlens.clustering.cells import assign_cell, draw_anchors
from buyerlens.clustering.points import PointSet, Segmentation, explode_labels
from buyerlens.clustering.quality import (
    aggregate_quality_indices,
    compute_quality_indices,
)
from buyerlens.clustering.silhouette import (
    compute_cluster_metrics,
    euclidean_silhouette,
    mean_silhouette,
)
from buyerlens.schema import CUSTOMER_ID, MODEL_FEATURES
from buyerlens.sources.scratch import materialize

SCORES = ("silhouette", "calinski_harabasz", "davies_bouldin")


def evaluate(points: PointSet, segmentations: Sequence[Segmentation]) -> DataFrame:
    """Compute quality metrics for fitted segmentations, one row per ``model_no``."""
    return evaluate_labelled(
        materialize(points.label(segmentations), "labels"), points.features
    )


def evaluate_labelled(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute sizes, means, inertia and scores from materialized :meth:`PointSet.label` output."""
    metrics_df = compute_cluster_metrics(
        explode_labels(labelled_df), "model_no", features
    )
    return aggregate_quality_indices(
        metrics_df, "model_no", len(features), silhouette=mean_silhouette()
    )


def compute_run_indices(matrix: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute inertia, Calinski-Harabasz and Davies-Bouldin on ``matrix`` for each stored run."""
    indices_df = compute_quality_indices(
        matrix.join(history_df, CUSTOMER_ID), "run_date", MODEL_FEATURES
    )
    return indices_df.drop("cluster_sizes", "cluster_means")


def compute_run_silhouettes(matrix: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute each stored run's Euclidean silhouette score for the customers in ``matrix``."""
    cell_col = assign_cell(MODEL_FEATURES, draw_anchors(matrix, MODEL_FEATURES))
    labelled_df = matrix.withColumn("cell", cell_col).join(
        history_df.drop("segment_name"), CUSTOMER_ID
    )
    materialized_df = materialize(labelled_df.drop(CUSTOMER_ID), "labels")
    return euclidean_silhouette(materialized_df, "run_date", MODEL_FEATURES)
