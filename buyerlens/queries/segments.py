"""Profiling, evaluation and comparison of the stored segmentation runs."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.clustering import evaluation, silhouette
from buyerlens.operators import agreement, segments, sketches
from buyerlens.operators.preprocessing import build_clustering_matrix
from buyerlens.plans.reports import profile_segments
from buyerlens.schema import CUSTOMER_ID, MODEL_FEATURES
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.scratch import materialize


def segment_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, share, medians and behaviour rates of each segment in the latest run."""
    data = DataFolder(spark, data_dir)
    latest_run_df = segments.get_latest_run(data.segment_history())
    return profile_segments(spark, latest_run_df, data.customer_profiles())


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and share of every segment in every run."""
    history_df = DataFolder(spark, data_dir).segment_history()
    return segments.cluster_sizes(
        history_df, segments.SEGMENT_KEYS, within=["run_date"]
    )


def cluster_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz and Davies-Bouldin indices for each run."""
    data = DataFolder(spark, data_dir)
    matrix_df = build_clustering_matrix(data.customer_profiles())
    return evaluation.compute_run_indices(matrix_df, data.segment_history())


def silhouette_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's Euclidean silhouette score from all of its customers."""
    data = DataFolder(spark, data_dir)
    matrix_df = build_clustering_matrix(data.customer_profiles())
    return evaluation.compute_run_silhouettes(matrix_df, data.segment_history())


def silhouette_squared_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's squared Euclidean silhouette and next-best cluster in the latest run."""
    data = DataFolder(spark, data_dir)
    latest_run_df = segments.get_latest_run(data.segment_history()).drop("segment_name")
    labelled_df = build_clustering_matrix(data.customer_profiles()).join(
        latest_run_df, CUSTOMER_ID
    )
    return silhouette.squared_silhouettes(
        materialize(labelled_df, "labels"), MODEL_FEATURES
    )


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement of customer assignments between every pair of runs."""
    return agreement.run_agreement(DataFolder(spark, data_dir).segment_history())


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between clusters across consecutive runs."""
    return agreement.segment_migration(DataFolder(spark, data_dir).segment_history())


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature medians for every cluster in every run."""
    data = DataFolder(spark, data_dir)
    return sketches.segment_medians(data.segment_history(), data.customer_profiles())
