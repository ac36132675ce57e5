"""Segmentation model training and model selection studies."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.clustering import mixture, studies, training
from buyerlens.clustering.points import PointSet
from buyerlens.operators.preprocessing import apply_scaler, build_clustering_matrix
from buyerlens.plans import selection, stages
from buyerlens.plans.runs import Run
from buyerlens.queries.scoring import CURRENT_MODEL_VERSION
from buyerlens.schema import SEGMENT_TYPES
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_model, load_registered_model
from buyerlens.sources.scratch import new_scratch_path, new_scratch_paths
from buyerlens.sources.tables import read_with_schema


def train_segmentation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a six-cluster model and return each customer's named segment."""
    _, segments_path = _train(spark, data_dir)
    return read_with_schema(spark, segments_path, SEGMENT_TYPES)


def trained_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and summarise the settings, metrics and segments saved in its package."""
    package_path, _ = _train(spark, data_dir)
    return training.model_summary(spark, load_model(spark, package_path))


def name_segments_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and name its clusters from their median feature values."""
    return training.train_and_name_clusters(
        DataFolder(spark, data_dir).customer_profiles()
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Refit the registered model on current customers, preserving cluster numbers and names."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    with PointSet(apply_scaler(data.customer_profiles(), model.scaler)) as points:
        return studies.warm_start(points, model)


def model_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means, Gaussian mixtures and Ward for 2 to 10 clusters on common quality metrics."""
    return _run_selection(spark, data_dir, *studies.ALGORITHMS).read(
        "comparison", "table"
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia and quality metrics for k-means with 2 to 10 clusters."""
    with PointSet(_build_matrix(spark, data_dir)) as points:
        return studies.kmeans_sweep(points)


def gaussian_mixture_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return information criteria and quality metrics for Gaussian mixtures of 2 to 10 components."""
    with PointSet(_build_matrix(spark, data_dir)) as points:
        return studies.mixture_sweep(points)


def gaussian_mixture_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's soft membership in a two-component Gaussian mixture."""
    with PointSet(_build_matrix(spark, data_dir)) as points:
        (model,) = studies.mixtures_for(points, [2])
    return mixture.predict_memberships(points.matrix, model)


def ward_hierarchy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster in the Ward hierarchy cut at 2 to 10 clusters."""
    return _run_selection(spark, data_dir, "ward").read("ward", "labels")


def ward_hierarchy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes and quality metrics for the Ward hierarchy cut at 2 to 10 clusters."""
    return _run_selection(spark, data_dir, "ward").read("ward", "scores")


def candidate_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster and its size under each algorithm's best candidate model."""
    profiles_path = new_scratch_path(spark, "candidate-profiles")
    customers_df = DataFolder(spark, data_dir).customer_profiles()
    return selection.compare_candidates(spark, customers_df, profiles_path)


def candidate_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes, shares and feature medians for each algorithm's best candidate model."""
    profiles_path = new_scratch_path(spark, "candidate-profiles")
    selection.compare_candidates(
        spark, DataFolder(spark, data_dir).customer_profiles(), profiles_path
    )
    return spark.read.parquet(profiles_path)


def kmeans_profiles_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the k-means clusters for k from 3 to 7, in original feature units."""
    customers_df = DataFolder(spark, data_dir).customer_profiles()
    with PointSet(build_clustering_matrix(customers_df)) as points:
        return studies.kmeans_profiles(points, customers_df)


def kmeans_stability_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure k-means stability across seeds for k = 6 and 7, with 1 and 50 initialisations."""
    with PointSet(_build_matrix(spark, data_dir)) as points:
        return studies.kmeans_stability(points)


def _train(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Preprocess and train; return the paths of the model package and segment assignments."""
    matrix_path, artefacts_path, package_path, segments_path = new_scratch_paths(
        spark, "matrix", "scaler", "model", "segments"
    )
    stages.preprocess(
        spark,
        DataFolder(spark, data_dir).customer_profiles(),
        matrix_path,
        artefacts_path,
    )
    stages.train(spark, matrix_path, artefacts_path, package_path, segments_path)
    return package_path, segments_path


def _build_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clustering_matrix(DataFolder(spark, data_dir).customer_profiles())


def _run_selection(spark: SparkSession, data_dir: str, *algorithms: str) -> Run:
    output_path = new_scratch_path(spark, "model-selection")
    matrix_df = _build_matrix(spark, data_dir)
    return selection.run_model_selection(
        spark, matrix_df, output_path, algorithms=algorithms
    )
