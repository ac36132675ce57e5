"""Batch scoring with the registered models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.clustering.matching import align_clusters
from buyerlens.operators import behaviour, requests, scoring, segments
from buyerlens.operators.features import features_from_lines
from buyerlens.plans import stages
from buyerlens.schema import SEGMENT_TYPES
from buyerlens.session import run_concurrently
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model, validate_packages
from buyerlens.sources.scratch import new_scratch_path
from buyerlens.sources.tables import read_with_schema

CURRENT_MODEL_VERSION = "3"
PREVIOUS_MODEL_VERSION = "2"


def score_customers(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Assign a named segment to every customer in the stored feature table."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    output_path = new_scratch_path(spark, "segments")
    stages.score(spark, data.path("customer_profiles"), model, output_path)
    return read_with_schema(spark, output_path, SEGMENT_TYPES)


def score_transactions(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Build each customer's features from uncleaned invoice lines and assign a named segment."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    return scoring.scored(features_from_lines(data.invoice_lines()), model)


def scored_segment_profiles(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Profile the registered model's segments on current data to check that their names still apply."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    return segments.business_profiles(scoring.scored(data.customer_profiles(), model))


def model_package_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered model package for internal consistency."""
    return validate_packages(DataFolder(spark, data_dir).model_packages())


def scoring_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the scoring requests that would block batch scoring."""
    return requests.list_validation_errors(
        DataFolder(spark, data_dir).scoring_requests()
    )


def scaled_feature_drift(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Measure feature drift between the scoring requests and the model's training data."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    return requests.feature_drift(data.scoring_requests(), model)


def centroid_distances(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Return each customer's two nearest centroids, to identify borderline cases and outliers."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    return scoring.two_nearest_centroids(data.customer_profiles(), model)


def align_model_clusters(
    spark: SparkSession,
    data_dir: str,
    new_version: str = CURRENT_MODEL_VERSION,
    old_version: str = PREVIOUS_MODEL_VERSION,
) -> DataFrame:
    """Match each cluster of the new model to the corresponding cluster of the old model."""
    data = DataFolder(spark, data_dir)
    registry_df = data.model_packages()
    return align_clusters(
        data.customer_profiles(),
        load_registered_model(registry_df, new_version),
        load_registered_model(registry_df, old_version),
    )


def segment_monthly_value(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Aggregate buyers, orders, merchandise value and returns by segment and month."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    return segments.monthly_value(data.invoice_lines(), model)


def rescore_after_delivery(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Compare each customer's segment before and after adding the next delivery."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    feature_dfs = behaviour.build_features_before_and_after_delivery(
        data.invoice_lines(), data.next_delivery()
    )
    before_df, after_df = run_concurrently(
        spark, [partial(scoring.scored, df, model) for df in feature_dfs]
    )
    return scoring.segment_transitions(before_df, after_df)
