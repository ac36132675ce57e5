"""Queries that run end-to-end workflows and publish their datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from buyerlens.clustering.naming import SEGMENT_NAMES
from buyerlens.operators import cleaning, segments
from buyerlens.operators.features import features_from_lines
from buyerlens.operators.preprocessing import build_clustering_matrix
from buyerlens.plans import history, stages, succession, workflows
from buyerlens.plans.reports import publish_datasets
from buyerlens.queries.scoring import CURRENT_MODEL_VERSION
from buyerlens.schema import CUSTOMER_ID, MATRIX_COLUMNS
from buyerlens.sources.catalog import Catalog
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import (
    load_model,
    get_next_version,
    load_registered_model,
)
from buyerlens.sources.scratch import materialize, new_scratch_path, new_scratch_paths


def training_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model from raw files; return each customer's features and segment."""
    output_path = new_scratch_path(spark, "training")
    run = workflows.run_training(
        spark, DataFolder(spark, data_dir).extract_files(), output_path
    )
    features_df = run.read("features", "customers").select(*MATRIX_COLUMNS)
    return features_df.join(run.read("training", "segments"), CUSTOMER_ID)


def trained_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from raw files and return each segment's centroid and full business profile."""
    files_df = DataFolder(spark, data_dir).extract_files()
    run = workflows.run_training(
        spark, files_df, new_scratch_path(spark, "training"), profile=True
    )
    centroids = list(
        map(list, load_model(spark, run.path("training", "model")).centroids)
    )
    centroid_col = get(lit(centroids), "cluster_no").alias("centroid")
    profiles_df = run.read("profiling", "segments")
    return profiles_df.select(
        *segments.SEGMENT_KEYS,
        centroid_col,
        *profiles_df.drop(*segments.SEGMENT_KEYS).columns,
    )


def batch_scoring_workflow(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Score customers from raw files with the registered model and return their segments."""
    data_folder = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "scoring")
    run = workflows.run_scoring(
        spark,
        data_folder.extract_files(),
        data_folder.model_packages(),
        version,
        output_path,
    )
    return run.read("scoring", "segments")


def backfill_segment_history(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Backfill month-end snapshots of each customer's features and segment from raw files."""
    data_folder = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "backfill")
    history.backfill_segments(
        spark,
        data_folder.extract_files(),
        data_folder.model_packages(),
        version,
        output_path,
    )
    return spark.read.parquet(f"{output_path}/history")


def rename_segments(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Apply the standard segment names in a new model version and return updated assignments."""
    data_folder = DataFolder(spark, data_dir)
    model = load_registered_model(data_folder.model_packages(), version)
    assignments_path, registry_path, output_path = new_scratch_paths(
        spark, "segments", "models", "renamed"
    )
    stages.score(spark, data_folder.path("customer_profiles"), model, assignments_path)
    segment_names = dict(enumerate(SEGMENT_NAMES))
    new_version = get_next_version(data_folder.model_packages())
    succession.rename_segments(
        spark,
        model,
        segment_names,
        assignments_path,
        registry_path,
        new_version,
        output_path,
    )
    return spark.read.parquet(output_path)


def retrain_successor_model(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Retrain with the next batch included and return each customer's current and new segment."""
    data_folder = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "successor")
    lines_df = data_folder.invoice_lines()
    next_batch_df = data_folder.next_delivery()
    succession.retrain_successor(
        spark,
        lines_df,
        next_batch_df,
        data_folder.model_packages(),
        version,
        output_path,
    )
    return spark.read.parquet(f"{output_path}/segments")


def train_score_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment from training and from scoring with the reloaded model."""
    features_df = features_from_lines(DataFolder(spark, data_dir).invoice_lines())
    output_path = new_scratch_path(spark, "parity")
    run = workflows.check_parity(
        spark, materialize(features_df, "features"), output_path
    )

    def read_segments(stage: str, prefix: str) -> DataFrame:
        rename_map = {column: f"{prefix}_{column}" for column in segments.SEGMENT_KEYS}
        return run.read(stage, "segments").withColumnsRenamed(rename_map)

    return read_segments("training", "trained").join(
        read_segments("scoring", "scored"), CUSTOMER_ID
    )


def register_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the working datasets by name and version, then read them back to compute metrics."""
    data_folder = DataFolder(spark, data_dir)
    lines_df = data_folder.invoice_lines()
    profiles_df = data_folder.customer_profiles()
    datasets = {
        ("transactions", "1"): lines_df,
        ("transactions", "2"): lines_df.union(data_folder.next_delivery()),
        ("paid_purchases", "1"): cleaning.partition_paid_purchases_by_customer(
            lines_df
        ),
        ("returns", "1"): cleaning.returns(lines_df),
        ("customer_features", "1"): profiles_df,
        ("clustering_input", "1"): build_clustering_matrix(profiles_df),
        ("customer_segments", "1"): segments.get_latest_run(
            data_folder.segment_history()
        ),
    }
    catalog_root = new_scratch_path(spark, "catalog")
    return publish_datasets(Catalog(spark, catalog_root), datasets)
