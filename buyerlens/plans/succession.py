"""Jobs that create a new version of a registered model. Existing versions are immutable."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buyerlens.clustering.matching import align_to_previous_model
from buyerlens.clustering.training import validate_feature_matrix, train_model
from buyerlens.errors import ModelPackageError
from buyerlens.model import DEFAULT_TRAINING_SETTINGS, SegmentModel
from buyerlens.operators import features, preprocessing, scoring
from buyerlens.plans.runs import log_job_metrics
from buyerlens.plans.stages import write_segments
from buyerlens.plans.workflows import DEFAULT_MODEL_NAME
from buyerlens.schema import CUSTOMER_ID, SEGMENT_TYPES
from buyerlens.sources import packages
from buyerlens.sources.scratch import materialize
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import Source, read_table
from buyerlens.validation import (
    conform_to_schema,
    conform_lines,
    require_named_segments,
)


def rename_segments(
    spark: SparkSession,
    model: SegmentModel | str,
    names: Mapping[int, str],
    segments: Source,
    registry: str,
    new_version: str,
    output: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> dict:
    """Register a model version with new segment names and relabel the existing assignments.

    ``names`` maps cluster numbers to analyst-supplied names, which are used verbatim. Nothing is
    refitted or rescored. The job fails before writing if a cluster in the model or in ``segments``
    has no name, or if ``names`` refers to an unknown cluster.
    """
    if not isinstance(model, SegmentModel):
        model = packages.load_model(spark, model)
    names, clusters = dict(names), range(len(model.centroids))
    if unnamed := [cluster_no for cluster_no in clusters if not names.get(cluster_no)]:
        raise ModelPackageError(f"the clusters {unnamed} have no name")
    if unknown := [cluster_no for cluster_no in names if cluster_no not in clusters]:
        raise ModelPackageError(f"the model has no clusters {unknown}")
    renamed_model = replace(
        model, segment_names=tuple(names[cluster_no] for cluster_no in clusters)
    )
    relabelled_df = conform_to_schema(
        read_table(spark, segments), SEGMENT_TYPES, "segments"
    ).select(
        CUSTOMER_ID,
        "cluster_no",
        col("segment_name").alias("previous_segment_name"),
        scoring.segment_name(renamed_model.segment_names).alias("segment_name"),
        lit(new_version).alias("model_version"),
    )
    require_named_segments(relabelled_df)
    registered_model = _register_and_reload(
        spark, renamed_model, registry, model_name, new_version
    )
    return log_job_metrics(
        "renaming", write_segments(relabelled_df, registered_model, output)
    )


def retrain_successor(
    spark: SparkSession,
    lines: Source,
    delivery: Source,
    registry: str | DataFrame,
    model_version: str,
    output: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> dict:
    """Retrain on the transaction history plus a new batch, keeping the current model's segments.

    New clusters are renumbered to maximise the number of customers whose cluster is unchanged.
    The model is registered under the next available version in ``registry``, or in
    ``<output>/models`` if ``registry`` is a DataFrame. ``<output>/segments`` contains each
    customer's previous and new cluster.
    """
    output_dir = Location(spark, output)
    current_model = packages.find_model(spark, registry, model_name, model_version)
    history_df, batch_df = (
        conform_lines(read_table(spark, source)) for source in (lines, delivery)
    )
    customers_df = materialize(
        features.features_from_lines(history_df.union(batch_df)), "features"
    )
    scaler = preprocessing.fit_scaler(customers_df)
    matrix = preprocessing.apply_scaler(customers_df, scaler)
    validate_feature_matrix(matrix)
    settings = replace(DEFAULT_TRAINING_SETTINGS, clusters=len(current_model.centroids))
    new_model = align_to_previous_model(
        customers_df, train_model(matrix, scaler, settings), current_model
    )

    registry_path = (
        (output_dir / "models").path if isinstance(registry, DataFrame) else registry
    )
    versions_df = packages.read_registry(
        spark, (Location(spark, registry_path) / model_name).path
    )
    if isinstance(registry, DataFrame):
        versions_df = versions_df.select("model_version").union(
            registry.select("model_version")
        )
    new_version = packages.get_next_version(versions_df)
    registered_model = _register_and_reload(
        spark, new_model, registry_path, model_name, new_version
    )

    previous_df = scoring.with_segment(customers_df, current_model)
    previous_df = previous_df.withColumnRenamed("cluster_no", "previous_cluster_no")
    rescored_df = scoring.with_segment(previous_df, registered_model)
    segments_df = rescored_df.select(
        CUSTOMER_ID, "previous_cluster_no", "cluster_no", "segment_name"
    )
    write_metrics = write_segments(
        segments_df, registered_model, (output_dir / "segments").path
    )
    return log_job_metrics(
        "retraining",
        {"model_version": new_version, **registered_model.training, **write_metrics},
    )


def _register_and_reload(
    spark: SparkSession, model: SegmentModel, registry: str, name: str, version: str
) -> SegmentModel:
    """Register the model and return a validated copy reloaded from the registry."""
    packages.register_model(spark, model, registry, name, version)
    return packages.find_model(spark, registry, name, version)
