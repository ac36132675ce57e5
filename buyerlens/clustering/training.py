"""Training the segmentation model and profiling its clusters."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from buyerlens.clustering.evaluation import SCORES, evaluate
from buyerlens.clustering.kmeans import NearestCentroid, fit_kmeans
from buyerlens.clustering.naming import (
    generate_segment_names,
    order_and_name_clusters,
    get_strongest_traits,
)
from buyerlens.clustering.points import PointSet
from buyerlens.errors import DataQualityError
from buyerlens.model import (
    DEFAULT_TRAINING_SETTINGS,
    Scaler,
    SegmentModel,
    TrainingSettings,
)
from buyerlens.operators.preprocessing import (
    apply_scaler,
    fit_scaler,
    scaled_feature_columns,
)
from buyerlens.operators.scoring import (
    segment_name,
    with_nearest_centroid,
    with_segment,
)
from buyerlens.operators.segments import cluster_profiles
from buyerlens.schema import MATRIX_COLUMNS, MODEL_FEATURES, SEGMENT_COLUMNS
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import create_small_table
from buyerlens.validation import (
    collect_bounded,
    build_non_finite_checks,
    require_exact_columns,
    require_valid_customers,
)

_TRAINING_METADATA_TYPES = {
    "model_type": "string",
    "random_state": "int",
    "n_init": "int",
    "training_customers": "bigint",
    "inertia": "double",
    **{f"{name}_score": "double" for name in SCORES},
}


def validate_feature_matrix(matrix_df: DataFrame) -> None:
    """Raise unless the matrix has the model's columns, finite values and unique customers."""
    require_exact_columns(matrix_df, MATRIX_COLUMNS, "clustering matrix")
    checks = build_non_finite_checks({name: col(name) for name in MODEL_FEATURES})
    require_valid_customers(matrix_df, checks, "clustering matrix")


def train_model(
    matrix_df: DataFrame,
    scaler: Scaler,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> SegmentModel:
    """Fit k-means to a matrix scaled by ``scaler``, name the clusters and record quality scores."""
    with PointSet(matrix_df) as points:
        model = _fit_and_name(points, scaler, settings)
        metrics = evaluate(points, [NearestCentroid(np.array(model.centroids))]).first()
    scores = {f"{name}_score": metrics[name] for name in SCORES}
    return SegmentModel(
        scaler, model.centroids, model.segment_names, {**model.training, **scores}
    )


def assign_matrix_segments(matrix_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Assign a segment to each row of an already scaled feature matrix."""
    assigned_df = with_nearest_centroid(matrix_df, model.features, model.centroids)
    segments_df = assigned_df.withColumn(
        "segment_name", segment_name(model.segment_names)
    )
    return segments_df.select(*SEGMENT_COLUMNS)


def model_summary(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """Return one row per segment, each including the model's training settings and scores."""
    metadata = [model.training[name] for name in _TRAINING_METADATA_TYPES]
    sizes = model.training["cluster_sizes"]
    rows = [
        (cluster_no, name, sizes[str(cluster_no)], centroid, *metadata)
        for cluster_no, (name, centroid) in enumerate(
            zip(model.segment_names, model.centroids)
        )
    ]
    schema = {
        "cluster_no": "int",
        "segment_name": "string",
        "customer_count": "bigint",
        "centroid": "array<double>",
    }
    return create_small_table(spark, rows, schema | _TRAINING_METADATA_TYPES)


def train_and_name_clusters(
    features_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
) -> DataFrame:
    """Train a model and name each cluster by how its feature medians differ from the average.

    Returns one row per cluster with its name, the traits used to name it, its size and its medians.
    """
    scaler = fit_scaler(features_df)
    with PointSet(apply_scaler(features_df, scaler)) as points:
        model = _fit_and_name(points, scaler, settings)
    members_df = with_segment(features_df, model).select("cluster_no", *model.features)
    profiles_df = cluster_profiles(materialize(members_df, "members"), ["cluster_no"])
    medians_df = profiles_df.withColumns(
        {name: col(f"median_{name}") for name in model.features}
    )
    scaled_df = medians_df.select(
        *profiles_df.columns, array(*scaled_feature_columns(scaler).values())
    )
    clusters = sorted(collect_bounded(scaled_df, settings.clusters, "clusters"))
    scaled_medians = np.array([cluster[-1] for cluster in clusters])
    rows = [
        (
            cluster.cluster_no,
            name,
            ", ".join(get_strongest_traits(profile)),
            *cluster[1:-1],
        )
        for cluster, name, profile in zip(
            clusters, generate_segment_names(scaled_medians), scaled_medians
        )
    ]
    schema = {"cluster_no": "int", "segment_name": "string", "traits": "string"}
    return create_small_table(
        features_df.sparkSession, rows, schema | dict(profiles_df.dtypes)
    )


def _fit_and_name(
    points: PointSet, scaler: Scaler, settings: TrainingSettings
) -> SegmentModel:
    if points.size < settings.clusters:
        raise DataQualityError(
            f"{points.size} customers cannot form {settings.clusters} clusters"
        )
    (fit,) = fit_kmeans(points, [settings])
    order, names = order_and_name_clusters(fit.centroids, fit.sizes)
    metadata = {
        "model_type": "k-means",
        "n_clusters": settings.clusters,
        "random_state": settings.seed,
        "n_init": settings.starts,
        "training_customers": points.size,
        "inertia": fit.inertia,
        "cluster_sizes": {
            str(cluster_no): int(size)
            for cluster_no, size in enumerate(fit.sizes[order])
        },
    }
    return SegmentModel(
        scaler, tuple(map(tuple, fit.centroids[order].tolist())), names, metadata
    )
