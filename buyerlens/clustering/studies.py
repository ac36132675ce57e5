"""Model selection experiments for choosing an algorithm and a number of segments."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from buyerlens.clustering import mixture
from buyerlens.clustering.evaluation import SCORES, evaluate
from buyerlens.clustering.kmeans import (
    MAX_ITERATIONS,
    KMeansFit,
    fit_kmeans,
    refit_kmeans,
)
from buyerlens.clustering.points import PointSet, Segmentation, explode_labels
from buyerlens.clustering.ward import fit_ward
from buyerlens.model import DEFAULT_TRAINING_SETTINGS, SegmentModel, TrainingSettings
from buyerlens.operators.agreement import adjusted_rand_index
from buyerlens.operators.segments import cluster_profiles
from buyerlens.schema import CUSTOMER_ID
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import create_small_table

CLUSTER_COUNTS = tuple(range(2, 11))
SEED = DEFAULT_TRAINING_SETTINGS.seed

# A single initialisation can end in a poor local optimum and put a false elbow in the inertia curve.
_EXPLORATORY_STARTS = 10
_POINT_ARRAY_TYPE = "array<array<double>>"


def kmeans_for(points: PointSet, cluster_counts: Sequence[int]) -> list[KMeansFit]:
    """Fit exploratory k-means for each cluster count, keeping the best of ten initialisations."""
    settings_grid = [
        TrainingSettings(k, SEED, _EXPLORATORY_STARTS) for k in cluster_counts
    ]
    return fit_kmeans(points, settings_grid)


def mixtures_for(
    points: PointSet, cluster_counts: Sequence[int]
) -> list[mixture.Mixture]:
    """Fit a Gaussian mixture per component count, keeping the best of several initialisations."""
    settings_grid = [TrainingSettings(k, SEED, mixture.STARTS) for k in cluster_counts]
    return mixture.fit_mixtures(points, settings_grid)


ALGORITHMS = {"kmeans": kmeans_for, "gaussian_mixture": mixtures_for, "ward": fit_ward}

# The best candidate for each algorithm, as name -> (algorithm, number of clusters).
CANDIDATES = {
    "KMeans_2": ("kmeans", 2),
    "GMM_2": ("gaussian_mixture", 2),
    "Agglomerative_4": ("ward", 4),
}


def kmeans_sweep(
    points: PointSet, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return the k-means centroids, cluster sizes, inertia and three quality scores for each k."""
    fits = kmeans_for(points, cluster_counts)
    rows = [
        (k, fit.centroids.tolist(), fit.sizes.tolist(), fit.inertia)
        for k, fit in zip(cluster_counts, fits)
    ]
    schema = {
        "k": "int",
        "centroids": _POINT_ARRAY_TYPE,
        "cluster_sizes": "array<bigint>",
        "inertia": "double",
    }
    return _build_scored_model_table(points, fits, rows, schema)


def mixture_sweep(
    points: PointSet, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return mixture parameters, log-likelihood, AIC, BIC and quality scores for each k."""
    fits = mixtures_for(points, cluster_counts)
    rows = [
        (
            k,
            fit.weights.tolist(),
            fit.means.tolist(),
            fit.covariances.reshape(k, -1).tolist(),
            fit.log_likelihood,
            fit.aic(),
            fit.bic(points.size),
            fit.converged,
        )
        for k, fit in zip(cluster_counts, fits)
    ]
    schema = {
        "k": "int",
        "weights": "array<double>",
        "means": _POINT_ARRAY_TYPE,
        "covariances": _POINT_ARRAY_TYPE,
        "log_likelihood": "double",
        "aic": "double",
        "bic": "double",
        "converged": "boolean",
    }
    return _build_scored_model_table(points, fits, rows, schema)


def lookup_by_model_no(values: Sequence) -> Column:
    """Return the element of ``values`` (one per segmentation) at the row's ``model_no``."""
    return get(lit(list(values)), col("model_no"))


def get_labels_by_model(
    labelled_df: DataFrame, key: str, key_values: Sequence
) -> DataFrame:
    """Explode labels to one row per segmentation and customer, with ``key`` from ``key_values``."""
    key_col = lookup_by_model_no(key_values).alias(key)
    return explode_labels(labelled_df).select(key_col, "*").drop("model_no")


def build_profiles_by_model(
    labelled_df: DataFrame, features_df: DataFrame, key: str, key_values: Sequence
) -> DataFrame:
    """Compute size, share and median untransformed model features per segmentation and cluster."""
    feature_cols = [
        name
        for name in labelled_df.columns
        if name not in (CUSTOMER_ID, "cell", "labels")
    ]
    members_df = labelled_df.select(CUSTOMER_ID, "labels").join(
        features_df, CUSTOMER_ID
    )
    exploded_df = get_labels_by_model(
        materialize(members_df.select("labels", *feature_cols), "members"),
        key,
        key_values,
    )
    return cluster_profiles(
        exploded_df, ["cluster_no"], within=[key], measures=feature_cols
    )


def kmeans_profiles(
    points: PointSet,
    features_df: DataFrame,
    cluster_counts: Sequence[int] = range(3, 8),
) -> DataFrame:
    """Return the scaled centroid and the profile in original units for each k and cluster."""
    fits = kmeans_for(points, cluster_counts)
    centroids_df = create_small_table(
        points.spark,
        [
            (k, cluster_no, centroid)
            for k, fit in zip(cluster_counts, fits)
            for cluster_no, centroid in enumerate(fit.centroids.tolist())
        ],
        {"k": "int", "cluster_no": "int", "centroid": "array<double>"},
    )
    profiles_df = build_profiles_by_model(
        points.label(fits), features_df, "k", cluster_counts
    )
    return centroids_df.join(profiles_df, ["k", "cluster_no"])


def kmeans_stability(
    points: PointSet,
    cluster_counts: Sequence[int] = (6, 7),
    init_counts: Sequence[int] = (1, DEFAULT_TRAINING_SETTINGS.starts),
    seeds: Sequence[int] = range(10),
) -> DataFrame:
    """Compute the adjusted Rand index between each seed's fit and the default seed's fit.

    Fits are compared and summarised per k and number of initialisations.
    """
    all_seeds = [SEED, *seeds]
    settings_grid = [
        TrainingSettings(k, seed, init_count)
        for k, init_count, seed in product(cluster_counts, init_counts, all_seeds)
    ]
    fits = fit_kmeans(points, settings_grid)
    baseline_label = get("labels", col("model_no") - col("model_no") % len(all_seeds))
    crosstab_df = (
        points.label(fits)
        .select("labels", posexplode("labels").alias("model_no", "own"))
        .groupBy("model_no", baseline_label.alias("standard"), "own")
        .agg(count("*").alias("customers"))
    )
    ari_df = adjusted_rand_index(crosstab_df, ["model_no"], "standard", "own")
    rows = [
        (
            settings.clusters,
            settings.starts,
            settings.seed,
            fit.centroids.tolist(),
            fit.inertia,
        )
        for settings, fit in zip(settings_grid, fits)
    ]
    schema = {
        "k": "int",
        "starts": "int",
        "random_seed": "int",
        "centroids": _POINT_ARRAY_TYPE,
        "inertia": "double",
    }
    non_baseline_ari = when(col("random_seed") != SEED, col("adjusted_rand_index"))
    settings_window = Window.partitionBy("k", "starts")
    ari_stats = {
        "mean_ari": avg(non_baseline_ari).over(settings_window),
        "min_ari": F.min(non_baseline_ari).over(settings_window),
        "max_ari": F.max(non_baseline_ari).over(settings_window),
        "std_ari": stddev_samp(non_baseline_ari).over(settings_window),
    }
    comparison_df = _build_model_table(points, rows, schema).join(ari_df, "model_no")
    return comparison_df.withColumns(ari_stats).drop("model_no")


def warm_start(
    points: PointSet, model: SegmentModel, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Refit k-means from the stored model's centroids and return a row per cluster and feature."""
    fit = refit_kmeans(points, model.centroids, max_iterations)
    clusters = zip(model.segment_names, fit.centroids, fit.sizes, fit.cluster_inertias)
    rows = [
        (cluster_no, feature, name, value, size, inertia, fit.iterations)
        for cluster_no, (name, centroid, size, inertia) in enumerate(clusters)
        for feature, value in zip(model.features, centroid)
    ]
    schema = {
        "cluster_no": "int",
        "feature": "string",
        "segment_name": "string",
        "centroid_value": "double",
        "customer_count": "bigint",
        "cluster_inertia": "double",
        "rounds": "int",
    }
    return create_small_table(points.spark, rows, schema)


def _build_model_table(
    points: PointSet, rows: Sequence[tuple], schema: dict[str, str]
) -> DataFrame:
    indexed_rows = [(model_no, *row) for model_no, row in enumerate(rows)]
    return create_small_table(points.spark, indexed_rows, {"model_no": "int", **schema})


def _build_scored_model_table(
    points: PointSet,
    fits: Sequence[Segmentation],
    rows: Sequence[tuple],
    schema: dict[str, str],
) -> DataFrame:
    scores_df = evaluate(points, fits).select("model_no", *SCORES)
    return (
        _build_model_table(points, rows, schema)
        .join(scores_df, "model_no")
        .drop("model_no")
    )
