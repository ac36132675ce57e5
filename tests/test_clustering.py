"""Tests comparing fitted clustering models with single-machine reference implementations."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from buyerlens.clustering import kmeans, studies
from buyerlens.clustering.kmeans import fit_kmeans
from buyerlens.clustering.points import PointSet
from buyerlens.model import TrainingSettings
from buyerlens.operators.preprocessing import build_clustering_matrix
from buyerlens.plans.selection import run_model_selection
from buyerlens.queries import modelling
from buyerlens.schema import MODEL_FEATURES
from buyerlens.sources.folder import DataFolder
from tests import brute_force
from tests.support import index_by_key, collect_rows


@pytest.fixture
def profiles(data_dir) -> pd.DataFrame:
    return brute_force.read_table(data_dir, "customer_profiles").sort_values(
        "customer_id"
    )


@pytest.fixture
def points(profiles) -> np.ndarray:
    return brute_force.standardise_features(profiles).to_numpy()


def collect_labels_by(labels_df, group_column: str) -> dict:
    """Return the cluster labels for each value of ``group_column``, ordered by customer ID."""
    labels_pdf = labels_df.toArrow().to_pandas().sort_values("customer_id")
    return {
        key: rows.cluster_no.to_numpy()
        for key, rows in labels_pdf.groupby(group_column)
    }


def assert_scores(row: dict, points: np.ndarray, labels: np.ndarray) -> None:
    assert row["silhouette"] == pytest.approx(
        brute_force.silhouette(points, labels), abs=0.002
    )
    assert row["calinski_harabasz"] == pytest.approx(
        brute_force.calinski_harabasz(points, labels)
    )
    assert row["davies_bouldin"] == pytest.approx(
        brute_force.davies_bouldin(points, labels)
    )


def assert_converged(centroids, points: np.ndarray) -> np.ndarray:
    labels = brute_force.nearest(points, centroids)
    assert len(set(labels)) == len(centroids)
    assert (
        np.linalg.norm(
            brute_force.cluster_means(points, labels) - centroids, axis=1
        ).max()
        < 0.1
    )
    return labels


def assert_profile(row: dict, members: pd.DataFrame, total_customers: int) -> None:
    assert row["customer_count"] == len(members)
    assert row["customer_percent"] == pytest.approx(
        100 * len(members) / total_customers
    )
    for name in MODEL_FEATURES:
        assert row[f"median_{name}"] == pytest.approx(members[name].median())


def single_gaussian_likelihood(points: np.ndarray) -> float:
    responsibilities = np.ones((len(points), 1))
    return brute_force.log_likelihood(
        points, *brute_force.estimate_mixture_parameters(points, responsibilities)
    )


def test_warm_start_matches_lloyds_algorithm(spark, data_dir, profiles):
    package = (
        brute_force.read_table(data_dir, "model_packages")
        .set_index("model_version")
        .loc["3"]
    )
    log_features = brute_force.logged(profiles, package.feature_order).to_numpy()
    points = (log_features - package.scaler_mean) / package.scaler_scale
    centroids, iterations = brute_force.run_lloyd(points, np.stack(package.centroids))
    labels = brute_force.nearest(points, centroids)

    actual = index_by_key(
        modelling.kmeans_warm_start(spark, data_dir), "cluster_no", "feature"
    )
    assert len(actual) == centroids.size
    for (cluster, axis), value in np.ndenumerate(centroids):
        row = actual[cluster, package.feature_order[axis]]
        members = points[labels == cluster]
        assert (row["customer_count"], row["rounds"]) == (len(members), iterations)
        assert row["centroid_value"] == pytest.approx(value, abs=1e-9)
        expected_inertia = ((members - centroids[cluster]) ** 2).sum()
        assert row["cluster_inertia"] == pytest.approx(expected_inertia, abs=1e-7)


def test_kmeans_sweep(spark, data_dir, points):
    actual = index_by_key(modelling.kmeans_k_sweep(spark, data_dir), "k")
    assert sorted(actual) == list(range(2, 11))
    for k, row in actual.items():
        labels = assert_converged(row["centroids"], points)
        assert row["cluster_sizes"] == np.bincount(labels, minlength=k).tolist()
        min_sq_distances = brute_force.squared_distances(points, row["centroids"]).min(
            axis=1
        )
        assert row["inertia"] == pytest.approx(min_sq_distances.sum())
        assert row["inertia"] <= 1.1 * brute_force.best_kmeans_inertia(points, k)
        assert_scores(row, points, labels)


def test_kmeans_profiles(spark, data_dir, profiles, points):
    actual = index_by_key(
        modelling.kmeans_profiles_by_k(spark, data_dir), "k", "cluster_no"
    )
    assert len(actual) == 25
    for k in range(3, 8):
        labels = assert_converged(
            [actual[k, cluster]["centroid"] for cluster in range(k)], points
        )
        for cluster in range(k):
            assert_profile(
                actual[k, cluster], profiles[labels == cluster], len(profiles)
            )


def test_kmeans_stability(spark, data_dir, points):
    actual = index_by_key(
        modelling.kmeans_stability_study(spark, data_dir), "k", "starts", "random_seed"
    )
    assert len(actual) == 44
    best_inertias = {k: brute_force.best_kmeans_inertia(points, k) for k in (6, 7)}
    for (k, starts, _), row in actual.items():
        labels = assert_converged(row["centroids"], points)
        baseline_labels = brute_force.nearest(
            points, actual[k, starts, 42]["centroids"]
        )
        expected_ari = brute_force.adjusted_rand_index(baseline_labels, labels)
        assert row["adjusted_rand_index"] == pytest.approx(expected_ari)
        assert starts == 1 or row["inertia"] <= 1.02 * best_inertias[k]
        ari_scores = pd.Series(
            [actual[k, starts, seed]["adjusted_rand_index"] for seed in range(10)]
        )
        for statistic in ("mean", "min", "max", "std"):
            assert row[f"{statistic}_ari"] == pytest.approx(ari_scores.agg(statistic))


def test_gaussian_mixture_sweep(spark, data_dir, points):
    actual = index_by_key(modelling.gaussian_mixture_sweep(spark, data_dir), "k")
    assert sorted(actual) == list(range(2, 11))
    for k, row in actual.items():
        covariances = np.reshape(row["covariances"], (k, 8, 8))
        assert (covariances == covariances.mT).all()
        assert np.linalg.eigvalsh(covariances).min() > 0
        assert sum(row["weights"]) == pytest.approx(1)
        parameters = (row["weights"], row["means"], covariances)
        log_likelihood = brute_force.log_likelihood(points, *parameters)
        assert row["converged"]
        assert log_likelihood > single_gaussian_likelihood(points)
        assert row["log_likelihood"] == pytest.approx(log_likelihood)
        assert row["aic"] == pytest.approx(2 * (45 * k - 1) - 2 * log_likelihood)
        assert row["bic"] == pytest.approx(
            (45 * k - 1) * math.log(len(points)) - 2 * log_likelihood
        )
        labels = brute_force.weighted_log_densities(points, *parameters).argmax(axis=1)
        assert_scores(row, points, labels)


def test_mixture_memberships_are_stable_under_em_step(spark, data_dir, points):
    memberships_df = modelling.gaussian_mixture_memberships(spark, data_dir)
    memberships_pdf = memberships_df.toArrow().to_pandas().sort_values("customer_id")
    responsibilities = memberships_pdf[["probability_0", "probability_1"]].to_numpy()
    assert responsibilities.sum(axis=1) == pytest.approx(1)
    assert (memberships_pdf.cluster_no == responsibilities.argmax(axis=1)).all()
    assert set(memberships_pdf.cluster_no) == {0, 1}
    assert len(np.unique(np.hstack([points, responsibilities]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    refit_params = brute_force.estimate_mixture_parameters(points, responsibilities)
    refit_labels = brute_force.weighted_log_densities(points, *refit_params).argmax(
        axis=1
    )
    assert (refit_labels == memberships_pdf.cluster_no).mean() >= 0.98
    assert brute_force.log_likelihood(
        points, *refit_params
    ) > single_gaussian_likelihood(points)


def test_ward_levels_are_nested_min_cost_merges_and_approximate_exact_ward(
    spark, data_dir, points
):
    levels = collect_labels_by(modelling.ward_hierarchy_sweep(spark, data_dir), "k")
    scores = index_by_key(modelling.ward_hierarchy_scores(spark, data_dir), "k")
    exact_inertias = brute_force.ward_inertias(points)
    assert sorted(levels) == list(range(2, 11))
    for k, labels in levels.items():
        assert set(labels) == set(range(k))
        assert brute_force.inertia(points, labels) <= 1.2 * exact_inertias[k]
        assert_scores(scores[k], points, labels)
    for coarse, fine in pairwise(levels.values()):
        assert len(set(zip(coarse, fine))) == len(set(fine))
        sizes = np.bincount(fine)
        means = brute_force.cluster_means(points, fine)
        merge_costs = brute_force.squared_distances(means, means) / (
            1 / sizes[:, None] + 1 / sizes
        )
        inertia_increase = brute_force.inertia(points, coarse) - brute_force.inertia(
            points, fine
        )
        assert inertia_increase == pytest.approx(
            merge_costs[np.triu_indices(len(sizes), 1)].min()
        )


def test_candidate_model_comparison_and_profiles(spark, data_dir, profiles, points):
    comparison_df = modelling.candidate_model_comparison(spark, data_dir)
    labels = collect_labels_by(comparison_df, "model_name")
    cluster_counts = {
        name: len(set(model_labels)) for name, model_labels in labels.items()
    }
    assert cluster_counts == {"KMeans_2": 2, "GMM_2": 2, "Agglomerative_4": 4}
    assert brute_force.nearest_centroid_agreement(points, labels["KMeans_2"]) >= 0.99
    exact_ward_inertia = brute_force.ward_inertias(points)[4]
    assert (
        brute_force.inertia(points, labels["Agglomerative_4"])
        <= 1.2 * exact_ward_inertia
    )
    memberships_df = modelling.gaussian_mixture_memberships(spark, data_dir).orderBy(
        "customer_id"
    )
    assert labels["GMM_2"].tolist() == [
        row.cluster_no for row in memberships_df.collect()
    ]

    sizes = index_by_key(
        comparison_df.drop("customer_id").distinct(), "model_name", "cluster_no"
    )
    cluster_profiles = collect_rows(
        modelling.candidate_cluster_profiles(spark, data_dir)
    )
    assert len(cluster_profiles) == len(sizes) == 8
    for row in cluster_profiles:
        name, cluster = row["model_name"], row["cluster_no"]
        assert sizes[name, cluster].items() <= row.items()
        assert_profile(row, profiles[labels[name] == cluster], len(profiles))


def test_model_selection_accounts_for_total_variance(spark, data_dir, points):
    actual = index_by_key(
        modelling.model_selection_study(spark, data_dir), "algorithm", "k"
    )
    assert len(actual) == 27
    for row in actual.values():
        sizes = np.array(row["cluster_sizes"])
        means = np.array(row["cluster_means"])
        assert sizes.sum() == len(points)
        assert (np.diff(sizes) <= 0).all()
        assert sizes @ means / len(points) == pytest.approx(0, abs=1e-9)
        assert row["inertia"] + sizes @ (means**2).sum(axis=1) == pytest.approx(
            (points**2).sum()
        )
    assert (np.diff([actual["ward", k]["inertia"] for k in range(2, 11)]) <= 0).all()


def test_model_selection_scores_match_written_labels(spark, data_dir, points, tmp_path):
    matrix_df = build_clustering_matrix(DataFolder(spark, data_dir).customer_profiles())
    run = run_model_selection(spark, matrix_df, str(tmp_path), cluster_counts=[2, 7])
    for row in collect_rows(run.read("comparison", "table")):
        assert_scores(
            row,
            points,
            collect_labels_by(run.read(row["algorithm"], "labels"), "k")[row["k"]],
        )


def test_sweep_fits_each_distinct_initialisation_on_all_points(spark, monkeypatch):
    corners = np.array([[0, 0], [0, 1], [9, 0], [9, 1]], dtype=float)
    local_optimum = np.array([[4.5, 0], [4.5, 1]])
    global_optimum = np.array([[0, 0.5], [9, 0.5]])
    monkeypatch.setattr(
        kmeans, "seed_centroids", lambda *_: [local_optimum, global_optimum]
    )
    with PointSet(make_matrix_df(spark, corners)) as point_set:
        assert studies.kmeans_for(point_set, [2])[0].inertia == 1


def make_matrix_df(spark, points: np.ndarray):
    matrix_pdf = (
        pd.DataFrame(points).add_prefix("x").assign(customer_id=range(len(points)))
    )
    return spark.createDataFrame(matrix_pdf)


def collect_fit_labels(point_set: PointSet, fits) -> list[np.ndarray]:
    labels_df = studies.get_labels_by_model(
        point_set.label(fits), "fit", range(len(fits))
    )
    return list(collect_labels_by(labels_df, "fit").values())


def test_ward_is_exact_with_one_point_per_cell(spark):
    points = np.random.default_rng(0).normal(size=(200, 3))
    exact_inertias = brute_force.ward_inertias(points)
    with PointSet(make_matrix_df(spark, points)) as point_set:
        levels = collect_fit_labels(
            point_set, studies.ALGORITHMS["ward"](point_set, [2, 7, 40])
        )
    inertias = [brute_force.inertia(points, labels) for labels in levels]
    assert inertias == pytest.approx(
        [exact_inertias[2], exact_inertias[7], exact_inertias[40]]
    )


def test_kmeans_fit_is_independent_of_row_order_and_task_count(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 3)) + 6 * rng.integers(0, 2, size=(1500, 3))
    matrix_df = make_matrix_df(spark, points)
    settings = [TrainingSettings(8, seed=5, starts=3)]
    with PointSet(matrix_df, cell_count=60, tasks=1) as single_task_points:
        (first_fit,) = fit_kmeans(single_task_points, settings)
    with PointSet(
        matrix_df.orderBy("x1").repartition(5), cell_count=60, tasks=70
    ) as multi_task_points:
        (second_fit,) = fit_kmeans(multi_task_points, settings)
    assert first_fit.sizes.tolist() == second_fit.sizes.tolist()
    assert first_fit.centroids == pytest.approx(second_fit.centroids)


@pytest.mark.parametrize("algorithm", studies.ALGORITHMS)
def test_handles_few_distinct_points_with_skewed_duplicate_counts(spark, algorithm):
    points = np.repeat([[0.0, 0], [1, 0], [0, 2], [5, 5]], [4000, 1000, 1, 1], axis=0)
    with PointSet(make_matrix_df(spark, points)) as point_set:
        exact_k_labels, excess_k_labels = collect_fit_labels(
            point_set, studies.ALGORITHMS[algorithm](point_set, [4, 6])
        )
    for labels in (exact_k_labels, excess_k_labels):
        assert sorted(np.unique(labels, return_counts=True)[1]) == [1, 1, 1000, 4000]
