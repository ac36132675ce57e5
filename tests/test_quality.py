"""Compare clustering quality metrics for stored runs with brute-force implementations."""

import numpy as np
import pandas as pd
import pytest

from buyerlens.clustering.cells import assign_cell, draw_anchors
from buyerlens.clustering.silhouette import euclidean_silhouette
from buyerlens.operators.agreement import adjusted_rand_index
from buyerlens.queries import segments
from buyerlens.sources.tables import create_small_table
from tests import brute_force
from tests.support import assert_same_rows, index_by_key


def load_labelled_runs(data_dir: str):
    """Yield the summary columns, customer IDs, points and labels of each run, oldest first."""
    scaled_features = brute_force.standardise_features(
        brute_force.read_table(data_dir, "customer_profiles")
    )
    history = brute_force.read_table(data_dir, "segment_history")
    for run_date, run in history[
        history.customer_id.isin(scaled_features.index)
    ].groupby("run_date"):
        summary = {
            "run_date": run_date,
            "customers": len(run),
            "clusters": run.cluster_no.nunique(),
        }
        points = scaled_features.loc[run.customer_id].to_numpy()
        yield summary, run.customer_id, points, run.cluster_no.to_numpy()


def score_if_defined(metric, points: np.ndarray, labels: np.ndarray) -> float | None:
    return metric(points, labels) if 1 < len(set(labels)) < len(labels) else None


def test_quality_indices_match_brute_force(spark, data_dir):
    expected = [
        {
            **summary,
            "inertia": brute_force.inertia(points, labels),
            "calinski_harabasz": score_if_defined(
                brute_force.calinski_harabasz, points, labels
            ),
            "davies_bouldin": score_if_defined(
                brute_force.davies_bouldin, points, labels
            ),
        }
        for summary, _, points, labels in load_labelled_runs(data_dir)
    ]
    assert_same_rows(segments.cluster_quality_indices(spark, data_dir), expected)


def test_euclidean_silhouette(spark, data_dir):
    expected = [
        summary
        | {"silhouette": score_if_defined(brute_force.silhouette, points, labels)}
        for summary, _, points, labels in load_labelled_runs(data_dir)
    ]
    assert_same_rows(
        segments.silhouette_euclidean(spark, data_dir), expected, tolerance=0.002
    )


def test_squared_silhouette_per_customer(spark, data_dir):
    *_, (_, customer_ids, points, labels) = load_labelled_runs(data_dir)
    distances = brute_force.squared_distances(points, points)
    scores, neighbours = brute_force.silhouettes(distances, labels)
    columns = {
        "cluster_no": labels,
        "neighbour_cluster_no": neighbours,
        "silhouette": scores,
    }
    expected = customer_ids.to_frame().assign(**columns).to_dict("records")
    assert_same_rows(segments.silhouette_squared_by_customer(spark, data_dir), expected)


@pytest.mark.parametrize("max_groups", [100_000, 700])
def test_silhouette_is_accurate_with_coarse_cells_heavy_tails_and_multiple_runs(
    spark, max_groups
):
    rng = np.random.default_rng(7)
    points = rng.standard_t(2, size=(3000, 4)) * [1, 1, 5, 0.01]
    points[:1000] = points[0]
    labels_by_run = {
        "random": rng.integers(0, 4, 3000),
        "halves": (points[:, 2] > 0).astype(int),
        "shells": np.digitize(np.linalg.norm(points, axis=1), [3, 20]),
    }
    points_pdf = pd.DataFrame(points, columns=list("abcd")).assign(
        customer_id=range(3000)
    )
    anchors = draw_anchors(spark.createDataFrame(points_pdf), list("abcd"), count=150)
    runs_pdf = pd.concat(
        points_pdf.assign(run=name, cluster_no=run_labels)
        for name, run_labels in labels_by_run.items()
    )
    labelled_df = spark.createDataFrame(runs_pdf).withColumn(
        "cell", assign_cell(list("abcd"), anchors)
    )

    actual = index_by_key(
        euclidean_silhouette(labelled_df, "run", list("abcd"), max_groups), "run"
    )
    for name, labels in labels_by_run.items():
        expected = brute_force.silhouette(points, labels)
        assert actual[name]["silhouette"] == pytest.approx(expected, abs=0.01)


def test_adjusted_rand_index_does_not_overflow_on_large_counts(spark):
    rows = [(0, 0, 4 * 10**11), (0, 1, 10**11), (1, 0, 10**11), (1, 1, 4 * 10**11)]
    crosstab_df = create_small_table(
        spark, rows, {"a": "int", "b": "int", "customers": "bigint"}
    )
    assert adjusted_rand_index(crosstab_df, [], "a", "b").first()[0] == pytest.approx(
        0.36
    )
