"""Tests for the training job and segment naming."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from buyerlens.clustering.naming import SEGMENT_NAMES, generate_segment_names
from buyerlens.errors import DataQualityError, SchemaError
from buyerlens.model import TrainingSettings
from buyerlens.plans import stages
from buyerlens.queries import modelling
from buyerlens.schema import MODEL_FEATURES
from buyerlens.sources.packages import load_model
from tests import brute_force
from tests.support import assert_well_trained, index_by_key


@pytest.fixture(scope="module")
def prepared(spark, awkward_dir, tmp_path_factory):
    """Return the clustering matrix and the path to its preprocessing artefacts."""
    output_dir = tmp_path_factory.mktemp("prepared")
    matrix_path = str(output_dir / "matrix")
    artefacts_path = str(output_dir / "artefacts")
    stages.preprocess(
        spark, f"{awkward_dir}/customer_profiles.parquet", matrix_path, artefacts_path
    )
    return spark.read.parquet(matrix_path), artefacts_path


def test_training_quality_matches_fifty_restart_baseline(spark, data_dir):
    segments_df = modelling.train_segmentation_model(spark, data_dir)
    assert_well_trained(
        segments_df, brute_force.read_table(data_dir, "customer_profiles")
    )


def test_model_summary_is_consistent_with_centroids(spark, awkward_dir):
    rows = index_by_key(
        modelling.trained_model_summary(spark, awkward_dir), "cluster_no"
    )
    profiles = brute_force.read_table(awkward_dir, "customer_profiles")
    points = brute_force.standardise_features(profiles).to_numpy()
    labels = brute_force.nearest(
        points, [rows[cluster_no]["centroid"] for cluster_no in range(6)]
    )
    for cluster_no, row in rows.items():
        assert row["segment_name"] == SEGMENT_NAMES[cluster_no]
        assert row["customer_count"] == (labels == cluster_no).sum()
        assert row["silhouette_score"] == pytest.approx(
            brute_force.silhouette(points, labels)
        )


def test_package_metadata_matches_written_segments(spark, tmp_path, prepared):
    package_path = str(tmp_path / "model")
    output_path = str(tmp_path / "segments")
    stages.train(
        spark,
        *prepared,
        package_path,
        output_path,
        TrainingSettings(clusters=4, seed=1, starts=5),
    )
    labelled_pdf = (
        prepared[0]
        .join(spark.read.parquet(output_path), "customer_id")
        .toArrow()
        .to_pandas()
    )
    model = load_model(spark, package_path)
    points = labelled_pdf[list(model.features)].to_numpy()
    labels = labelled_pdf.cluster_no.to_numpy()

    assert len(set(model.segment_names)) == 4
    assert model.training == {
        "model_type": "k-means",
        "n_clusters": 4,
        "random_state": 1,
        "n_init": 5,
        "training_customers": len(points),
        "inertia": pytest.approx(brute_force.inertia(points, labels), rel=1e-3),
        "cluster_sizes": {
            str(cluster_no): size for cluster_no, size in enumerate(np.bincount(labels))
        },
        "silhouette_score": pytest.approx(brute_force.silhouette(points, labels)),
        "calinski_harabasz_score": pytest.approx(
            brute_force.calinski_harabasz(points, labels)
        ),
        "davies_bouldin_score": pytest.approx(
            brute_force.davies_bouldin(points, labels)
        ),
    }


@pytest.mark.parametrize(
    ("spoil", "error", "message"),
    [
        (lambda df: df.select(*df.columns[::-1]), SchemaError, "columns must be"),
        (lambda df: df.withColumn("extra", lit(1.0)), SchemaError, "columns must be"),
        (
            lambda df: df.withColumn("recency", lit(np.inf)),
            DataQualityError,
            "recency is missing",
        ),
        (lambda df: df.union(df), DataQualityError, "repeated"),
        (
            lambda df: df.where("customer_id < 3"),
            DataQualityError,
            "cannot form 6 clusters",
        ),
        (lambda df: df.limit(0), DataQualityError, "no customers"),
    ],
)
def test_training_rejects_invalid_matrix(
    spark, tmp_path, prepared, spoil, error, message
):
    matrix_df, artefacts_path = prepared
    with pytest.raises(error, match=message):
        stages.train(
            spark,
            spoil(matrix_df),
            artefacts_path,
            str(tmp_path / "a"),
            str(tmp_path / "b"),
        )
    assert not list(tmp_path.iterdir())


def test_segment_names_reflect_cluster_medians(spark, sample_dir):
    profiles_by_name = index_by_key(
        modelling.name_segments_from_profiles(spark, sample_dir), "segment_name"
    )

    def find_segment(select_fn, feature: str) -> str:
        return select_fn(
            profiles_by_name,
            key=lambda name: profiles_by_name[name][f"median_{feature}"],
        )

    assert len(profiles_by_name) == 6
    assert sum(
        row["customer_percent"] for row in profiles_by_name.values()
    ) == pytest.approx(100)
    assert "High-Value" in find_segment(max, "monetary_value")
    assert "Low-Value" in find_segment(min, "monetary_value")
    assert "Postage-Heavy" in find_segment(max, "postage_invoice_share")
    assert "High-Return" in find_segment(max, "observed_merchandise_return_value_rate")


def test_named_profiles_match_trained_clusters(spark, awkward_dir):
    profiles_by_cluster = index_by_key(
        modelling.name_segments_from_profiles(spark, awkward_dir), "cluster_no"
    )
    assignments = (
        modelling.train_segmentation_model(spark, awkward_dir).toArrow().to_pandas()
    )
    members = brute_force.read_table(awkward_dir, "customer_profiles").merge(
        assignments
    )
    assert len({row["segment_name"] for row in profiles_by_cluster.values()}) == 6
    for cluster_no, cluster_members in members.groupby("cluster_no"):
        row = profiles_by_cluster[cluster_no]
        assert row["customer_count"] == len(cluster_members)
        for feature in MODEL_FEATURES:
            assert row[f"median_{feature}"] == pytest.approx(
                cluster_members[feature].median()
            )
        # Postage share is constant in this dataset, so it must not appear in any name or trait.
        assert "Postage" not in row["segment_name"] + row["traits"]


def test_generates_unique_names_for_atypical_profiles():
    profiles = np.zeros((4, 8))
    profiles[0, 7] = 4
    profiles[1, [3, 5]] = -2, 3
    assert generate_segment_names(profiles) == (
        SEGMENT_NAMES[4],
        "Larger-Basket Narrow-Range Customers",
        "Average Customers",
        "Average Customers 2",
    )
