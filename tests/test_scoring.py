"""Tests for preprocessing, model packages and the scoring job."""

import json
import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from buyerlens.errors import DataQualityError, ModelPackageError, SchemaError
from buyerlens.model import SegmentModel
from buyerlens.operators.preprocessing import fit_scaler
from buyerlens.operators.requests import list_validation_errors
from buyerlens.operators.scoring import assign_segments
from buyerlens.plans import stages
from buyerlens.queries import scoring, scoring_sql
from buyerlens.schema import FEATURE_TYPES, PACKAGE_TYPES, REQUEST_TYPES
from buyerlens.sources import packages
from tests import brute_force
from tests.awkward_data import (
    make_edge_case_packages,
    make_edge_case_profiles,
    make_package,
)
from tests.support import assert_same_rows, make_df, index_by_key, collect_rows, run_sql

INVALID_INPUT_CASES = [
    ({"postage_spend": None}, "postage_spend is missing or not finite in 1 "),
    ({"postage_invoice_share": math.nan}, "postage_invoice_share is missing"),
    ({"monetary_value": math.inf}, "monetary_value is missing"),
    ({"total_quantity": -1}, "total_quantity is missing"),
    ({"customer_id": 1}, "customer_id is repeated"),
    ({"customer_id": None}, "customer_id is repeated or null"),
]


@pytest.fixture(scope="module")
def registry(spark):
    return make_df(spark, make_edge_case_packages(), PACKAGE_TYPES)


@pytest.fixture(scope="module")
def model(registry):
    return packages.load_registered_model(registry, "3")


@pytest.fixture(scope="module")
def profiles(spark):
    return make_df(spark, make_edge_case_profiles(), FEATURE_TYPES)


@pytest.mark.parametrize(("change", "message"), INVALID_INPUT_CASES)
def test_preprocess_and_score_reject_invalid_features_before_writing(
    spark, tmp_path, model, change, message
):
    first_row, *other_rows = make_edge_case_profiles(5)
    features_df = make_df(spark, [first_row | change, *other_rows], FEATURE_TYPES)
    with pytest.raises(DataQualityError, match=message):
        stages.preprocess(
            spark, features_df, str(tmp_path / "matrix"), str(tmp_path / "scaler")
        )
    with pytest.raises(DataQualityError, match=message):
        stages.score(spark, features_df, model, str(tmp_path / "segments"))
    assert not list(tmp_path.iterdir())


def test_schema_error_lists_all_missing_columns(spark, tmp_path, profiles, model):
    with pytest.raises(SchemaError, match="recency, postage_spend"):
        stages.score(
            spark, profiles.drop("postage_spend", "recency"), model, str(tmp_path)
        )
    with pytest.raises(SchemaError, match="submitted_at, frequency"):
        list_validation_errors(
            make_df(spark, [], REQUEST_TYPES).drop("frequency", "submitted_at")
        )


def test_fit_scaler_rejects_empty_input(profiles):
    with pytest.raises(DataQualityError, match="no customers"):
        fit_scaler(profiles.limit(0))


def test_scaler_and_model_round_trip_exactly(spark, tmp_path, profiles, model):
    scaler = fit_scaler(profiles)
    packages.save_scaler(spark, scaler, str(tmp_path / "scaler"))
    packages.save_model(spark, model, str(tmp_path / "models" / "7"))
    assert packages.load_scaler(spark, str(tmp_path / "scaler")) == scaler
    assert packages.load_model(spark, str(tmp_path / "models" / "7")) == model
    registry_df = packages.read_registry(spark, str(tmp_path / "models"))
    assert packages.load_registered_model(registry_df, "7") == model


def test_scoring_is_independent_of_column_order_extra_columns_and_other_rows(
    spark, tmp_path, awkward_dir, profiles, model
):
    packages.save_model(spark, model, str(tmp_path / "model"))
    reordered_df = profiles.select(lit("x").alias("note"), *profiles.columns[::-1])
    subset_df = reordered_df.where("customer_id < 9")
    report = stages.score(
        spark, subset_df, str(tmp_path / "model"), str(tmp_path / "segments")
    )

    expected = collect_rows(
        run_sql(f"{scoring_sql.SCORE_CUSTOMERS} WHERE customer_id < 9", awkward_dir)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "segments")), expected)
    names = [row["segment_name"] for row in expected]
    sizes = {name: names.count(name) for name in model.segment_names}
    assert report["customers_by_segment"] == sizes


@pytest.mark.parametrize(
    ("version", "message"),
    [
        ("99", "is not registered"),
        ("reordered", "preprocessing_matches, model_matches"),
        ("short scaler", "scaler_matches"),
        ("ragged", "centroids_match"),
        ("null name", "names_complete"),
    ],
)
def test_rejects_missing_or_invalid_packages(registry, version, message):
    with pytest.raises(ModelPackageError, match=message):
        packages.load_registered_model(registry, version)


@pytest.mark.parametrize(
    "change",
    [
        {"scaler_scale": [0.0] * 8},
        {"scaler_mean": [None] * 8},
        {"centroids": [[math.nan] * 8]},
    ],
)
def test_rejects_packages_with_invalid_numeric_values(spark, change):
    registry_df = make_df(spark, [make_package("1", **change)], PACKAGE_TYPES)
    with pytest.raises(ModelPackageError, match="finite"):
        packages.load_registered_model(registry_df, "1")


@pytest.mark.parametrize("clusters", [1, 10, 40])
def test_assigns_nearest_centroid_for_any_cluster_count(profiles, clusters):
    scaler = fit_scaler(profiles)
    centroids = np.random.default_rng(0).normal(size=(clusters, 8))
    model = SegmentModel(scaler, centroids.tolist(), tuple(map(str, range(clusters))))
    points = brute_force.standardise_features(profiles.toArrow().to_pandas())
    actual = [
        row["cluster_no"] for row in collect_rows(assign_segments(profiles, model))
    ]
    assert actual == brute_force.nearest(points, centroids).tolist()


def test_null_feature_yields_null_segment(spark, model):
    null_feature_df = make_df(
        spark, [make_edge_case_profiles(1)[0] | {"recency": None}], FEATURE_TYPES
    )
    assert tuple(assign_segments(null_feature_df, model).first()) == (0, None, None)


def test_package_directory_is_validated_on_load(spark, tmp_path, model):
    with pytest.raises(ModelPackageError, match="has no"):
        packages.load_model(spark, str(tmp_path))
    packages.save_model(spark, model, str(tmp_path / "saved"))
    for file in (tmp_path / "saved").glob("*.json"):
        (tmp_path / file.name).write_bytes(file.read_bytes())
    (tmp_path / packages.FEATURE_ORDER_FILE).write_text(
        json.dumps(model.features[::-1])
    )
    with pytest.raises(ModelPackageError, match="preprocessing_matches"):
        packages.load_model(spark, str(tmp_path))
    with pytest.raises(ModelPackageError, match="disagree"):
        packages.load_scaler(spark, str(tmp_path))


def test_cluster_alignment_selects_first_optimal_permutation(spark, data_dir):
    overlap = np.zeros((6, 6), dtype=int)
    old_names = {}
    for row in collect_rows(
        run_sql(scoring_sql.CUSTOMERS_BY_NEW_AND_OLD_CLUSTER, data_dir)
    ):
        overlap[row["new_cluster_no"], row["old_cluster_no"]] = row["customers"]
        old_names[row["old_cluster_no"]] = row["old_name"]
    best_mapping = max(
        permutations(range(6)), key=lambda mapping: overlap[range(6), mapping].sum()
    )

    actual = index_by_key(
        scoring.align_model_clusters(spark, data_dir), "new_cluster_no"
    )
    for new_cluster, old_cluster in enumerate(best_mapping):
        name = old_names.get(old_cluster, f"Segment {old_cluster}")
        sizes = [
            overlap[new_cluster].sum(),
            overlap[:, old_cluster].sum(),
            overlap[new_cluster, old_cluster],
        ]
        assert list(actual[new_cluster].values()) == [
            new_cluster,
            old_cluster,
            name,
            *sizes,
        ]
