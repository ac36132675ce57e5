"""End-to-end tests for workflow results and resuming interrupted runs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from buyerlens.clustering import studies
from buyerlens.errors import DataQualityError, StorageError
from buyerlens.model import TrainingSettings
from buyerlens.operators.preprocessing import build_clustering_matrix
from buyerlens.plans import selection, stages, workflows
from buyerlens.queries import workflows as queries
from buyerlens.queries.customers_sql import BUILD_CUSTOMER_FEATURES
from buyerlens.queries.extracts import ingest_extracts
from buyerlens.queries.scoring_sql import SCORE_TRANSACTIONS
from buyerlens.schema import FILE_TYPES, MATRIX_COLUMNS, SEGMENT_COLUMNS, SEGMENT_TYPES
from buyerlens.sources import packages
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.tables import create_small_table
from tests.awkward_data import make_edge_case_files
from tests.extract_files import to_csv_bytes, lines_to_records
from tests.support import (
    Stopped,
    assert_same_rows,
    assert_well_trained,
    make_df,
    line,
    run_sql,
    stop,
)


def test_scoring_workflow_matches_sql_on_ingested_lines(spark, data_dir):
    lines = ingest_extracts(spark, data_dir).toArrow()
    expected = run_sql(SCORE_TRANSACTIONS, data_dir, invoice_lines=lines).select(
        SEGMENT_COLUMNS
    )
    assert_same_rows(queries.batch_scoring_workflow(spark, data_dir), expected)


def test_training_workflow_clusters_features_from_ingested_lines(spark, data_dir):
    lines = ingest_extracts(spark, data_dir).toArrow()
    features = run_sql(BUILD_CUSTOMER_FEATURES, data_dir, invoice_lines=lines)
    result = queries.training_workflow(spark, data_dir)
    assert_same_rows(result.select(*MATRIX_COLUMNS), features.select(MATRIX_COLUMNS))
    assert_well_trained(result, features.to_pandas())


def test_reloaded_package_reproduces_training_segments(spark, data_dir):
    result = queries.train_score_parity(spark, data_dir)
    trained, scored = (
        result.select("customer_id", result.colRegex(f"`{prefix}_.*`")).toDF(
            *SEGMENT_COLUMNS
        )
        for prefix in ("trained", "scored")
    )
    assert_same_rows(scored, trained)
    assert_well_trained(trained, run_sql(BUILD_CUSTOMER_FEATURES, data_dir).to_pandas())


@pytest.mark.parametrize("second", [[(2, 0, "B")], [(2, 1, "b")], [(3, 1, "B")], []])
def test_parity_fails_on_any_difference(spark, second):
    trained = create_small_table(spark, [(1, 0, "A"), (2, 1, "B")], SEGMENT_TYPES)
    scored = create_small_table(spark, [(1, 0, "A"), *second], SEGMENT_TYPES)
    with pytest.raises(DataQualityError, match="does not reproduce"):
        workflows.require_same_segments(trained, scored)


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path, monkeypatch):
    files = make_df(spark, make_edge_case_files(), FILE_TYPES)
    output = str(tmp_path / "resumed")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(packages, "save_scaler", stop)
        workflows.run_training(spark, files, output)
    visible_entries = {path.name for path in (tmp_path / "resumed").glob("[a-z]*")}
    assert visible_entries == {"settings.json", "ingestion", "cleaning", "features"}

    with monkeypatch.context() as patch:
        for completed_stage in ("ingest", "clean", "write_features"):
            patch.setattr(stages, completed_stage, stop)
        resumed_run = workflows.run_training(spark, files, output)
    without_resent_file = files.where("file_id != 6")
    baseline_run = workflows.run_training(
        spark, without_resent_file, str(tmp_path / "unbroken")
    )
    assert_same_rows(
        resumed_run.read("training", "segments"),
        baseline_run.read("training", "segments"),
    )

    with pytest.raises(StorageError, match="other inputs or settings"):
        workflows.run_training(
            spark, files, output, settings=TrainingSettings(clusters=3)
        )
    with pytest.raises(StorageError, match="other inputs or settings"):
        workflows.run_training(spark, without_resent_file, output)


def test_resumed_model_selection_reuses_completed_fits(
    spark, tmp_path, monkeypatch, awkward_dir
):
    matrix = build_clustering_matrix(DataFolder(spark, awkward_dir).customer_profiles())
    args = (spark, matrix, str(tmp_path), [2, 3], ["kmeans", "ward"])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setitem(studies.ALGORITHMS, "ward", stop)
        patch.setattr(selection, "evaluate_labelled", stop)
        selection.run_model_selection(*args)
    monkeypatch.setitem(studies.ALGORITHMS, "kmeans", stop)
    run = selection.run_model_selection(*args)

    comparison_rows = run.read("comparison", "table").collect()
    assert len(comparison_rows) == 4
    for row in comparison_rows:
        labels = run.read(row.algorithm, "labels").toArrow().to_pandas()
        assert (
            row.cluster_sizes
            == labels[labels.k == row.k].cluster_no.value_counts().tolist()
        )


def test_scoring_rejects_resume_when_file_content_or_as_of_changes(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "raw").mkdir()
    registry = DataFolder(spark, awkward_dir).model_packages()

    def score(customer_id: int, as_of: datetime):
        content = to_csv_bytes(lines_to_records([line(customer_id=customer_id)]))
        (tmp_path / "raw" / "a.csv").write_bytes(content)
        input_dir = str(tmp_path / "raw")
        output = str(tmp_path / "run")
        return workflows.run_scoring(
            spark, input_dir, registry, "3", output, as_of=as_of
        )

    assert (
        score(1, datetime(2024, 6, 1)).read("features", "customers").first().recency
        == 30
    )
    for changed_args in [(2, datetime(2024, 6, 1)), (1, datetime(2024, 7, 1))]:
        with pytest.raises(StorageError, match="other inputs or settings"):
            score(*changed_args)


def test_model_selection_and_parity_check_reject_resume_when_feature_changes(
    spark, tmp_path, monkeypatch, awkward_dir
):
    profiles = DataFolder(spark, awkward_dir).customer_profiles()
    recency_delta = (col("customer_id") == profiles.first().customer_id).cast("int")
    monkeypatch.setattr(selection, "PointSet", stop)
    monkeypatch.setattr(stages, "preprocess", stop)
    matrix = build_clustering_matrix(profiles)
    job_inputs = {
        workflows.check_parity: profiles,
        selection.run_model_selection: matrix,
    }
    for job, df in job_inputs.items():
        output = str(tmp_path / job.__name__)
        with pytest.raises(Stopped):
            job(spark, df, output)
        with pytest.raises(StorageError, match="other inputs or settings"):
            job(spark, df.withColumn("recency", col("recency") + recency_delta), output)
