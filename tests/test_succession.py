"""Model lifecycle tests: segment profiling, renaming, retraining and historical backfills."""

from dataclasses import replace
from datetime import date, datetime
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from buyerlens.clustering.naming import SEGMENT_NAMES
from buyerlens.errors import DataQualityError, ModelPackageError
from buyerlens.operators import cleaning, features, scoring
from buyerlens.plans import history, succession
from buyerlens.queries import scoring_sql, shared_sql, workflows
from buyerlens.queries.extracts import ingest_extracts
from buyerlens.schema import FILE_TYPES, MATRIX_COLUMNS, SEGMENT_COLUMNS
from buyerlens.sources import packages
from buyerlens.sources.folder import DataFolder
from tests import brute_force
from tests.extract_files import to_csv_bytes, lines_to_records
from tests.support import assert_same_rows, make_df, line, collect_rows, run_sql


def build_features_before_sql(cutoff: date) -> str:
    cutoff_sql = f"TIMESTAMP '{cutoff}'"
    return shared_sql.build_features_sql(
        f"(FROM invoice_lines WHERE invoice_date < {cutoff_sql})", cutoff_sql
    )


def test_trained_profiles_match_nearest_centroid_assignments(spark, awkward_dir):
    lines = ingest_extracts(spark, awkward_dir).toArrow()
    feature_table = run_sql(
        shared_sql.build_features_sql(), awkward_dir, invoice_lines=lines
    )
    actual = collect_rows(
        workflows.trained_segment_profiles(spark, awkward_dir).orderBy("cluster_no")
    )
    points = brute_force.standardise_features(feature_table.to_pandas())
    labels = brute_force.nearest(
        points.to_numpy(), [row.pop("centroid") for row in actual]
    )
    segments = pa.table(
        [points.index, labels, np.take(SEGMENT_NAMES, labels)], [*SEGMENT_COLUMNS]
    )
    statement = shared_sql.build_segment_profiles_sql("segments")
    expected = run_sql(
        statement, awkward_dir, segments=segments, customer_profiles=feature_table
    )
    assert_same_rows(actual, expected)


def test_rename_registers_model_version_consistent_with_relabelled_table(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    registry_path = str(tmp_path / "models")
    model = packages.load_registered_model(data.model_packages(), "3")
    segments_df = scoring.assign_segments(data.customer_profiles(), model)
    names = {
        cluster_no: f" Gruppe {cluster_no} ü"
        for cluster_no in range(len(model.centroids))
    }

    def rename(new_names: dict, df=segments_df) -> None:
        succession.rename_segments(
            spark, model, new_names, df, registry_path, "9", f"{tmp_path}/out"
        )

    for invalid_names in (
        names | {0: ""},
        dict(list(names.items())[1:]),
        names | {99: "extra"},
    ):
        with pytest.raises(ModelPackageError, match="clusters"):
            rename(invalid_names)
    with pytest.raises(DataQualityError, match="segment_name is null"):
        rename(names, segments_df.withColumn("cluster_no", lit(99)))
    assert not list(tmp_path.iterdir())

    rename(names)
    renamed_model = packages.find_model(spark, registry_path, "customer-segments", "9")
    assert renamed_model == replace(model, segment_names=tuple(names.values()))
    relabelled_df = spark.read.parquet(str(tmp_path / "out")).select(*SEGMENT_COLUMNS)
    assert_same_rows(
        relabelled_df, scoring.assign_segments(data.customer_profiles(), renamed_model)
    )


def test_rename_query_preserves_clusters_and_previous_names(spark, sample_dir):
    rows = collect_rows(workflows.rename_segments(spark, sample_dir))
    (version,) = {row.pop("model_version") for row in rows}
    assert version not in set(
        brute_force.read_table(sample_dir, "model_packages").model_version
    )
    assert all(
        row.pop("segment_name") == SEGMENT_NAMES[row["cluster_no"]] for row in rows
    )
    expected = run_sql(scoring_sql.SCORE_CUSTOMERS, sample_dir)
    assert_same_rows(
        rows, expected.rename_columns({"segment_name": "previous_segment_name"})
    )


def test_retrained_labels_maximise_overlap_with_previous_segments(
    spark, data_dir, tmp_path
):
    data = DataFolder(spark, data_dir)
    registry_path = str(tmp_path / "models")
    previous_model = packages.load_registered_model(data.model_packages(), "3")
    packages.register_model(
        spark, previous_model, registry_path, "customer-segments", "3"
    )
    sources = data.invoice_lines(), data.next_delivery()
    report = succession.retrain_successor(
        spark, *sources, registry_path, "3", str(tmp_path / "out")
    )
    result_df = spark.read.parquet(str(tmp_path / "out" / "segments"))

    versions = packages.read_registry(
        spark, f"{registry_path}/customer-segments"
    ).toArrow()
    feature_table = run_sql(
        shared_sql.build_features_sql(shared_sql.BOTH_DELIVERIES), data_dir
    )
    assert report["model_version"] == "4"
    for version, column in {"3": "previous_cluster_no", "4": "cluster_no"}.items():
        statement = f"SELECT customer_id, cluster_no {column} FROM {shared_sql.scored('b', version)}"
        expected = run_sql(
            statement, data_dir, b=feature_table, model_packages=versions
        )
        assert_same_rows(result_df.select("customer_id", column), expected)

    result_pdf = result_df.toArrow().to_pandas()
    assert set(zip(result_pdf.cluster_no, result_pdf.segment_name)) == set(
        enumerate(previous_model.segment_names)
    )
    assert (
        list(report["cluster_sizes"].values())
        == np.bincount(result_pdf.cluster_no).tolist()
    )
    permuted_labels = [
        np.take(mapping, result_pdf.cluster_no) for mapping in permutations(range(6))
    ]
    overlap_counts = [
        (labels == result_pdf.previous_cluster_no).sum() for labels in permuted_labels
    ]
    assert overlap_counts[0] == max(overlap_counts)


def test_running_totals_produce_point_in_time_features(spark, awkward_dir):
    lines_df = cleaning.clean_lines(DataFolder(spark, awkward_dir).invoice_lines())
    dates = brute_force.read_table(awkward_dir, "invoice_lines").invoice_date.dropna()
    cutoffs = [ts.to_pydatetime() for ts in dates.quantile([0.9, 0.2, 0.5], "nearest")]
    totals_df = features.running_totals(
        features.activity_from_clean_lines(lines_df), cutoffs
    )
    expected_tables = [
        run_sql(build_features_before_sql(cutoff), awkward_dir) for cutoff in cutoffs
    ]
    assert_same_rows(
        features.build_feature_table(totals_df, col("as_of")),
        pa.concat_tables(expected_tables),
    )


def test_backfill_matches_scoring_each_month_independently(spark, sample_dir):
    lines = ingest_extracts(spark, sample_dir).toArrow()
    actual = collect_rows(workflows.backfill_segment_history(spark, sample_dir))
    reference_dates_sql = f"""WITH {shared_sql.build_cleaning_ctes()}
        SELECT DISTINCT last_day(invoice_date) + 1 FROM goods WHERE invoice_date IS NOT NULL"""
    statements = [
        f"""WITH built AS MATERIALIZED ({build_features_before_sql(cutoff)})
        SELECT DATE '{cutoff}' AS reference_date, {", ".join(MATRIX_COLUMNS)}, cluster_no, segment_name
        FROM built JOIN {shared_sql.scored("built")} USING (customer_id)"""
        for cutoff in run_sql(reference_dates_sql, sample_dir, invoice_lines=lines)[0]
    ]
    expected_tables = [
        run_sql(statement, sample_dir, invoice_lines=lines) for statement in statements
    ]
    assert_same_rows(actual, pa.concat_tables(expected_tables))


def test_backfill_excludes_rows_on_or_after_reference_date(
    spark, awkward_dir, tmp_path
):
    timestamps = [datetime(2024, 5, 31, 23), datetime(2024, 6, 1), None]
    content = to_csv_bytes(
        lines_to_records([line(invoice_date=ts) for ts in timestamps])
    )
    files_df = make_df(
        spark, [dict(zip(FILE_TYPES, (1, "a.csv", content)))], FILE_TYPES
    )
    registry_df = DataFolder(spark, awkward_dir).model_packages()
    reference_dates = [date(2024, 9, 1), date(2024, 6, 1), date(2024, 5, 31)]
    history.backfill_segments(
        spark, files_df, registry_df, "3", str(tmp_path), reference_dates
    )
    rows = spark.read.parquet(str(tmp_path / "history")).collect()
    actual = {
        row.reference_date: (row.recency, row.frequency, row.monetary_value)
        for row in rows
    }
    assert actual == {date(2024, 6, 1): (0, 1, 5.0), date(2024, 9, 1): (92, 1, 10.0)}
