"""Empty input: reports still return their fixed rows, and model fitting raises an error."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from buyerlens.errors import DataQualityError
from buyerlens.queries import all_queries
from tests.support import index_by_key, collect_rows

# Expected row count for each query on empty input.
FIXED_ROW_COUNTS = {
    "data_understanding_report": 5,
    "missing_value_summary": 16,
    "transaction_coverage": 2,
    "cleaning_reconciliation": 9,
    "non_positive_price_summary": 3,
    "feature_table_audit": 12,
    "feature_summary_statistics": 20,
    "feature_sparsity": 14,
    "feature_skewness_comparison": 14,
    "feature_iqr_outliers": 14,
    "feature_upper_tails": 6,
    "feature_correlation_matrix": 400,
    "approx_feature_quantiles": 120,
    "scaled_feature_drift": 8,
    "transaction_histograms": 0,
    "approx_frequent_products": 0,
    "segment_migration": 0,
    "batch_scoring_workflow": 0,
    "backfill_segment_history": 0,
    "refresh_customer_features": 0,
    "stream_clean_transactions": 0,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, awkward_dir) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "model_packages" else table[:0],
            output_dir / path.name,
        )
    return str(output_dir)


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_counts_are_zero_and_statistics_null(spark, empty_dir, name):
    rows = collect_rows(all_queries()[name](spark, empty_dir))
    assert len(rows) == FIXED_ROW_COUNTS[name]
    for row in rows:
        assert all(
            value == 0 for column, value in row.items() if column.endswith("_count")
        )
        assert not any(isinstance(value, float) for value in row.values())


def test_profile_reports_zero_counts_only_for_measure_columns(spark, empty_dir):
    profile = index_by_key(
        all_queries()["transaction_column_profile"](spark, empty_dir), "column_name"
    )
    assert len(profile) == 8
    for column, row in profile.items():
        counts = [0] * (4 if column in ("quantity", "unit_price") else 2)
        assert [value for value in row.values() if value is not None] == [
            column,
            *counts,
        ]


@pytest.mark.parametrize("name", ["train_segmentation_model", "kmeans_warm_start"])
def test_fitting_raises_without_customers(spark, empty_dir, name):
    with pytest.raises(DataQualityError, match="no customers"):
        all_queries()[name](spark, empty_dir)
