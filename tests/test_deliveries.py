"""Stored tables: idempotent deliveries and retries after a partial failure."""

from datetime import datetime

import pytest

from buyerlens.errors import DataQualityError, SchemaError
from buyerlens.operators import features
from buyerlens.operators.segments import get_latest_run
from buyerlens.plans import deliveries
from buyerlens.plans.deliveries import FeatureStore, LineStore, SegmentStore
from buyerlens.queries import deliveries_sql
from buyerlens.queries.scoring_sql import SCORING_REQUEST_VALIDATION
from buyerlens.schema import SEGMENT_COLUMNS, SEGMENT_TYPES
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model
from buyerlens.sources.tables import create_small_table
from tests.support import Stopped, assert_same_rows, make_df, line, run_sql, stop


def test_merge_inserts_each_new_line_once(spark, tmp_path):
    existing_line = line(description=None)
    new_line = line(description="")
    store = LineStore(spark, str(tmp_path))
    store.start(make_df(spark, [existing_line, existing_line]))
    delivery_df = make_df(
        spark, [existing_line, new_line, new_line, line(customer_id=None)]
    )

    assert store.merge(delivery_df) == {"inserted": 1, "skipped": 2, "unidentified": 1}
    assert store.merge(delivery_df) == {"inserted": 0, "skipped": 3, "unidentified": 1}
    with pytest.raises(SchemaError, match="stock_code, country"):
        store.merge(delivery_df.drop("country", "stock_code"))
    reopened_store = LineStore(spark, str(tmp_path))
    reopened_store.start(delivery_df)
    assert_same_rows(
        reopened_store.read(),
        [existing_line | {"origin": "stored"}, new_line | {"origin": "inserted"}],
    )


def test_refresh_includes_lines_merged_by_failed_run(
    spark, tmp_path, monkeypatch, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    store = FeatureStore(spark, str(tmp_path))
    store.start(data.invoice_lines())
    initial_features = store.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(features, "require_complete_features", stop)
        store.refresh(data.next_delivery())
    assert_same_rows(store.read(), initial_features)

    expected = run_sql(deliveries_sql.REFRESH_CUSTOMER_FEATURES, awkward_dir)
    for _ in range(2):
        assert store.refresh(data.next_delivery())["inserted"] == 0
        assert_same_rows(store.read(), expected)


def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    store = SegmentStore(spark, str(tmp_path))
    model = load_registered_model(data.model_packages(), "3")
    store.start(get_latest_run(data.segment_history()))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(deliveries, "require_named_segments", stop)
        store.upsert(data.scoring_requests(), model)

    expected = run_sql(deliveries_sql.UPSERT_SEGMENT_ASSIGNMENTS, awkward_dir)
    store.upsert(data.scoring_requests(), model)
    assert_same_rows(store.read(), expected)
    store.upsert(data.scoring_requests(), model)
    assert_same_rows(
        store.read().select(*SEGMENT_COLUMNS), expected.select(SEGMENT_COLUMNS)
    )

    expected_errors = run_sql(
        f"{SCORING_REQUEST_VALIDATION} AND fault <> 'repeated'", awkward_dir
    )
    quarantined_df = store.quarantined().selectExpr("request_id", "inline(faults)")
    assert_same_rows(quarantined_df, expected_errors.drop("customer_id"))


def test_initial_load_with_null_segment_names_is_not_committed(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    with pytest.raises(DataQualityError, match="segment_name is null"):
        store.start(create_small_table(spark, [(1, 0, None)], SEGMENT_TYPES))
    assert store.read().count() == 0


def test_merge_prunes_partitions_to_delivery_months(spark, tmp_path):
    march = line(invoice_date=datetime(2024, 3, 31))
    may = line()
    undated = line(invoice_date=None)
    store = LineStore(spark, str(tmp_path))
    store.start(make_df(spark, [march, may, undated]))
    # Deliberately corrupt the March partition so that reading it would fail.
    (march_file,) = tmp_path.glob("*/invoice_month=2024-03-01/*.parquet")
    march_file.write_bytes(b"unreadable")
    delivery_df = make_df(spark, [may, undated, line(quantity=9)])
    assert store.merge(delivery_df) == {"inserted": 1, "skipped": 2, "unidentified": 0}


def test_refresh_rebuilds_only_affected_customers_without_broadcast(
    spark, tmp_path, nothing_is_small
):
    store = FeatureStore(spark, str(tmp_path))
    store.start(
        make_df(spark, [line(customer_id=customer_id) for customer_id in range(5)])
    )
    assert store.refresh(make_df(spark, [line(quantity=9)]))["rebuilt_customers"] == 1
    assert spark.read.parquet(store.versions.current_path()).count() == 5
