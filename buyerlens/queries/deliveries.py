"""Incremental updates of stored tables from a new delivery."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.segments import get_latest_run
from buyerlens.plans.deliveries import FeatureStore, LineStore, SegmentStore
from buyerlens.queries.scoring import CURRENT_MODEL_VERSION
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model
from buyerlens.sources.scratch import new_scratch_path


def merge_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping next delivery into the stored clean lines and return the result."""
    data = DataFolder(spark, data_dir)
    store = LineStore(spark, new_scratch_path(spark, "lines"))
    store.start(data.invoice_lines())
    store.merge(data.next_delivery())
    return store.read()


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table with the next delivery and return the result."""
    data = DataFolder(spark, data_dir)
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.start(data.invoice_lines())
    store.refresh(data.next_delivery())
    return store.read()


def upsert_segment_assignments(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Upsert the scored requests into the published segment table and return the result."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    store = SegmentStore(spark, new_scratch_path(spark, "segments"))
    store.start(get_latest_run(data.segment_history()))
    store.upsert(data.scoring_requests(), model)
    return store.read()
