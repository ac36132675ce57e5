"""Job entry points for schedulers and the command line.

Each takes a SparkSession and plain arguments, and returns either a report that can be printed as
JSON or the run that contains it.
"""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from buyerlens.errors import BuyerlensError
from buyerlens.plans import history, reports, selection, stages, succession, workflows
from buyerlens.plans.deliveries import FeatureStore, LineStore, SegmentStore
from buyerlens.plans.runs import Run
from buyerlens.queries import all_queries
from buyerlens.schema import LINE_TYPES, REQUEST_TYPES
from buyerlens.sources import packages
from buyerlens.sources.catalog import Catalog
from buyerlens.sources.extracts import read_file_stream
from buyerlens.sources.parts import SnapshotTable
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import read_table, write_table
from buyerlens.streaming.extracts import ExtractStream
from buyerlens.streaming.feeds import read_parquet_stream
from buyerlens.streaming.job import StreamJob
from buyerlens.streaming.lines import (
    CleaningStream,
    CustomerTotalsStream,
    DailyQualityStream,
)
from buyerlens.streaming.requests import ScoringStream

# A query's optional parameters, as (name, value) pairs.
_Parameters = Sequence[tuple[str, str]]


def run_query(
    spark: SparkSession, name: str, data: str, output: str, parameters: _Parameters = ()
) -> dict:
    """Run a predefined query over a data directory and write its result."""
    return write_table(_run_query(spark, name, data, parameters), output)


def preview(
    spark: SparkSession,
    name: str,
    data: str,
    parameters: _Parameters = (),
    order_by: Sequence[str] = (),
    rows: int = 20,
) -> dict:
    """Run a predefined query and return its first rows in the given order."""
    result_df = _run_query(spark, name, data, parameters)
    if order_by:
        result_df = result_df.orderBy(*map(_parse_sort_key, order_by))
    return {
        "columns": dict(result_df.dtypes),
        "rows": [row.asDict() for row in result_df.take(rows)],
    }


def publish(
    spark: SparkSession,
    table: str,
    catalog: str,
    name: str,
    version: str,
    description: str = "",
) -> dict:
    """Copy a Parquet table into the catalog under a name and version."""
    dataset_catalog = Catalog(spark, catalog)
    is_new = dataset_catalog.publish(
        name, version, read_table(spark, table), description
    )
    return {"is_new": is_new, **dataset_catalog.describe(name, version)}


def list_datasets(spark: SparkSession, catalog: str) -> dict:
    """List every version of every dataset in the catalog."""
    return {
        "datasets": [
            row.asDict() for row in Catalog(spark, catalog).listing().collect()
        ]
    }


def register_model(
    spark: SparkSession,
    model: str,
    registry: str,
    model_version: str,
    model_name: str = workflows.DEFAULT_MODEL_NAME,
) -> dict:
    """Validate a model package and register it under a name and version."""
    package = packages.load_model(spark, model)
    return {
        "is_new": packages.register_model(
            spark, package, registry, model_name, model_version
        )
    }


def list_models(
    spark: SparkSession, registry: str, model_name: str = workflows.DEFAULT_MODEL_NAME
) -> dict:
    """List a model's registered versions with the results of their consistency checks."""
    versions = packages.read_registry(
        spark, (Location(spark, registry) / model_name).path
    )
    return {
        "versions": [
            row.asDict() for row in packages.validate_packages(versions).collect()
        ]
    }


def understand(
    spark: SparkSession,
    catalog: str,
    name: str,
    version: str,
    output: str,
    detailed: bool = False,
) -> dict:
    """Profile published, uncleaned transactions and report their data-quality findings."""
    dataset_catalog = Catalog(spark, catalog)
    findings_df = reports.understand_transactions(
        dataset_catalog, name, version, output, detailed
    )
    return {finding.issue: finding.observation for finding in findings_df.collect()}


def profile_segments(
    spark: SparkSession, segments: str, customer_features: str, output: str
) -> dict:
    """Profile each segment by its size, feature medians and rates."""
    return write_table(
        reports.profile_segments(spark, segments, customer_features), output
    )


def merge_delivery(
    spark: SparkSession, store: str, start_from: str, delivery: str
) -> dict:
    """Merge a delivery into the stored clean line items, skipping those already present."""
    line_store = LineStore(spark, store)
    line_store.start(start_from)
    return line_store.merge(delivery)


def refresh_features(
    spark: SparkSession, store: str, start_from: str, delivery: str
) -> dict:
    """Update the stored customer features from a delivery of line items."""
    feature_store = FeatureStore(spark, store)
    feature_store.start(start_from)
    return feature_store.refresh(delivery) | _get_table_paths(feature_store.versions)


def upsert_segments(
    spark: SparkSession, store: str, start_from: str, requests: str, model: str
) -> dict:
    """Score requests and upsert the results into the stored segment table."""
    package = packages.load_model(spark, model)
    segment_store = SegmentStore(spark, store)
    segment_store.start(start_from)
    return segment_store.upsert(requests, package) | _get_table_paths(
        segment_store.versions
    )


def stream_ingest(
    spark: SparkSession,
    files: str,
    store: str,
    interval: str | None = None,
    date_forms: Sequence[str] = (),
) -> dict:
    """Ingest extract files as they arrive."""
    return _run_job(
        ExtractStream(spark, store, files, date_forms),
        read_file_stream(spark, files),
        interval,
    )


def stream_clean(
    spark: SparkSession, lines: str, store: str, interval: str | None = None
) -> dict:
    """Clean line items as they arrive, deduplicating across batches."""
    return _run_job(
        CleaningStream(spark, store),
        read_parquet_stream(spark, lines, LINE_TYPES),
        interval,
    )


def stream_totals(
    spark: SparkSession, lines: str, store: str, interval: str | None = None
) -> dict:
    """Update each customer's recency, frequency and spend as line items arrive."""
    job = CustomerTotalsStream(spark, store)
    return _run_job(job, read_parquet_stream(spark, lines, LINE_TYPES), interval)


def stream_quality(
    spark: SparkSession, lines: str, store: str, interval: str | None = None
) -> dict:
    """Update the data-quality counts for each booking date as line items arrive."""
    return _run_job(
        DailyQualityStream(spark, store),
        read_parquet_stream(spark, lines, LINE_TYPES),
        interval,
    )


def stream_score(
    spark: SparkSession,
    requests: str,
    model: str,
    store: str,
    interval: str | None = None,
) -> dict:
    """Score requests as they arrive, keeping each customer's latest segment."""
    job = ScoringStream(spark, store, packages.load_model(spark, model))
    return _run_job(job, read_parquet_stream(spark, requests, REQUEST_TYPES), interval)


def _run_query(
    spark: SparkSession, name: str, data: str, parameters: _Parameters
) -> DataFrame:
    query = all_queries().get(name)
    if query is None:
        raise BuyerlensError(f"there is no query {name!r}")
    _, _, *allowed_params = inspect.signature(query).parameters
    if not dict(parameters).keys() <= set(allowed_params):
        raise BuyerlensError(f"the parameters of {name} are {allowed_params}")
    return query(spark, data, **dict(parameters))


def _parse_sort_key(key: str) -> Column:
    column = key.removesuffix(":desc")
    return asc_nulls_last(column) if column == key else desc_nulls_last(column)


def _get_table_paths(snapshot_table: SnapshotTable) -> dict:
    return {
        "table": snapshot_table.current_path(),
        "superseded": snapshot_table.superseded_paths(),
    }


def _run_job(job: StreamJob, source_df: DataFrame, interval: str | None) -> dict:
    job.start(source_df, interval).awaitTermination()
    return job.report()


COMMANDS: dict[str, Callable[..., dict | Run]] = {
    "run-training": workflows.run_training,
    "run-scoring": workflows.run_scoring,
    "backfill-segments": history.backfill_segments,
    "land": stages.land_raw,
    "ingest": stages.ingest,
    "clean": stages.clean,
    "features": stages.build_features,
    "preprocess": stages.preprocess,
    "train": stages.train,
    "score": stages.score,
    "select-model": selection.run_model_selection,
    "check-parity": workflows.check_parity,
    "register-model": register_model,
    "rename-segments": succession.rename_segments,
    "retrain": succession.retrain_successor,
    "list-models": list_models,
    "publish": publish,
    "list-datasets": list_datasets,
    "understand": understand,
    "profile-segments": profile_segments,
    "merge-delivery": merge_delivery,
    "refresh-features": refresh_features,
    "upsert-segments": upsert_segments,
    "stream-ingest": stream_ingest,
    "stream-clean": stream_clean,
    "stream-totals": stream_totals,
    "stream-quality": stream_quality,
    "stream-score": stream_score,
    "query": run_query,
    "preview": preview,
}
