"""Streaming jobs backfilled from the stored tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.queries.scoring import CURRENT_MODEL_VERSION
from buyerlens.schema import FILE_TYPES, LINE_TYPES, REQUEST_TYPES
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model
from buyerlens.sources.scratch import new_scratch_path
from buyerlens.streaming.extracts import ExtractStream
from buyerlens.streaming.feeds import backfill
from buyerlens.streaming.lines import (
    CleaningStream,
    CustomerTotalsStream,
    DailyQualityStream,
)
from buyerlens.streaming.requests import ScoringStream


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file once as it arrives and return the validated lines of all accepted files."""
    files_df = backfill(
        spark, DataFolder(spark, data_dir).path("extract_files"), FILE_TYPES
    )
    return ExtractStream(spark, new_scratch_path(spark, "ingestion")).catch_up(files_df)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three clean datasets, deduplicated across micro-batches."""
    return CleaningStream(spark, new_scratch_path(spark, "cleaning")).catch_up(
        _lines(spark, data_dir)
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current recency, frequency, monetary value and distinct product count."""
    return CustomerTotalsStream(spark, new_scratch_path(spark, "totals")).catch_up(
        _lines(spark, data_dir)
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main data quality counts for each invoice day."""
    return DailyQualityStream(spark, new_scratch_path(spark, "quality")).catch_up(
        _lines(spark, data_dir)
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Return each customer's segment based on their latest valid scoring request."""
    data = DataFolder(spark, data_dir)
    model = load_registered_model(data.model_packages(), version)
    requests_df = backfill(spark, data.path("scoring_requests"), REQUEST_TYPES)
    return ScoringStream(spark, new_scratch_path(spark, "scoring"), model).catch_up(
        requests_df
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(
        spark, DataFolder(spark, data_dir).path("invoice_lines"), LINE_TYPES
    )
