"""Landing, validation and ingestion of raw extract files."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import ingestion
from buyerlens.plans import stages
from buyerlens.sources.extracts import land
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.scratch import new_scratch_paths
from buyerlens.sources.splitting import CSV, WORKBOOK_FORMAT
from buyerlens.sources.tables import read_with_schema


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed lines from all files that are readable, complete and free of invalid cells."""
    output_path, rejected_path = new_scratch_paths(spark, "lines", "rejected")
    stages.ingest(
        spark, DataFolder(spark, data_dir).extract_files(), output_path, rejected_path
    )
    return read_with_schema(spark, output_path, ingestion.VALIDATED_TYPES)


def read_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all readable CSV files as raw strings, using each file's own header."""
    return _land_and_read_extracts(spark, data_dir, CSV)


def read_workbook_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sheet of each readable workbook as raw strings."""
    return _land_and_read_extracts(spark, data_dir, WORKBOOK_FORMAT)


def extract_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's format and validation status, including the cause of any rejection."""
    typed_df = ingestion.cast_raw_columns(
        land(DataFolder(spark, data_dir).extract_files())
    )
    return ingestion.validate_typed_files(typed_df).drop("file_name", "reason")


def rejected_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected file's name and a human-readable rejection reason."""
    typed_df = ingestion.cast_raw_columns(
        land(DataFolder(spark, data_dir).extract_files())
    )
    rejected_df = ingestion.validate_typed_files(typed_df).where(
        ingestion.is_rejected()
    )
    return rejected_df.select("file_id", "file_name", "status", "reason")


def extract_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that fails strict type validation, so senders can fix their files."""
    return ingestion.bad_cells(land(DataFolder(spark, data_dir).extract_files()))


def _land_and_read_extracts(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    output_path, unreadable_path = new_scratch_paths(spark, "records", "unreadable")
    files_df = DataFolder(spark, data_dir).extract_files()
    stages.land_raw(spark, files_df, file_format, output_path, unreadable_path)
    return spark.read.parquet(output_path)
