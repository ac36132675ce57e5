"""Streaming Parquet sources: a landing directory, or an existing table for a backfill."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from buyerlens.schema import to_ddl
from buyerlens.sources.scratch import new_scratch_path
from buyerlens.sources.tables import read_with_schema, read_table
from buyerlens.validation import conform_to_schema

BACKFILL_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema."""
    reader = spark.readStream.schema(to_ddl(column_types))
    # By default Spark would skip a late file that is a week older than the newest one.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def backfill(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream an existing table in several micro-batches so that progress is checkpointed.

    A table with enough files and matching types is streamed in place. Otherwise it is first split
    into smaller files in scratch storage.
    """
    source_df = read_table(spark, path)
    conformed_df = conform_to_schema(source_df, column_types, path)
    file_count = len(source_df.inputFiles())
    if file_count >= batches and set(conformed_df.dtypes) <= set(source_df.dtypes):
        return read_parquet_stream(
            spark, path, column_types, math.ceil(file_count / batches)
        )
    scratch_path = new_scratch_path(spark, "backfill")
    rows_per_file = math.ceil(
        conformed_df.count() / batches / spark.sparkContext.defaultParallelism
    )
    conformed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(scratch_path)
    file_count = len(read_with_schema(spark, scratch_path, column_types).inputFiles())
    return read_parquet_stream(
        spark, scratch_path, column_types, math.ceil(file_count / batches)
    )
