"""Parquet sources and sinks."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens import schema
from buyerlens.errors import StorageError
from buyerlens.sources.storage import Location
from buyerlens.validation import collect_bounded

# A job input: either the path of a Parquet dataset or an existing DataFrame.
Source = str | DataFrame


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a Parquet path, or return the source unchanged if it is already a DataFrame."""
    return source if isinstance(source, DataFrame) else spark.read.parquet(str(source))


def read_with_schema(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a table written by this library using its known schema, skipping schema inference."""
    return spark.read.schema(schema.to_ddl(column_types)).parquet(path)


def write_table(frame: DataFrame, path: str, **measures: Column) -> dict:
    """Overwrite ``path`` with Parquet; return the row count (``rows``) and the named metrics.

    To prevent data loss from a mistyped path, raise ``StorageError`` if the directory contains
    anything other than part files from an earlier write, or is an input of ``frame``.
    """
    names = Location(frame.sparkSession, path).names()
    if not all(
        name.startswith("part-") and name.endswith(".parquet") for name in names
    ):
        raise StorageError(f"{path} holds files that are not an earlier output")
    if names and not {
        file.rpartition("/")[2] for file in frame.inputFiles()
    }.isdisjoint(names):
        raise StorageError(f"{path} is both an input and an output")
    observation = Observation()
    metrics = [
        expr.alias(name) for name, expr in {"rows": count("*"), **measures}.items()
    ]
    frame.observe(observation, *metrics).write.mode("overwrite").parquet(str(path))
    return observation.get


def write_verified(frame: DataFrame, path: str) -> int:
    """Write Parquet, read it back to verify the schema and row count, and return the count."""
    written_count = write_table(frame, path)["rows"]
    stored_df = read_table(frame.sparkSession, path)
    if stored_df.dtypes != frame.dtypes:
        raise StorageError(
            f"{path}: wrote columns {frame.dtypes} but read {stored_df.dtypes}"
        )
    if (read_count := stored_df.count()) != written_count:
        raise StorageError(
            f"{path}: wrote {written_count:,} rows but read {read_count:,}"
        )
    return written_count


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted parameters) that is read without a Python worker."""
    struct = StructType.fromDDL(schema.to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_for_broadcast(
    df: DataFrame, max_rows: int, description: str
) -> DataFrame:
    """Collect a DataFrame into a broadcast-safe local table; fail if it exceeds ``max_rows``."""
    rows = collect_bounded(df, max_rows, description)
    return create_small_table(df.sparkSession, rows, dict(df.dtypes))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small, compute-heavy input across all cores. Return large inputs unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    # A file can produce one split per core and still have all its rows in a single row group.
    is_small = splits < cores or (splits == cores and 0 < len(df.inputFiles()) < cores)
    return df.repartition(cores) if is_small else df
