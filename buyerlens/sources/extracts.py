"""Load raw CSV and Excel extracts into string-typed landing rows.

Each file has its own header and is accepted or rejected as a whole. Spark's CSV source does not
support this: it assumes one schema for all files and ignores quoting and encoding errors. Files
are instead distributed as binary rows and parsed on the executors. Type casting and value
validation are handled by :mod:`buyerlens.operators.ingestion`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.schema import EXTRACT_HEADERS, FILE_TYPES, LINE_COLUMNS
from buyerlens.sources.scratch import materialize, new_scratch_path
from buyerlens.sources.splitting import CHUNK_SCHEMA, CSV, WORKBOOK_FORMAT, split_files
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import Source, read_table, repartition_small_scan
from buyerlens.validation import conform_to_schema

# File metadata columns included in every landed row.
FILE_COLUMNS = ("file_id", "file_name", "file_format", "problem", "missing_columns")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, source: Source) -> DataFrame:
    """Recursively read a directory's files as ``file_id``, ``file_name`` and ``file_bytes``.

    A DataFrame or a path ending in ``.parquet`` is read as a table that already has these columns.
    """
    if isinstance(source, DataFrame) or str(source).endswith(".parquet"):
        return conform_to_schema(read_table(spark, source), FILE_TYPES, "extract files")
    return _to_file_table(_read_binary_files(spark, source)).union(
        skipped_files(spark, source)
    )


def skipped_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the files Spark's scan skips, so they can be rejected rather than silently dropped.

    These are empty files, hidden files and files in hidden directories. Spark cannot read hidden
    paths, so their ``file_bytes`` is null.
    """
    scan_df = _read_binary_files(spark, input_dir)
    listing_location = Location(spark, new_scratch_path(spark, "listing"))
    listing_location.write_file_list(Location(spark, input_dir), scan_df)
    listing_df = spark.read.csv(
        listing_location.path, "uri string, is_hidden boolean", sep="\t"
    )
    escaped_uri = replace(
        regexp_replace("uri", r"^(\w+):///", "$1:/"), lit("+"), lit("%2B")
    )
    content_col = when(count("is_hidden") == 0, lit(b"")).alias("content")
    files_df = listing_df.groupBy(url_decode(escaped_uri).alias("path")).agg(
        content_col
    )
    skipped_df = files_df.join(scan_df.select("path"), "path", "left_anti")
    return materialize(_to_file_table(skipped_df), "skipped-files")


def read_file_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a directory as a stream that ingests each new file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    # The default maxFileAge skips late-arriving files over a week older than the newest file.
    return _to_file_table(
        reader.options(**options, maxFileAge="36500d").load(str(input_dir))
    )


def infer_format_from_extension() -> Column:
    """Infer the file format from the extension, or return null if it is not recognized."""
    file_name = col("file_name")
    return when(file_name.rlike(r"(?i)\.xlsx?\z"), WORKBOOK_FORMAT).when(
        file_name.rlike(r"(?i)\.csv\z"), CSV
    )


def land(files_df: DataFrame) -> DataFrame:
    """Parse files into string columns: one row per record, numbered from 1, plus a row 0 per file.

    Row 0 holds only metadata. An unreadable file yields just that row, with the error in
    ``problem``. ``missing_columns`` lists missing required headers. Empty cells become null.
    """
    with_format_df = repartition_small_scan(files_df).select(
        *FILE_TYPES, infer_format_from_extension().alias("announced")
    )
    chunks_df = with_format_df.mapInArrow(split_files, from_arrow_schema(CHUNK_SCHEMA))

    missing_headers = array_except(lit(list(EXTRACT_HEADERS)), "header")
    header_positions = {
        f"{name}_at": (array_position("header", header) - 1).cast("int")
        for header, name in EXTRACT_HEADERS.items()
    }
    value_cols = [
        nullif(get("cells", f"{name}_at"), lit("")).alias(name) for name in LINE_COLUMNS
    ]
    return (
        chunks_df.withColumns(
            {"missing_columns": array_join(missing_headers, ","), **header_positions}
        )
        .select("*", posexplode("records").alias("offset", "cells"))
        .withColumn("row_no", col("first_row_no") + col("offset"))
        .select(*FILE_COLUMNS, "sheet_name", "row_no", *value_cols)
    )


def records(landed_df: DataFrame) -> DataFrame:
    """Return the data records, excluding each file's metadata row."""
    return landed_df.where(col("row_no") > 0)


def unreadable_files(landed_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed, with the error in ``problem``."""
    return landed_df.where(col("problem").isNotNull()).select(
        "file_id", "file_name", "problem"
    )


def _read_binary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(input_dir))
    )


def _to_file_table(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        col("content").alias("file_bytes"),
    )
