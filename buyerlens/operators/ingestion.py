"""Cast raw extracts to their column types and validate each file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from buyerlens.functions.numeric import flag
from buyerlens.functions.parsing import parse_number, parse_time, parse_whole_number
from buyerlens.operators.joins import Lookup
from buyerlens.schema import EXTRACT_HEADERS, LINE_TYPES
from buyerlens.sources.extracts import FILE_COLUMNS, records
from buyerlens.sources.splitting import WORKBOOK_FORMAT

ACCEPTED = "accepted"

VALIDATED_TYPES = {"file_id": "bigint", "row_no": "bigint", **LINE_TYPES}
FILE_VALIDATION_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "file_format": "string",
    "status": "string",
    "missing_columns": "string",
    "data_rows": "bigint",
    "bad_cells": "bigint",
    "reason": "string",
}


def cast_raw_columns(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast numeric and timestamp columns, counting each row's parse failures in ``bad_cells``."""
    parse_exprs = _parse_expressions(date_formats)
    failure_count = sum(flag(_is_parse_failure(name)) for name in parse_exprs)
    return (
        _with_typed_columns(raw_df, parse_exprs)
        .withColumn("bad_cells", failure_count)
        .drop("sheet_name", *parse_exprs)
        .withColumnsRenamed({f"typed_{name}": name for name in parse_exprs})
    )


def bad_cells(raw_df: DataFrame) -> DataFrame:
    """Return the non-empty cells that fail to parse, skipping files with missing columns."""
    parse_exprs = _parse_expressions()
    parse_failures = [
        when(
            _is_parse_failure(name),
            struct(lit(header).alias("column_name"), col(name).alias("cell_text")),
        )
        for header, name in EXTRACT_HEADERS.items()
        if name in parse_exprs
    ]
    complete_df = records(raw_df).where(col("missing_columns") == "")
    return (
        _with_typed_columns(complete_df, parse_exprs)
        .select("file_id", "row_no", explode(array(*parse_failures)).alias("fault"))
        .where(col("fault").isNotNull())
        .select("file_id", "row_no", "fault.*")
    )


def validate_typed_files(typed_df: DataFrame) -> DataFrame:
    """Return each file's format, ``status`` and rejection reason, if any.

    Expects the output of :func:`cast_raw_columns`.
    """
    file_stats = typed_df.groupBy(*FILE_COLUMNS).agg(
        F.max("row_no").alias("records"), F.sum("bad_cells").alias("faults")
    )
    is_unreadable = col("problem").isNotNull()
    has_missing_columns = col("missing_columns") != ""
    has_bad_cells = col("faults") > 0
    validation_columns = {
        "status": when(is_unreadable, "unreadable")
        .when(has_missing_columns, "missing_columns")
        .when(has_bad_cells, "bad_cells")
        .otherwise(ACCEPTED),
        "reason": when(is_unreadable, col("problem"))
        .when(
            has_missing_columns, format_string("the header lacks %s", "missing_columns")
        )
        .when(
            has_bad_cells,
            format_string("%d cell(s) hold no valid number or time", "faults"),
        ),
        "data_rows": when(~is_unreadable, col("records")),
        "bad_cells": when(~has_missing_columns, col("faults")),
    }
    return file_stats.withColumns(validation_columns).select(*FILE_VALIDATION_TYPES)


def is_rejected() -> Column:
    """Return whether a file failed validation."""
    return col("status") != ACCEPTED


def accepted_lines(
    typed_df: DataFrame, rejected_files: DataFrame, rejected_count: int
) -> DataFrame:
    """Return the typed lines, excluding files in the materialized ``rejected_files`` table."""
    rejected_lookup = Lookup.of_numbers(
        rejected_files.select("file_id"), rejected_count
    )
    return rejected_lookup.join(
        records(typed_df).select(*VALIDATED_TYPES), ["file_id"], "left_anti"
    )


def _parse_expressions(date_formats: Sequence[str] = ()) -> dict[str, Column]:
    is_workbook = col("file_format") == WORKBOOK_FORMAT
    return {
        "quantity": parse_whole_number(col("quantity")),
        "invoice_date": parse_time(col("invoice_date"), is_workbook, date_formats),
        "unit_price": parse_number(col("unit_price")),
        "customer_id": parse_whole_number(col("customer_id")),
    }


def _with_typed_columns(raw_df: DataFrame, parse_exprs: dict[str, Column]) -> DataFrame:
    return raw_df.withColumns(
        {f"typed_{name}": expr for name, expr in parse_exprs.items()}
    )


def _is_parse_failure(name: str) -> Column:
    return isnotnull(name) & isnull(f"typed_{name}")
