"""Schema and data quality checks that fail a job before it writes, reporting all violations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import FractionalType

from buyerlens.errors import DataQualityError, SchemaError
from buyerlens.functions.numeric import is_finite
from buyerlens.schema import CUSTOMER_ID, EXTRACT_HEADERS, LINE_TYPES
from buyerlens.session import run_concurrently


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{context}: missing columns {', '.join(missing)}")


def require_exact_columns(df: DataFrame, columns: Sequence[str], context: str) -> None:
    """Raise ``SchemaError`` unless the DataFrame has exactly ``columns``, in that order."""
    if df.columns != list(columns):
        raise SchemaError(
            f"{context}: columns must be {list(columns)}, not {df.columns}"
        )


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], context: str
) -> DataFrame:
    """Select the declared columns in order and cast them to their declared types.

    A value that the target type cannot represent, such as an ID of 12.5, fails the action that
    reads it instead of being truncated or cast to null.
    """
    require_columns(df, types, context)
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, dtype: str) -> Column | str:
        if source_types[name].simpleString() == dtype:
            return name
        value = col(name)
        converted = value.try_cast(dtype)
        is_valid = converted.isNotNull()
        if dtype in ("int", "bigint") and isinstance(
            source_types[name], FractionalType
        ):
            is_valid = converted == value
        message = concat(
            lit(f"{context}: {name} is not a {dtype}: "), value.cast("string")
        )
        checked = when(value.isNull() | is_valid, converted).otherwise(
            raise_error(message)
        )
        return checked.alias(name)

    return df.select([cast_column(name, dtype) for name, dtype in types.items()])


def conform_lines(lines: DataFrame, context: str = "transactions") -> DataFrame:
    """Conform invoice lines to the eight-column schema, renaming extract headers if present."""
    renames = {
        header: name
        for header, name in EXTRACT_HEADERS.items()
        if header in lines.columns
    }
    return conform_to_schema(
        lines.withColumnsRenamed(renames) if renames else lines, LINE_TYPES, context
    )


def build_null_checks(columns: Iterable[str]) -> dict[str, Column]:
    """Return an is-null condition for each column, keyed by error message."""
    return {f"{name} is null": col(name).isNull() for name in columns}


def build_non_finite_checks(values: Mapping[str, Column]) -> dict[str, Column]:
    """Return conditions that flag null, NaN or infinite values, keyed by error message."""
    return {
        f"{name} is missing or not finite": ~is_finite(value)
        for name, value in values.items()
    }


def require_valid_customers(
    df: DataFrame,
    checks: Mapping[str, Column],
    context: str,
    within: Sequence[str] = (),
    **aggregates: Column,
) -> Row:
    """Raise ``DataQualityError`` on duplicate or null customer IDs, or rows flagged by ``checks``.

    Uniqueness is checked per group of the ``within`` columns. Returns the ``customers`` count and
    the named aggregates, computed in the same pass.
    """
    summary_df = df.agg(
        F.count("*").alias("customers"),
        array(*map(count_if, checks.values())).alias("faults"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    key_count_df = df.agg(count_distinct(CUSTOMER_ID, *within))
    summary, (distinct_keys,) = run_concurrently(
        df.sparkSession, [summary_df.first, key_count_df.first]
    )
    counts = dict(zip(checks, summary["faults"], strict=True))
    counts[f"{CUSTOMER_ID} is repeated or null"] = summary["customers"] - distinct_keys
    violations = [
        f"{message} in {count:,} row(s)" for message, count in counts.items() if count
    ]
    if violations:
        raise DataQualityError(f"{context}: {'; '.join(violations)}")
    return summary


def require_named_segments(segments: DataFrame, within: Sequence[str] = ()) -> None:
    """Validate that every customer has exactly one cluster and segment name."""
    checks = build_null_checks(["cluster_no", "segment_name"])
    require_valid_customers(segments, checks, "segments", within)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataQualityError(f"more than {limit:,} {description}")
    return rows
