"""Shared helpers for building test data and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from buyerlens.clustering.naming import SEGMENT_NAMES
from buyerlens.schema import LINE_TYPES
from buyerlens.sources.tables import create_small_table
from tests import brute_force

DEFAULT_LINE = {
    "invoice_no": "1001",
    "stock_code": "85001",
    "description": "TEA CADDY",
    "quantity": 2,
    "invoice_date": datetime(2024, 5, 1, 10, 0),
    "unit_price": 2.5,
    "customer_id": 1,
    "country": "Brelland",
}


def line(**overrides) -> dict:
    """Return a default paid merchandise invoice line with the given column overrides."""
    return DEFAULT_LINE | overrides


def make_df(spark, rows, column_types=LINE_TYPES) -> DataFrame:
    """Create a DataFrame from row dictionaries."""
    return create_small_table(
        spark, [[row[name] for name in column_types] for row in rows], column_types
    )


def collect_rows(result) -> list[dict]:
    """Collect a DataFrame or Arrow table into a list of row dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_key(result, *columns) -> dict:
    """Index rows by the given key columns, asserting that the keys are unique."""
    rows = collect_rows(result)
    keys = [tuple(row[name] for name in columns) for row in rows]
    assert len(set(keys)) == len(rows)
    return {key if len(key) > 1 else key[0]: row for key, row in zip(keys, rows)}


def run_sql(query: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query on the Parquet tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in table_overrides:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, table in table_overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatched = [
            name
            for name in expected_row
            if not _is_close(row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ: {row} instead of {expected_row}"


def assert_well_trained(segments_df: DataFrame, features: pd.DataFrame) -> None:
    """Assert that segments form a converged, near-optimal k-means fit (k=6) with correct names."""
    matrix = brute_force.standardise_features(features).sort_index()
    segments_pdf = segments_df.toArrow().to_pandas().sort_values("customer_id")
    points = matrix.to_numpy()
    labels = segments_pdf.cluster_no.to_numpy()
    assert list(segments_pdf.customer_id) == list(matrix.index)
    assert set(zip(labels, segments_pdf.segment_name)) == set(enumerate(SEGMENT_NAMES))
    assert brute_force.nearest_centroid_agreement(points, labels) >= 0.99
    assert brute_force.inertia(
        points, labels
    ) <= 1.02 * brute_force.best_kmeans_inertia(points, 6)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop(*_, **__):
    """Raise ``Stopped``. Patch a job step with this to simulate a crash at that step."""
    raise Stopped


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of each Parquet write in the block, including temporary tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def with_read_counter(df: DataFrame):
    """Return a pass-through DataFrame and an accumulator counting the rows read by tasks."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _row_sort_key(row: dict) -> tuple:
    exact = ["" if isinstance(value, float) else repr(value) for value in row.values()]
    rounded = [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]
    return exact, rounded


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected
