"""Reporting jobs: raw data profiling, dataset publishing and segment profiling."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull

from buyerlens.errors import StorageError
from buyerlens.functions.numeric import flag, null_to_zero
from buyerlens.operators import findings, profiling, segments
from buyerlens.operators.profiling import ValueCounts
from buyerlens.plans.runs import log_job_metrics
from buyerlens.schema import CUSTOMER_ID, FEATURE_TYPES, SEGMENT_TYPES
from buyerlens.session import run_concurrently
from buyerlens.sources.catalog import Catalog
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import (
    Source,
    read_table,
    materialize_for_broadcast,
    create_small_table,
    write_table,
)
from buyerlens.validation import (
    conform_to_schema,
    conform_lines,
    require_named_segments,
)

# Line columns profiled with summary statistics, frequent values and histograms, respectively.
LINE_MEASURES = ("quantity", "unit_price")
DISCRETE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "customer_id",
    "country",
)
CONTINUOUS_COLUMNS = (*LINE_MEASURES, "invoice_date")

_MAX_SEGMENTS = 100_000
_PUBLICATION_TYPES = {
    "dataset_name": "string",
    "dataset_version": "string",
    "row_count": "bigint",
    "column_count": "int",
    "customers": "bigint",
    "null_cells": "bigint",
}


def understand_transactions(
    catalog: Catalog, name: str, version: str, output: str, detailed: bool = False
) -> DataFrame:
    """Profile a registered dataset of raw transactions and return its data-quality findings.

    Writes the tables ``findings``, ``columns`` (shape, types and missing values), ``coverage`` and
    ``profile`` under ``output``, using two passes over the lines. A detailed report adds ``alerts``
    and, at the cost of extra passes, ``frequent_values`` and ``histograms``.
    """
    spark = catalog.spark
    output_dir = Location(catalog.spark, output)
    lines = conform_lines(catalog.load(name, version), name)
    line_sections = {"findings": findings.quality_findings}
    count_sections = {
        "columns": ValueCounts.overview,
        "coverage": findings.coverage_of,
        "profile": ValueCounts.profile,
    }
    if detailed:
        count_sections["alerts"] = ValueCounts.alerts
        line_sections["frequent_values"] = partial(
            profiling.frequent_values, columns=DISCRETE_COLUMNS
        )
        line_sections["histograms"] = partial(
            profiling.histograms, columns=CONTINUOUS_COLUMNS
        )

    def write_section(
        source: DataFrame | ValueCounts, section: str, build_fn: Callable
    ) -> None:
        write_table(build_fn(source), (output_dir / section).path)

    def write_count_sections() -> None:
        counts = ValueCounts(lines, LINE_MEASURES)
        run_concurrently(
            spark,
            [
                partial(write_section, counts, *section)
                for section in count_sections.items()
            ],
        )

    line_writers = [
        partial(write_section, lines, *section) for section in line_sections.items()
    ]
    run_concurrently(spark, [write_count_sections, *line_writers])
    return read_table(spark, (output_dir / "findings").path)


def publish_datasets(
    catalog: Catalog, datasets: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Publish datasets by name and version, then read each back from the catalog and profile it."""
    spark = catalog.spark
    run_concurrently(
        spark, [partial(catalog.publish, *key, df) for key, df in datasets.items()]
    )
    rows = run_concurrently(
        spark, [partial(_profile_dataset, catalog, *key) for key in datasets]
    )
    return create_small_table(spark, rows, _PUBLICATION_TYPES)


def profile_segments(
    spark: SparkSession, assignments: Source, customer_features: Source
) -> DataFrame:
    """Compute each segment's size, share, medians and repeat-purchase, postage and return rates."""
    assignments = conform_to_schema(
        read_table(spark, assignments), SEGMENT_TYPES, "segments"
    )
    customers = conform_to_schema(
        read_table(spark, customer_features), FEATURE_TYPES, "customer features"
    )
    require_named_segments(assignments)
    profiles_query = segments.business_profiles(
        assignments.join(customers, CUSTOMER_ID)
    )
    profiles = materialize_for_broadcast(profiles_query, _MAX_SEGMENTS, "segments")
    sizes = [profile.customer_count for profile in profiles.collect()]
    log_job_metrics(
        "segment profiling", {"segments": len(sizes), "customers": sum(sizes)}
    )
    return profiles


def _profile_dataset(catalog: Catalog, name: str, version: str) -> tuple:
    df = catalog.load(name, version)
    null_count_expr = null_to_zero(
        F.sum(sum(flag(isnull(column)) for column in df.columns))
    )
    stats = df.agg(count("*"), count_distinct(CUSTOMER_ID), null_count_expr)
    row_count, customer_count, null_count = stats.first()
    expected_count = catalog.describe(name, version)["rows"]
    if row_count != expected_count:
        raise StorageError(
            f"{name} version {version}: published {expected_count:,} rows, found {row_count:,}"
        )
    return name, version, row_count, len(df.columns), customer_count, null_count
