"""Exploratory data analysis and profiling queries for the raw transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import cleaning, findings, profiling, sketches
from buyerlens.operators.audits import PRODUCT_KEYS
from buyerlens.operators.shapes import union_with_label
from buyerlens.plans.reports import (
    CONTINUOUS_COLUMNS,
    DISCRETE_COLUMNS,
    LINE_MEASURES,
    understand_transactions,
)
from buyerlens.sources.catalog import Catalog
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.scratch import new_scratch_paths


def data_understanding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five main data quality issues, with affected row counts and proposed handling."""
    catalog_root, report_path = new_scratch_paths(spark, "catalog", "report")
    catalog = Catalog(spark, catalog_root)
    catalog.register(
        "transactions", "1", DataFolder(spark, data_dir).path("invoice_lines")
    )
    return understand_transactions(catalog, "transactions", "1", report_path)


def transaction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    return profiling.overview(DataFolder(spark, data_dir).invoice_lines())


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, cardinality, descriptive statistics and string lengths per column."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    return profiling.ValueCounts(lines_df, LINE_MEASURES).profile()


def transaction_column_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are often null or zero, constant, unique, high-cardinality or skewed."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    return profiling.ValueCounts(lines_df, LINE_MEASURES).alerts()


def transaction_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each discrete column."""
    return profiling.frequent_values(
        DataFolder(spark, data_dir).invoice_lines(), DISCRETE_COLUMNS
    )


def transaction_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of quantity, unit price and invoice date."""
    return profiling.histograms(
        DataFolder(spark, data_dir).invoice_lines(), CONTINUOUS_COLUMNS
    )


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the source data and in paid purchases."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    paid_df = cleaning.partition_paid_purchases_by_customer(lines_df)
    return _compare_source_and_paid(profiling.missing_values, lines_df, paid_df)


def transaction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, countries and date range in the source data and in paid purchases."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    return _compare_source_and_paid(
        findings.coverage,
        lines_df,
        cleaning.partition_paid_purchases_by_customer(lines_df),
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by invoice line count."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    return profiling.top_values(lines_df, "country", count="transaction_rows")


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, invoice and product counts per month and country."""
    return sketches.monthly_coverage(DataFolder(spark, data_dir).invoice_lines())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.2% of invoice lines, with approximate counts."""
    return sketches.frequent_items(
        DataFolder(spark, data_dir).invoice_lines(), PRODUCT_KEYS
    )


def _compare_source_and_paid(
    report_fn: Callable[[DataFrame], DataFrame], lines_df: DataFrame, paid_df: DataFrame
) -> DataFrame:
    return union_with_label(
        "dataset",
        {
            "source": report_fn(lines_df),
            "paid": report_fn(paid_df.select(lines_df.columns)),
        },
    )
