"""Transaction cleaning queries and the data quality audits that support the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import audits, cleaning
from buyerlens.plans import stages
from buyerlens.schema import LINE_TYPES, PURCHASE_TYPES
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.scratch import new_scratch_paths
from buyerlens.sources.tables import read_with_schema


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run non-strict cleaning and union the paid, returns and zero-price datasets."""
    paid_path, returns_path, zero_price_path = new_scratch_paths(
        spark, "paid", "returns", "zero-price"
    )
    lines_path = DataFolder(spark, data_dir).path("invoice_lines")
    stages.clean(
        spark, lines_path, paid_path, returns_path, zero_price_path, strict=False
    )
    return cleaning.union_clean_datasets(
        read_with_schema(spark, paid_path, PURCHASE_TYPES),
        read_with_schema(spark, returns_path, LINE_TYPES),
        read_with_schema(spark, zero_price_path, PURCHASE_TYPES),
    )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the source through each cleaning step."""
    return cleaning.reconcile_row_counts(DataFolder(spark, data_dir).invoice_lines())


def unidentified_lines_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest lines with a null customer ID."""
    return audits.sample_unidentified_lines(DataFolder(spark, data_dir).invoice_lines())


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each duplicated line, with its occurrence count."""
    return audits.find_duplicate_lines(DataFolder(spark, data_dir).invoice_lines())


def cancellation_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between cancellation flags and negative quantities."""
    return audits.cancellation_alignment(DataFolder(spark, data_dir).invoice_lines())


def cancellation_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose cancellation flag and quantity sign disagree, failing strict cleaning."""
    return audits.find_cancellation_mismatches(
        DataFolder(spark, data_dir).invoice_lines()
    )


def paid_purchase_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue count for each final data quality check on paid purchases."""
    return audits.paid_purchase_checks(DataFolder(spark, data_dir).invoice_lines())


def non_positive_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase lines with a zero or negative price."""
    return audits.non_positive_price_lines(DataFolder(spark, data_dir).invoice_lines())


def non_positive_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and quantity statistics for purchases with a zero or negative price."""
    return audits.non_positive_price_summary(
        DataFolder(spark, data_dir).invoice_lines()
    )


def non_positive_price_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty products most often sold at a zero or negative price."""
    return audits.top_non_positive_price_products(
        DataFolder(spark, data_dir).invoice_lines()
    )


def zero_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-price lines per product."""
    return audits.zero_price_products(DataFolder(spark, data_dir).invoice_lines())


def zero_price_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase lines of invoices that contain a zero-price line."""
    return audits.zero_price_invoice_lines(DataFolder(spark, data_dir).invoice_lines())


def zero_price_invoice_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line counts, value and type of each invoice that contains a zero-price line."""
    return audits.zero_price_invoice_composition(
        DataFolder(spark, data_dir).invoice_lines()
    )


def zero_price_invoice_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices with zero-price lines, grouped by whether they also contain paid items."""
    return audits.zero_price_invoice_types(DataFolder(spark, data_dir).invoice_lines())


def zero_only_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, quantity and product totals per zero-price-only invoice and customer."""
    return audits.zero_only_invoices(DataFolder(spark, data_dir).invoice_lines())


def zero_only_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of zero-price-only invoices."""
    return audits.zero_only_invoice_lines(DataFolder(spark, data_dir).invoice_lines())


def non_standard_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise paid lines whose stock code has no digits, to identify non-merchandise charges."""
    return audits.non_standard_code_summary(DataFolder(spark, data_dir).invoice_lines())


def stock_code_audit(
    spark: SparkSession, data_dir: str, stock_code: str = "PADS"
) -> DataFrame:
    """Return all paid lines for a stock code, by default the nominal-value code ``PADS``."""
    return audits.filter_paid_by_stock_code(
        DataFolder(spark, data_dir).invoice_lines(), stock_code
    )


def non_merchandise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid postage, fees and manual entries excluded from merchandise features."""
    return audits.charge_lines(DataFolder(spark, data_dir).invoice_lines())


def category_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, distinct customer count and value of paid purchases per category."""
    return audits.category_value_summary(DataFolder(spark, data_dir).invoice_lines())


def category_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock codes on which the three classification rules disagree."""
    return audits.category_rule_disagreements(
        DataFolder(spark, data_dir).invoice_lines()
    )


def non_standard_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cancellations whose stock code has no digits (discounts, fees, postage refunds)."""
    return audits.non_standard_returns(DataFolder(spark, data_dir).invoice_lines())


def return_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count and total value of returns per category."""
    return audits.return_category_summary(DataFolder(spark, data_dir).invoice_lines())
