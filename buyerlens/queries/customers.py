"""Customer features and behaviour, derived from the transactions."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import behaviour, diagnostics
from buyerlens.operators.features import features_from_lines, totals_from_lines
from buyerlens.plans import stages
from buyerlens.schema import FEATURE_TYPES
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.scratch import new_scratch_path
from buyerlens.sources.tables import read_with_schema


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one validated row of 22 behavioural features per customer."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    output_path = new_scratch_path(spark, "features")
    stages.write_features(totals_from_lines(lines_df), output_path)
    return read_with_schema(spark, output_path, FEATURE_TYPES)


def transaction_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the customer features derived from the transactions."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    return diagnostics.summary_statistics(features_from_lines(lines_df))


def invoice_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders with the number of days since their previous order."""
    return behaviour.purchase_gaps(DataFolder(spark, data_dir).invoice_lines())


def customer_postage_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postage spend and postage invoice share for each customer who paid postage."""
    return behaviour.postage_activity(DataFolder(spark, data_dir).invoice_lines())


def high_return_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose merchandise return value exceeds their observed purchase value."""
    return behaviour.high_return_customers(DataFolder(spark, data_dir).invoice_lines())


def high_return_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merchandise purchases and returns of high-return customers."""
    lines_df = DataFolder(spark, data_dir).invoice_lines()
    return behaviour.merchandise_history(
        lines_df, behaviour.high_return_customers(lines_df)
    )


def customers_without_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have an ID but no feature row, and therefore no segment."""
    return behaviour.customers_without_features(
        DataFolder(spark, data_dir).invoice_lines()
    )


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's recency, frequency and monetary value."""
    return behaviour.monthly_snapshots(DataFolder(spark, data_dir).invoice_lines())
