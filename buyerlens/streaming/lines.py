"""Streaming jobs over transaction lines: cleaning, customer totals and daily data quality.

None of them sets a watermark. Invoices can arrive months late or have no date, and each must still
be counted exactly once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.numeric import flag
from buyerlens.operators import cleaning
from buyerlens.operators.features import default_as_of, recency
from buyerlens.operators.findings import daily_quality
from buyerlens.schema import CUSTOMER_ID, LINE_COLUMNS, LINE_TYPES, PURCHASE_TYPES
from buyerlens.sources.parts import AppendOnlyTable, MergeOnReadTable
from buyerlens.streaming.job import StreamJob, deduplicate_stream
from buyerlens.validation import conform_lines

_TOTAL_TYPES = {
    "frequency": "bigint",
    "unique_products": "bigint",
    "total_quantity": "bigint",
    "monetary_value": "double",
}
_PERIOD_TYPES = {
    "first_purchase_date": "timestamp_ntz",
    "last_purchase_date": "timestamp_ntz",
}

_DAILY_COUNTS = (
    "row_count",
    "missing_customer_rows",
    "cancelled_rows",
    "non_positive_quantity_rows",
    "non_positive_price_rows",
    "mismatch_rows",
)


class CleaningStream(StreamJob):
    """Writes cleaned lines to the paid, returns and zero-price datasets.

    The datasets are partitions of one table, so each micro-batch updates them atomically in a
    single write. A fourth partition retains unassigned lines for auditing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        column_types = {"dataset": "string", **PURCHASE_TYPES}
        self._lines = AppendOnlyTable(
            self.folder / "lines", column_types, partition_by=["dataset"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate lines that have a customer ID and assign each to a dataset.

        Row and sign-mismatch counts appear under ``cleaning`` in each batch's progress report.
        """
        observed_df = deduplicate_stream(cleaning.identified_lines(source_df)).observe(
            "cleaning",
            count("*").alias("clean_rows"),
            count_if(rules.has_sign_mismatch()).alias("mismatched_rows"),
        )
        return cleaning.with_dataset(observed_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Append each line to its dataset."""
        return self._lines.add(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return the three datasets as one table, excluding unassigned lines."""
        return self._lines.read().where(col("dataset") != rules.UNASSIGNED)

    def dataset(self, name: str) -> DataFrame:
        """Return one dataset with the same schema that batch cleaning produces."""
        columns = LINE_TYPES if name == rules.RETURNS else PURCHASE_TYPES
        return self._lines.read().where(col("dataset") == name).select(*columns)

    def mismatch_count(self) -> int:
        """Count the cleaned lines whose cancellation marker and quantity sign disagree."""
        unpaid_df = self._lines.read().where(col("dataset") != rules.PAID)
        return unpaid_df.where(rules.has_sign_mismatch()).count()

    def report(self) -> dict:
        """Return the output row count and the sign-mismatch count across all cleaned lines."""
        return super().report() | {"mismatched_rows": self.mismatch_count()}


class CustomerTotalsStream(StreamJob):
    """Maintains each customer's recency, frequency, spend and distinct product count.

    Each merchandise line is exploded into three deduplication keys: the full line, (customer,
    invoice) and (customer, product). Each key has its own state entry and is counted when first
    seen, so no entry grows with a customer's history and large accounts do not cause skew.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        column_types = {CUSTOMER_ID: "bigint", **_PERIOD_TYPES, **_TOTAL_TYPES}
        self._customers = MergeOnReadTable(
            self.folder / "customers", column_types, _aggregate_customer_totals
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Emit an increment to the customer's totals for each new deduplication key."""
        paid_df = cleaning.classify_lines(
            cleaning.identified_lines(source_df).where(rules.is_paid())
        )
        dedup_keys = array(
            _build_masked_line_struct(*LINE_COLUMNS),
            _build_masked_line_struct(CUSTOMER_ID, "invoice_no"),
            _build_masked_line_struct(CUSTOMER_ID, "stock_code"),
        )
        is_line = isnotnull("quantity")
        return deduplicate_stream(
            cleaning.merchandise(paid_df).select(inline(dedup_keys))
        ).select(
            CUSTOMER_ID,
            col("invoice_date").alias("first_purchase_date"),
            col("invoice_date").alias("last_purchase_date"),
            flag(~is_line & isnotnull("invoice_no")).alias("frequency"),
            flag(~is_line & isnotnull("stock_code")).alias("unique_products"),
            col("quantity").alias("total_quantity"),
            rules.line_value().alias("monetary_value"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Append one aggregated row per customer in the micro-batch."""
        return self._customers.add(batch_id, _aggregate_customer_totals(batch_df))

    def read(self) -> DataFrame:
        """Return one row per customer.

        Recency depends on all customers' purchases, so it is computed at read time.
        """
        totals_df = self._customers.read()
        recency_days = recency(default_as_of(totals_df)).alias("recency")
        return totals_df.select(
            CUSTOMER_ID, *_PERIOD_TYPES, recency_days, *_TOTAL_TYPES
        )

    def report(self) -> dict:
        """Return the customer count and the snapshot path (``table``) for downstream jobs."""
        return {"table": self._customers.snapshot()} | super().report()


class DailyQualityStream(StreamJob):
    """Maintains data quality counts per invoice day, updating days that receive late rows."""

    # State is one small row per calendar day, so it fits on the heap.
    state_settings = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        column_types = {"invoice_day": "date", **dict.fromkeys(_DAILY_COUNTS, "bigint")}
        self._days = MergeOnReadTable(
            self.folder / "days", column_types, _get_latest_counts
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Compute running counts for each day present in the micro-batch."""
        return daily_quality(conform_lines(source_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Append the updated daily counts."""
        return self._days.add(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return one row per day."""
        return self._days.read()

    def report(self) -> dict:
        """Return the number of days and the snapshot path (``table``) for downstream jobs."""
        return {"table": self._days.snapshot()} | super().report()


def _build_masked_line_struct(*key_columns: str) -> Column:
    """Build a struct of the line's columns with everything except ``key_columns`` set to null."""
    return struct(
        *[
            col(name) if name in key_columns else lit(None).cast(data_type).alias(name)
            for name, data_type in LINE_TYPES.items()
        ]
    )


def _aggregate_customer_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(CUSTOMER_ID).agg(
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        *[F.sum(name).alias(name) for name in _TOTAL_TYPES],
    )


def _get_latest_counts(revisions: DataFrame) -> DataFrame:
    """Return each day's latest counts. Running counts never decrease, so the max is the latest."""
    max_counts = [F.max(name).alias(name) for name in _DAILY_COUNTS]
    return revisions.groupBy("invoice_day").agg(*max_counts)
