"""The audits behind the cleaning rules: repeats, cancellations, free goods and special codes.

All take the uncleaned lines. Each narrows them to the lines in question before repeats are removed,
so an audit shuffles a small part of the table.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.numeric import null_to_zero
from buyerlens.operators import cleaning
from buyerlens.operators.joins import join_null_safe, semi_join
from buyerlens.operators.quantiles import describe, exact_quantiles
from buyerlens.operators.shapes import labelled_counts, fill_missing_labels, rank_top_n
from buyerlens.schema import CUSTOMER_ID, LINE_COLUMNS
from buyerlens.sources.scratch import materialize

PRODUCT_KEYS = ("stock_code", "description")

CANCELLED_ONLY = "Cancelled but not negative"
NEGATIVE_ONLY = "Negative but not cancelled"

_COPIES_PER_CHUNK = 10_000


def sample_unidentified_lines(lines: DataFrame, size: int = 10) -> DataFrame:
    """The earliest lines without a customer, in an order that does not depend on storage."""
    order = ["invoice_date", *(name for name in LINE_COLUMNS if name != "invoice_date")]
    return (
        lines.where(~rules.is_identified())
        .orderBy(*map(asc_nulls_last, order))
        .limit(size)
    )


def find_duplicate_lines(
    lines: DataFrame, chunk_size: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Every copy of each identified line that occurs more than once, with its ``repeat_count``.

    Copies are counted and then written out again in chunks that spread over the cluster. A window
    would hold all copies of a line in one task.
    """
    copies = col("repeat_count")
    start = col("start")
    counted = cleaning.deduplicate_with_counts(cleaning.identified_lines(lines))
    groups = counted.withColumnRenamed("copies", "repeat_count").where(copies > 1)
    chunks = groups.withColumn(
        "start", explode(sequence(lit(1), copies, lit(chunk_size)))
    )
    # A fixed number of partitions, since the chunks look tiny until they are written out.
    cores = lines.sparkSession.sparkContext.defaultParallelism
    members = sequence(start, least(start + chunk_size - 1, copies))
    return (
        chunks.repartition(cores, *LINE_COLUMNS, "start")
        .withColumn("copy", explode(members))
        .select(*LINE_COLUMNS, copies)
    )


def cancellation_alignment(lines: DataFrame) -> DataFrame:
    """How far cancelled invoices and negative quantities mark the same clean lines."""
    cancelled = rules.is_cancellation()
    negative = rules.has_negative_quantity()
    measures = {
        "Cancelled invoice rows": cancelled,
        "Negative quantity rows": negative,
        "Cancelled AND negative quantity": cancelled & negative,
        CANCELLED_ONLY: cancelled & ~negative,
        NEGATIVE_ONLY: negative & ~cancelled,
    }
    marked = cleaning.clean_lines(lines).where(cancelled | negative)
    return labelled_counts(marked, "measure", "row_count", measures)


def find_cancellation_mismatches(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Clean lines whose cancellation mark and quantity sign disagree. Strict mode fails on any."""
    mismatched = cleaning.clean_lines(lines).where(rules.has_sign_mismatch())
    if strict:
        cleaning.require_no_mismatches(mismatched.count())
    kind = when(rules.is_cancellation(), CANCELLED_ONLY).otherwise(NEGATIVE_ONLY)
    return mismatched.withColumn("mismatch", kind)


def paid_purchase_checks(lines: DataFrame) -> DataFrame:
    """The number of paid purchases that fail each final check."""
    checks = {
        "Missing CustomerID": isnull("customer_id"),
        "Missing InvoiceNo": isnull("invoice_no"),
        "Missing StockCode": isnull("stock_code"),
        "Missing Description": isnull("description"),
        "Missing InvoiceDate": isnull("invoice_date"),
        "Missing Country": isnull("country"),
        "Quantity <= 0": col("quantity") <= 0,
        "UnitPrice <= 0": col("unit_price") <= 0,
    }
    failing = cleaning.paid_purchases(lines).where(reduce(or_, checks.values()))
    return labelled_counts(failing, "check_name", "issue_count", checks)


def non_positive_price_lines(lines: DataFrame) -> DataFrame:
    """Clean purchases priced at or below zero, with their ``price_group``."""
    price = col("unit_price")
    group = when(price == 0, "zero").otherwise("negative")
    return cleaning.purchases(lines).where(price <= 0).withColumn("price_group", group)


def non_positive_price_summary(lines: DataFrame) -> DataFrame:
    """Lines and quantities of purchases with a zero price, a negative price, and either."""
    own_and_both = explode(array("price_group", lit("non_positive")))
    quantities = non_positive_price_lines(lines).select(
        own_and_both.alias("price_group"), col("quantity").alias("value")
    )
    stored = materialize(quantities, "quantities")
    summary = describe(stored, ["price_group"], row_count=count("*"))
    return fill_missing_labels(
        summary, "price_group", ["zero", "negative", "non_positive"]
    ).select(
        "price_group",
        "row_count",
        col("value_count").alias("quantity_count"),
        col("mean_value").alias("mean_quantity"),
        col("std_value").alias("std_quantity"),
        col("min_value").alias("min_quantity"),
        col("q1").alias("q1_quantity"),
        col("median_value").alias("median_quantity"),
        col("q3").alias("q3_quantity"),
        col("max_value").alias("max_quantity"),
    )


def top_non_positive_price_products(lines: DataFrame, limit: int = 20) -> DataFrame:
    """The named products that most often have a zero or negative price."""
    counts = _count_lines_per_product(
        non_positive_price_lines(lines).dropna(subset=PRODUCT_KEYS)
    )
    return rank_top_n(counts, [desc("row_count"), *map(asc, PRODUCT_KEYS)], limit)


def zero_price_products(lines: DataFrame) -> DataFrame:
    """Zero-price purchase lines per product."""
    return _count_lines_per_product(cleaning.zero_price_purchases(lines))


def zero_price_invoice_lines(lines: DataFrame) -> DataFrame:
    """All clean purchases on invoices that contain free goods, with their ``line_value``."""
    return (
        _filter_to_zero_price_invoices(lines)
        .distinct()
        .withColumn("line_value", rules.line_value())
    )


def zero_price_invoice_composition(lines: DataFrame) -> DataFrame:
    """Per invoice with free goods: its lines, its value and whether anything on it was charged."""
    price = col("unit_price")
    charged = count_if(price > 0)
    kind = when(charged > 0, "Contains paid items").otherwise("Zero-price only")
    return (
        zero_price_invoice_lines(lines)
        .groupBy("invoice_no")
        .agg(
            count("*").alias("total_lines"),
            count_if(price == 0).alias("zero_price_lines"),
            charged.alias("positive_price_lines"),
            null_to_zero(F.sum("line_value")).alias("invoice_value"),
            kind.alias("invoice_type"),
        )
    )


def zero_price_invoice_types(lines: DataFrame) -> DataFrame:
    """How many invoices with free goods are gifts on paid orders, and how many wholly free."""
    return (
        zero_price_invoice_composition(lines)
        .groupBy("invoice_type")
        .agg(
            count("*").alias("invoices"),
            F.sum("zero_price_lines").alias("zero_price_lines"),
        )
    )


def zero_only_invoice_lines(lines: DataFrame) -> DataFrame:
    """The clean lines of invoices with free goods and nothing charged."""
    candidates = _filter_to_zero_price_invoices(lines)
    dearest = candidates.groupBy("invoice_no").agg(F.max("unit_price").alias("price"))
    uncharged = dearest.where(col("price") == 0).select("invoice_no")
    return cleaning.clean_lines(semi_join(lines, uncharged))


def zero_only_invoices(lines: DataFrame) -> DataFrame:
    """The size of each invoice with free goods and nothing charged, per customer."""
    return (
        zero_only_invoice_lines(lines)
        .groupBy("invoice_no", CUSTOMER_ID)
        .agg(
            count("*").alias("transaction_lines"),
            null_to_zero(F.sum("quantity")).alias("total_quantity"),
            count_distinct("stock_code").alias("unique_products"),
            lit(0.0).alias("invoice_value"),
        )
    )


def non_standard_code_summary(lines: DataFrame) -> DataFrame:
    """Activity, prices and value of paid lines whose stock code has no digit."""
    special = cleaning.paid_purchases(lines).where(rules.has_non_standard_code())
    special = materialize(special, "non-standard-lines")
    totals = special.groupBy(*PRODUCT_KEYS).agg(
        *_coverage_aggregates(),
        F.sum("quantity").alias("total_quantity"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum("line_value").alias("total_value"),
    )
    prices = special.withColumnRenamed("unit_price", "value")
    medians = exact_quantiles(prices, PRODUCT_KEYS, {"median_unit_price": 0.5})
    return join_null_safe(totals, medians, PRODUCT_KEYS).select(
        *PRODUCT_KEYS,
        "row_count",
        "unique_invoices",
        "unique_customers",
        "total_quantity",
        "min_unit_price",
        "median_unit_price",
        "max_unit_price",
        "total_value",
    )


def non_standard_returns(lines: DataFrame) -> DataFrame:
    """Activity and value of cancellations whose stock code has no digit."""
    special = cleaning.returns(lines).where(rules.has_non_standard_code())
    return special.groupBy(*PRODUCT_KEYS).agg(
        *_coverage_aggregates(), _total_return_value()
    )


def filter_paid_by_stock_code(lines: DataFrame, stock_code: str) -> DataFrame:
    """All paid lines of exactly one stock code."""
    matching = cleaning.paid_purchases(lines).where(col("stock_code") == stock_code)
    return matching.select(
        "invoice_no",
        CUSTOMER_ID,
        *PRODUCT_KEYS,
        "quantity",
        "unit_price",
        "invoice_date",
        "country",
    )


def charge_lines(lines: DataFrame) -> DataFrame:
    """The paid lines that merchandise features leave out: postage, fees and manual entries."""
    return cleaning.paid_purchases(lines).where(~rules.in_category(rules.MERCHANDISE))


def category_value_summary(lines: DataFrame) -> DataFrame:
    """Lines, customers and value of paid purchases per transaction category."""
    return (
        cleaning.partition_paid_purchases_by_customer(lines)
        .groupBy("transaction_category")
        .agg(
            count("*").alias("row_count"),
            count_distinct(CUSTOMER_ID).alias("unique_customers"),
            F.sum("line_value").alias("total_value"),
        )
    )


def return_category_summary(lines: DataFrame) -> DataFrame:
    """Lines and value of returns per return category."""
    return (
        cleaning.returns(lines)
        .groupBy(rules.return_category().alias("return_category"))
        .agg(count("*").alias("row_count"), _total_return_value())
    )


def category_rule_disagreements(lines: DataFrame) -> DataFrame:
    """Stock codes that the normalising, exact and return rules do not all label alike."""
    normalised = rules.transaction_category()
    exact = rules.exact_category()
    on_return = rules.return_category()
    disputed = cleaning.clean_lines(lines).where(
        (normalised != exact) | (exact != on_return)
    )
    return disputed.groupBy("stock_code").agg(
        normalised.alias("normalised_category"),
        exact.alias("exact_category"),
        on_return.alias("return_category"),
        count_if(~rules.is_cancellation()).alias("purchase_lines"),
        count_if(rules.is_cancellation()).alias("return_lines"),
    )


def _filter_to_zero_price_invoices(lines: DataFrame) -> DataFrame:
    numbered = cleaning.identified_lines(lines).where(col("invoice_no").isNotNull())
    return semi_join(
        numbered, numbered.where(rules.is_zero_price()).select("invoice_no")
    )


def _count_lines_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_KEYS).agg(count("*").alias("row_count"))


def _coverage_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("invoice_no").alias("unique_invoices"),
        count_distinct(CUSTOMER_ID).alias("unique_customers"),
    ]


def _total_return_value() -> Column:
    return null_to_zero(F.sum(rules.absolute_line_value())).alias("total_return_value")
