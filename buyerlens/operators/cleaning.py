"""Clean transaction lines and split them into paid purchases, returns and zero-price purchases.

Lines have no primary key, so duplicates are rows that match on all eight columns. Deduplication is
the library's only wide shuffle. The filters below are pushed down to the scan, so each dataset
shuffles only its own lines. Jobs that process nearly all lines apply these rules through
:func:`buyerlens.operators.accounts.apply_per_customer`, so that later steps reuse that shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, raise_error, when

from buyerlens.errors import DataQualityError
from buyerlens.functions import lines as rules
from buyerlens.functions.numeric import null_to_zero
from buyerlens.operators.accounts import apply_per_account, apply_per_customer
from buyerlens.operators.joins import semi_join
from buyerlens.operators.shapes import labelled_aggregates, union_with_label
from buyerlens.schema import CUSTOMER_ID, LINE_COLUMNS
from buyerlens.validation import conform_lines


def identified_lines(lines: DataFrame) -> DataFrame:
    """Return the eight business columns for lines that have a customer ID."""
    return conform_lines(lines).where(rules.is_identified())


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines that have a customer ID."""
    return identified_lines(lines).distinct()


def deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, with or without a customer ID, and count occurrences in ``copies``."""
    copies = F.count("*").alias("copies")
    return apply_per_account(
        lines.select(*LINE_COLUMNS), lambda df: df.groupBy(*LINE_COLUMNS).agg(copies)
    )


def find_new_lines(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the clean lines of a delivery that are not already stored."""
    incoming = identified_lines(delivery)
    # Only stored lines from invoices in this delivery can be duplicates.
    existing = semi_join(stored, incoming.select(CUSTOMER_ID, "invoice_no"))
    combined = union_with_label("origin", {"store": existing, "delivery": incoming})
    deduplicated = combined.groupBy(*LINE_COLUMNS).agg(
        bool_or(col("origin") == "store").alias("is_stored")
    )
    return deduplicated.where(~col("is_stored")).select(*LINE_COLUMNS)


def purchases(lines: DataFrame) -> DataFrame:
    """Return clean lines that are not cancellations, regardless of price and quantity."""
    return clean_lines(lines).where(~rules.is_cancellation())


def paid_purchases(lines: DataFrame) -> DataFrame:
    """Return clean purchases with a positive quantity and price, adding category and value."""
    return classify_lines(clean_lines(lines).where(rules.is_paid()))


def partition_paid_purchases_by_customer(lines: DataFrame) -> DataFrame:
    """Return paid purchases partitioned by customer, for full-dataset writes or aggregations."""
    return apply_per_customer(identified_lines(lines), paid_purchases)


def zero_price_purchases(lines: DataFrame) -> DataFrame:
    """Return clean zero-price purchases, adding category and value."""
    return classify_lines(clean_lines(lines).where(rules.is_zero_price()))


def returns(lines: DataFrame) -> DataFrame:
    """Return clean cancellations with the eight original columns."""
    return clean_lines(lines).where(rules.is_cancellation())


def merchandise(paid: DataFrame) -> DataFrame:
    """Filter paid purchases to merchandise, excluding postage and fees."""
    return paid.where(rules.in_category(rules.MERCHANDISE))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the ``transaction_category`` and ``line_value`` columns."""
    return lines.withColumns(
        {
            "transaction_category": rules.transaction_category(),
            "line_value": rules.line_value(),
        }
    )


def with_dataset(lines: DataFrame) -> DataFrame:
    """Add ``dataset``, plus category and value columns that are null for returns."""
    is_purchase = ~rules.is_cancellation()
    return lines.select(
        rules.dataset().alias("dataset"),
        "*",
        when(is_purchase, rules.transaction_category()).alias("transaction_category"),
        when(is_purchase, rules.line_value()).alias("line_value"),
    )


def union_clean_datasets(
    paid: DataFrame, returned: DataFrame, zero_price: DataFrame
) -> DataFrame:
    """Union the three clean datasets, labelling each row with its ``dataset``."""
    datasets = {rules.PAID: paid, rules.RETURNS: returned, rules.ZERO_PRICE: zero_price}
    return union_with_label("dataset", datasets)


def require_no_mismatches(count: int) -> None:
    """Enforce strict cleaning: raise if any line's cancellation flag and quantity sign disagree."""
    if count:
        raise DataQualityError(
            f"cancellation mark and quantity sign disagree on {count} line(s)"
        )


def reconcile_row_counts(lines: DataFrame) -> DataFrame:
    """Reconcile source row counts across the cleaning stages.

    Evaluating the result raises an error if the counts do not add up.
    """
    deduplicated = deduplicate_with_counts(lines)
    is_identified = rules.is_identified()
    category = rules.transaction_category()

    def count_clean(condition: Column) -> Column:
        return count_if(is_identified & condition)

    source_count = null_to_zero(F.sum("copies"))
    identified_count = null_to_zero(F.sum(when(is_identified, col("copies"))))
    distinct_count = count_if(is_identified)
    returned = count_clean(rules.is_cancellation())
    zero_price = count_clean(rules.is_zero_price())
    unassigned = count_clean(rules.dataset() == rules.UNASSIGNED)
    paid = count_clean(rules.is_paid())
    reconciled = when(
        returned + zero_price + unassigned + paid == distinct_count, paid
    ).otherwise(
        raise_error("the clean datasets do not add up to the distinct identified lines")
    )
    postage = count_clean(rules.is_paid() & (category == rules.POSTAGE))
    charges = count_clean(
        rules.is_paid() & ~category.isin(rules.POSTAGE, rules.MERCHANDISE)
    )
    zero = lit(0).cast("bigint")
    stages = {
        "Original source dataset": (source_count, zero),
        "After missing CustomerID removal": (
            identified_count,
            source_count - identified_count,
        ),
        "After exact duplicate removal": (
            distinct_count,
            identified_count - distinct_count,
        ),
        "Cancelled / return activity": (returned, returned),
        "Zero-price activity": (zero_price, zero_price),
        "Unassigned activity": (unassigned, unassigned),
        "Final paid-purchase dataset": (reconciled, zero),
        "Postage activity": (postage, zero),
        "Other non-standard activity": (charges, zero),
    }
    aggregates = {
        stage: {"row_count": row_count, "rows_excluded": excluded_count}
        for stage, (row_count, excluded_count) in stages.items()
    }
    return labelled_aggregates(deduplicated, "stage", aggregates)
