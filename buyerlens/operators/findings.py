"""Coverage statistics and data-quality findings for uncleaned transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    format_string,
    lit,
    when,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.numeric import null_to_zero, percent
from buyerlens.operators.cleaning import deduplicate_with_counts
from buyerlens.operators.profiling import COLUMN, ValueCounts
from buyerlens.operators.shapes import labelled_aggregates
from buyerlens.schema import CUSTOMER_ID


def coverage(lines: DataFrame) -> DataFrame:
    """Return one row with the line, customer and country counts and the invoice date range."""
    return lines.agg(
        F.count("*").alias("row_count"),
        count_distinct(CUSTOMER_ID).alias("customers"),
        count_distinct("country").alias("countries"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )


def coverage_of(counts: ValueCounts) -> DataFrame:
    """Compute :func:`coverage` from precomputed value counts."""

    def get_stat(column: str, stat_name: str) -> Column:
        return F.max(when(col(COLUMN) == column, col(stat_name)))

    return counts.figures.agg(
        counts.rows.alias("row_count"),
        get_stat(CUSTOMER_ID, "distinct_count").alias("customers"),
        get_stat("country", "distinct_count").alias("countries"),
        get_stat("invoice_date", "earliest").alias("first_invoice_date"),
        get_stat("invoice_date", "latest").alias("last_invoice_date"),
    )


def quality_findings(lines: DataFrame) -> DataFrame:
    """Report the five main data-quality issues with row counts, interpretation and treatment."""
    occurrences = col("copies")
    issues = {
        "Missing CustomerID": (
            when(~rules.is_identified(), occurrences),
            "name no customer",
            "Guest sales and stock write-offs belong to nobody's purchase history.",
            "Leave them out of customer features; they stay in the validated dataset.",
        ),
        "Exact duplicate rows": (
            occurrences - 1,
            "repeat another row in all eight columns",
            "A line that was booked or sent twice inflates spend and quantities.",
            "Review them with the duplicate audit; cleaning keeps one copy of each line.",
        ),
        "Cancelled invoices": (
            when(rules.is_cancellation(), occurrences),
            "carry the cancellation mark",
            "They undo sales, and would pass for orders if they were counted as purchases.",
            "Keep them as the returns dataset, which feeds separate return features.",
        ),
        "Non-positive quantity": (
            when(col("quantity") <= 0, occurrences),
            "have a quantity of zero or less",
            "Most are cancellations; the rest are stock corrections or entry errors.",
            "Compare them with the cancellation mark, and never count them as paid purchases.",
        ),
        "Non-positive UnitPrice": (
            when(col("unit_price") <= 0, occurrences),
            "have a price of zero or less",
            "Gifts, samples and accounting entries bring in no revenue.",
            "Set free goods aside for audit, and keep negative prices out of spend.",
        ),
    }
    rows = {}
    for issue, (
        affected_rows,
        description,
        interpretation,
        treatment,
    ) in issues.items():
        count = null_to_zero(F.sum(affected_rows))
        row_percent = percent(count, F.sum(occurrences))
        observation = format_string(
            f"%,d rows (%.2f%%) {description}.", count, null_to_zero(row_percent)
        )
        rows[issue] = {
            "row_count": count,
            "row_percent": row_percent,
            "observation": observation,
            "interpretation": lit(interpretation),
            "treatment": lit(treatment),
        }
    return labelled_aggregates(deduplicate_with_counts(lines), "issue", rows)


def daily_quality(lines: DataFrame) -> DataFrame:
    """Count rows and issues per invoice day, in batch or streaming. Null dates form one group."""
    return lines.groupBy(col("invoice_date").cast("date").alias("invoice_day")).agg(
        F.count("*").alias("row_count"),
        count_if(~rules.is_identified()).alias("missing_customer_rows"),
        count_if(rules.is_cancellation()).alias("cancelled_rows"),
        count_if(col("quantity") <= 0).alias("non_positive_quantity_rows"),
        count_if(col("unit_price") <= 0).alias("non_positive_price_rows"),
        count_if(rules.is_identified() & rules.has_sign_mismatch()).alias(
            "mismatch_rows"
        ),
    )
