"""Customer behaviour analysis: purchase gaps, postage, high return rates and history.

All operators take raw transaction lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.elapsed import (
    day_after,
    days_between,
    epoch_seconds,
    month_start,
)
from buyerlens.operators import cleaning, features
from buyerlens.operators.accounts import apply_per_customer
from buyerlens.operators.joins import Lookup, semi_join
from buyerlens.operators.shapes import union_with_label, union_all
from buyerlens.schema import CUSTOMER_ID, LINE_COLUMNS, RETURN_RATE
from buyerlens.sources.scratch import materialize

# Keep rounding error from flagging a return rate of exactly 100% as above 100%.
_RATE_TOLERANCE = 1e-9
_SECONDS_PER_HOUR = 3_600
_SALT_BUCKETS_PER_TIMESTAMP = 1_024


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Return each customer's merchandise orders with fractional days since the previous order.

    A window partitioned only by customer would sort a large account in one task. To avoid this
    skew, orders are linked to their predecessors over progressively coarser partitions: salted
    timestamp, hour, then customer. Only each partition's first order moves to the next pass,
    carrying that partition's latest timestamp.
    """
    order_time = col("invoice_date")
    previous_time = col("previous")
    unlinked = _aggregate_orders(lines).withColumns(
        {
            "share": pmod(xxhash64("invoice_no"), _SALT_BUCKETS_PER_TIMESTAMP),
            "hour": floor(epoch_seconds(order_time) / _SECONDS_PER_HOUR),
            "latest": order_time,
        }
    )
    linked = []
    for partition_cols in (["invoice_date", "share"], ["hour"], []):
        window = Window.partitionBy(CUSTOMER_ID, *partition_cols).orderBy(
            order_time, "invoice_no"
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        orders = unlinked.withColumns(
            {
                "previous": lag("latest").over(window),
                "latest": F.max("latest").over(full_window),
            }
        )
        linked.append(orders.where(previous_time.isNotNull()))
        unlinked = orders.where(previous_time.isNull())
    gap = days_between(previous_time, order_time).alias("days_since_previous_purchase")
    return union_all([*linked, unlinked]).select(
        CUSTOMER_ID, "invoice_no", order_time, gap
    )


def postage_activity(lines: DataFrame) -> DataFrame:
    """Compute postage spend and invoice share for each customer who paid postage.

    Includes customers with no merchandise purchases.
    """
    paid = cleaning.paid_purchases(lines)
    is_postage = rules.in_category(rules.POSTAGE)
    spend = (
        paid.where(is_postage)
        .groupBy(CUSTOMER_ID)
        .agg(F.sum("line_value").alias("postage_spend"))
    )
    # Duplicates cannot affect these counts, so Spark skips the deduplication shuffle here.
    invoice_counts = (
        paid.groupBy(CUSTOMER_ID, "invoice_no")
        .agg(bool_or(is_postage).alias("has_postage"))
        .groupBy(CUSTOMER_ID)
        .agg(
            count_if(col("has_postage") & isnotnull("invoice_no")).alias(
                "postage_invoices"
            ),
            count("invoice_no").alias("paid_invoices"),
        )
    )
    share = features.postage_invoice_share()
    range_error = raise_error("a postage invoice share lies outside 0 to 1")
    return spend.join(invoice_counts, CUSTOMER_ID).select(
        CUSTOMER_ID,
        "postage_spend",
        "postage_invoices",
        "paid_invoices",
        when(~share.between(0, 1), range_error)
        .otherwise(share)
        .alias("postage_invoice_share"),
    )


def high_return_customers(lines: DataFrame) -> DataFrame:
    """Find customers with a feature row whose merchandise return value exceeds their spend."""

    def aggregate_totals(customer_lines: DataFrame) -> DataFrame:
        activity = features.activity_from_clean_lines(customer_lines.distinct())
        return activity.groupBy(CUSTOMER_ID).agg(
            *features.amount_aggregates(), *_eligibility_aggregates()
        )

    rate = features.return_rate()
    return (
        apply_per_customer(cleaning.identified_lines(lines), aggregate_totals)
        .where(features.exclusion_reason().isNull() & (rate - 1 > _RATE_TOLERANCE))
        .select(
            CUSTOMER_ID,
            "monetary_value",
            "merchandise_return_value",
            rate.alias(RETURN_RATE),
        )
    )


def merchandise_history(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Select the paid and returned merchandise lines for the given customers."""
    is_return = rules.is_cancellation() & (rules.return_category() == rules.MERCHANDISE)
    customer_lines = cleaning.clean_lines(
        semi_join(lines, customers.select(CUSTOMER_ID))
    )
    return customer_lines.where(
        _is_paid_in_category(rules.MERCHANDISE) | is_return
    ).select(
        CUSTOMER_ID,
        when(rules.is_cancellation(), "return").otherwise("purchase").alias("activity"),
        "invoice_no",
        "invoice_date",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        rules.absolute_line_value().alias("line_value"),
    )


def customers_without_features(lines: DataFrame) -> DataFrame:
    """Return the exclusion reason and line counts for identified customers with no feature row."""
    identified = cleaning.identified_lines(lines)
    # Finding these few customers needs no deduplication, so only their lines are shuffled.
    eligibility = identified.groupBy(CUSTOMER_ID).agg(*_eligibility_aggregates())
    reasons = eligibility.select(
        CUSTOMER_ID, features.exclusion_reason().alias("reason")
    )
    excluded = Lookup.of(reasons.where(col("reason").isNotNull())).join(
        identified, [CUSTOMER_ID]
    )
    is_merchandise = _is_paid_in_category(rules.MERCHANDISE)
    is_postage = _is_paid_in_category(rules.POSTAGE)
    line_types = {
        "merchandise_lines": is_merchandise,
        "postage_lines": is_postage,
        "other_paid_lines": rules.is_paid() & ~is_merchandise & ~is_postage,
        "return_lines": rules.is_cancellation(),
        "zero_price_lines": rules.is_zero_price(),
        "unassigned_lines": rules.dataset() == rules.UNASSIGNED,
    }
    counts = [count_if(condition).alias(name) for name, condition in line_types.items()]
    return excluded.distinct().groupBy(CUSTOMER_ID, "reason").agg(*counts)


def monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend at the end of every month with sales.

    Running totals are computed over a customer's active months and forward-filled until the next
    active month. The data per customer is therefore bounded by the number of months.
    """
    activity = materialize(
        apply_per_customer(
            cleaning.identified_lines(lines), _aggregate_monthly_activity
        ),
        "months",
    )
    window = Window.partitionBy(CUSTOMER_ID).orderBy("month")
    month_ends = activity.groupBy("month").agg(
        F.max("last_purchase_date").alias("latest")
    )
    running_totals = activity.withColumns(
        {
            "frequency": F.sum("orders").over(window),
            "monetary_value": F.sum("spend").over(window),
            "next_month": lead("month").over(window),
        }
    )
    calendar = month_ends.agg(collect_list(struct("month", "latest"))).scalar()

    def is_in_fill_range(snapshot: Column) -> Column:
        not_superseded = coalesce(snapshot["month"] < col("next_month"), lit(True))
        return (snapshot["month"] >= col("month")) & not_superseded

    fill_months = explode(F.filter("calendar", is_in_fill_range))
    snapshots = running_totals.withColumn("calendar", calendar).withColumn(
        "at", fill_months
    )
    return snapshots.select(
        col("at.month").alias("snapshot_month"),
        CUSTOMER_ID,
        "last_purchase_date",
        features.recency(day_after(col("at.latest"))).alias("recency"),
        "frequency",
        "monetary_value",
    )


def build_features_before_and_after_delivery(
    lines: DataFrame, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the feature tables before and after adding a delivery, deduplicating only once."""
    sources = {"history": lines, "delivery": delivery}
    identified = {name: cleaning.identified_lines(df) for name, df in sources.items()}

    def aggregate_totals(customer_lines: DataFrame) -> DataFrame:
        in_history = bool_or(col("source") == "history")
        sides = when(in_history, lit(["before", "after"])).otherwise(lit(["after"]))
        deduplicated = customer_lines.groupBy(*LINE_COLUMNS).agg(sides.alias("sides"))
        activity = features.activity_from_clean_lines(deduplicated).withColumn(
            "side", explode("sides")
        )
        return features.customer_totals(activity, [CUSTOMER_ID, "side"])

    totals = materialize(
        apply_per_customer(union_with_label("source", identified), aggregate_totals),
        "totals",
    )
    return (
        features.build_feature_table(totals.where(col("side") == "before")),
        features.build_feature_table(totals.where(col("side") == "after")),
    )


def _is_paid_in_category(category: str) -> Column:
    return rules.is_paid() & (rules.transaction_category() == category)


def _eligibility_aggregates() -> list[Column]:
    """Return the per-customer aggregates required by :func:`features.exclusion_reason`."""
    is_merchandise = _is_paid_in_category(rules.MERCHANDISE)
    return [
        bool_or(is_merchandise).alias("bought_goods"),
        F.max(when(is_merchandise, col("invoice_date"))).alias("last_purchase_date"),
        count(when(is_merchandise, col("invoice_no"))).alias("frequency"),
    ]


def _filter_dated_merchandise(lines: DataFrame) -> DataFrame:
    return cleaning.merchandise(cleaning.paid_purchases(lines)).where(
        isnotnull("invoice_date")
    )


def _aggregate_monthly_activity(lines: DataFrame) -> DataFrame:
    """Aggregate last purchase date, spend and order count by customer and month.

    An order that spans several months is counted only in its first month.
    """
    invoice_months = (
        _filter_dated_merchandise(lines)
        .groupBy(
            CUSTOMER_ID, "invoice_no", month_start(col("invoice_date")).alias("month")
        )
        .agg(F.max("invoice_date").alias("latest"), F.sum("line_value").alias("spend"))
    )
    month_no = row_number().over(
        Window.partitionBy(CUSTOMER_ID, "invoice_no").orderBy("month")
    )
    return (
        invoice_months.withColumn(
            "begins_order", isnotnull("invoice_no") & (month_no == 1)
        )
        .groupBy(CUSTOMER_ID, "month")
        .agg(
            F.max("latest").alias("last_purchase_date"),
            F.sum("spend").alias("spend"),
            count_if("begins_order").alias("orders"),
        )
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Return the earliest merchandise timestamp per customer and non-null invoice number."""
    invoiced = _filter_dated_merchandise(lines).where(isnotnull("invoice_no"))
    return invoiced.groupBy(CUSTOMER_ID, "invoice_no").agg(
        F.min("invoice_date").alias("invoice_date")
    )
