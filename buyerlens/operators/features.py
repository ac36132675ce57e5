"""Build one row of behavioural features per customer.

The input is customer *activity*: paid purchases and returns in one table, distinguished by
``is_return``. It is aggregated first per *item* (an invoice or a product), then per customer into
the *totals*. This needs no join, and no single task has to process all lines of a large account.
The features are then a projection of the totals.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.elapsed import (
    day_after,
    days_between,
    timestamp,
    whole_days_between,
)
from buyerlens.functions.numeric import flag, null_to_zero
from buyerlens.operators import cleaning
from buyerlens.operators.accounts import apply_per_customer
from buyerlens.schema import (
    CUSTOMER_ID,
    FEATURE_COLUMNS,
    LINE_TYPES,
    PURCHASE_INTERVAL,
    PURCHASE_TYPES,
    RETURN_RATE,
)
from buyerlens.sources.scratch import materialize
from buyerlens.validation import (
    conform_to_schema,
    build_null_checks,
    require_valid_customers,
)

EXCLUSION_REASONS = ("no_merchandise", "no_date", "no_invoice_number")

# Grouping keys for a customer's items: purchase invoices, return invoices and products.
_ITEM_KEYS = ("is_invoice", "item", "is_return")


def activity_from_datasets(paid: DataFrame, returns: DataFrame) -> DataFrame:
    """Union the cleaned paid-purchase and returns datasets into one activity table."""
    purchase_lines = conform_to_schema(
        paid, PURCHASE_TYPES, "paid purchases"
    ).withColumn("is_return", lit(False))
    return_lines = conform_to_schema(returns, LINE_TYPES, "returns").withColumn(
        "is_return", lit(True)
    )
    return purchase_lines.unionByName(return_lines, allowMissingColumns=True)


def activity_from_clean_lines(clean_lines: DataFrame) -> DataFrame:
    """Build the activity table from clean lines that have not been split into datasets."""
    activity_lines = clean_lines.where(rules.is_paid() | rules.is_cancellation())
    return cleaning.classify_lines(activity_lines).withColumn(
        "is_return", rules.is_cancellation()
    )


def is_purchase_in_category(category: str) -> Column:
    """Return whether an activity row is a paid purchase in the given transaction category."""
    return ~col("is_return") & rules.in_category(category)


def features_from_lines(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the feature table directly from uncleaned lines."""
    return build_feature_table(materialize(totals_from_lines(lines), "totals"), as_of)


def totals_from_lines(lines: DataFrame) -> DataFrame:
    """Compute :func:`customer_totals` from uncleaned lines."""
    identified = cleaning.identified_lines(lines)
    return apply_per_customer(
        identified, lambda df: customer_totals(activity_from_clean_lines(df.distinct()))
    )


def customer_totals(
    activity: DataFrame, keys: Sequence[str] = (CUSTOMER_ID,)
) -> DataFrame:
    """Aggregate the dates, counts and sums used by the features for each customer with activity."""
    return roll_up(_item_totals(_explode_item_keys(activity), keys), keys)


def invoice_totals(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate activity per invoice. Rolling it up gives all totals except ``unique_products``."""
    invoices = activity.withColumns(
        {"is_invoice": lit(True), "item": col("invoice_no")}
    )
    return _item_totals(invoices, keys)


def merge_items(items: DataFrame, keys: Sequence[str] = (CUSTOMER_ID,)) -> DataFrame:
    """Re-aggregate items at a coarser grain, e.g. monthly partial totals into whole invoices."""
    return items.groupBy(*keys, *_ITEM_KEYS).agg(
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
        *[bool_or(name).alias(name) for name in ("has_goods", "has_postage")],
        *[F.sum(name).alias(name) for name in _additive_measures()],
    )


def roll_up(items: DataFrame, keys: Sequence[str] = (CUSTOMER_ID,)) -> DataFrame:
    """Roll up per-invoice and per-product rows into :func:`customer_totals`."""
    ordered_at = when(_count_conditions()["frequency"], col("opened"))
    # Consecutive intervals sum to the total span, so their mean can be computed without a sort.
    span_days = days_between(F.min(ordered_at), F.max(ordered_at))
    return items.groupBy(*keys).agg(
        *_date_and_sum_aggregates(),
        *[
            count_if(condition).alias(name)
            for name, condition in _count_conditions().items()
        ],
        try_divide(span_days, count(ordered_at) - 1).alias(PURCHASE_INTERVAL),
    )


def running_totals(activity: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Compute :func:`customer_totals` ``as_of`` each cutoff, using only earlier activity.

    Each line is assigned to the period ending at the next cutoff, and each invoice or product is
    counted in the first period it appears in. The totals are then accumulated across periods, so
    no line is processed twice.
    """
    cutoff_array = array(*map(timestamp, sorted(set(cutoffs)))).cast(
        "array<timestamp_ntz>"
    )
    period = size(F.filter(cutoff_array, lambda cutoff: cutoff <= col("invoice_date")))
    in_range = activity.where(col("invoice_date") < array_max(cutoff_array))
    items = _item_totals(
        _explode_item_keys(in_range.withColumn("period", period)),
        [CUSTOMER_ID, "period"],
    )

    period, item_window = col("period"), Window.partitionBy(CUSTOMER_ID, *_ITEM_KEYS)
    first_seen_flags = {
        name: period == F.min(when(condition, period)).over(item_window)
        for name, condition in _count_conditions().items()
    }
    ordered_at = when(col("frequency"), col("opened"))
    period_totals = (
        items.withColumns(first_seen_flags)
        .groupBy(CUSTOMER_ID, period)
        .agg(
            *_date_and_sum_aggregates(),
            F.min(ordered_at).alias("first_order"),
            F.max(ordered_at).alias("last_order"),
            *[count_if(name).alias(name) for name in first_seen_flags],
        )
    )
    customer_window = Window.partitionBy(CUSTOMER_ID).orderBy(period)
    columns_by_agg = {
        F.min: ["first_purchase_date", "first_order"],
        F.max: ["last_purchase_date", "last_order", "bought_goods"],
        F.sum: [*first_seen_flags, *_additive_measures()],
    }
    cumulative = {
        name: agg(name).over(customer_window)
        for agg, names in columns_by_agg.items()
        for name in names
    }
    num_cutoffs = (
        coalesce(lead(period).over(customer_window), size(cutoff_array)) - period
    )
    span_days = days_between(col("first_order"), col("last_order"))
    return (
        period_totals.withColumns({**cumulative, "lasts": num_cutoffs})
        .withColumn(PURCHASE_INTERVAL, try_divide(span_days, col("frequency") - 1))
        .withColumn("as_of", explode(F.slice(cutoff_array, period + 1, col("lasts"))))
        .drop("period", "lasts", "first_order", "last_order")
    )


def build_feature_table(
    totals: DataFrame, as_of: datetime | Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build features for customers whose merchandise lines have a date and an invoice number.

    Recency is measured at ``as_of``, which defaults to one day after the latest merchandise
    purchase across all customers. The default scans ``totals`` a second time, so materialize it
    first. ``keep`` lists extra columns to pass through from ``totals``.
    """
    first_purchase = col("first_purchase_date")
    last_purchase = col("last_purchase_date")
    if not isinstance(as_of, Column):
        as_of = timestamp(as_of) if as_of else default_as_of(totals)
    derived = {
        "recency": recency(as_of),
        "average_order_value": try_divide("monetary_value", "frequency"),
        "customer_tenure_days": whole_days_between(first_purchase, last_purchase),
        "average_quantity_per_order": try_divide("total_quantity", "frequency"),
        "repeat_customer": flag(col("frequency") > 1),
        "postage_invoice_share": postage_invoice_share(),
        "has_postage": flag(col("postage_invoices") > 0),
        RETURN_RATE: return_rate(),
        "has_merchandise_return": flag(col("merchandise_return_value") > 0),
    }
    eligible = totals.where(exclusion_reason().isNull())
    return eligible.withColumns(derived).select(*keep, *FEATURE_COLUMNS)


def amount_aggregates() -> list[Column]:
    """Return aggregates that sum merchandise, postage and return amounts over activity rows."""
    return [
        null_to_zero(F.sum(measure)).alias(name)
        for name, measure in _additive_measures().items()
    ]


def default_as_of(totals: DataFrame) -> Column:
    """Return the overall latest ``last_purchase_date`` plus one day, as a scalar subquery."""
    return day_after(totals.agg(F.max("last_purchase_date")).scalar())


def recency(as_of: Column) -> Column:
    """Return the number of whole days from the customer's last purchase to ``as_of``."""
    return whole_days_between(col("last_purchase_date"), as_of)


def postage_invoice_share() -> Column:
    """Return the share of paid invoices that charge postage, or null with no paid invoices."""
    return try_divide("postage_invoices", "paid_invoices")


def return_rate() -> Column:
    """Return the ratio of returned to purchased merchandise value.

    It can exceed 1 if the original purchase predates the data.
    """
    return try_divide("merchandise_return_value", "monetary_value")


def exclusion_reason() -> Column:
    """Return the reason a customer is excluded from the feature table, or null if eligible."""
    no_merchandise, no_date, no_invoice_number = EXCLUSION_REASONS
    return (
        when(~col("bought_goods"), no_merchandise)
        .when(col("last_purchase_date").isNull(), no_date)
        .when(col("frequency") == 0, no_invoice_number)
    )


def require_complete_features(features: DataFrame) -> None:
    """Fail unless every customer has one complete row with positive spend and a valid share."""
    checks = {
        **build_null_checks(
            name for name in FEATURE_COLUMNS if name != PURCHASE_INTERVAL
        ),
        "monetary_value is not positive": col("monetary_value") <= 0,
        "postage_invoice_share is outside 0 to 1": ~col(
            "postage_invoice_share"
        ).between(0, 1),
    }
    require_valid_customers(features, checks, "customer features")


def _explode_item_keys(activity: DataFrame) -> DataFrame:
    """Explode each line into two rows, one keyed by invoice and one by product.

    Grouping sets or multiple ``count_distinct`` calls would give the same result, but Spark would
    lose track of the input partitioning.
    """
    product = when(is_purchase_in_category(rules.MERCHANDISE), col("stock_code"))
    items = posexplode(array("invoice_no", product)).alias("position", "item")
    return activity.select("*", items).withColumn("is_invoice", col("position") == 0)


def _item_totals(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_merchandise = is_purchase_in_category(rules.MERCHANDISE)
    purchase_date = when(is_merchandise, col("invoice_date"))
    return activity.groupBy(*keys, *_ITEM_KEYS).agg(
        F.min(purchase_date).alias("opened"),
        F.max(purchase_date).alias("closed"),
        bool_or(is_merchandise).alias("has_goods"),
        bool_or(is_purchase_in_category(rules.POSTAGE)).alias("has_postage"),
        *amount_aggregates(),
    )


def _count_conditions() -> dict[str, Column]:
    """Map each count column in the totals to the condition an item must meet to be counted."""
    is_invoice = col("is_invoice")
    is_return = col("is_return")
    has_invoice_no = is_invoice & isnotnull("item")
    return {
        "frequency": has_invoice_no & col("has_goods"),
        "postage_invoices": has_invoice_no & col("has_postage"),
        "paid_invoices": has_invoice_no & ~is_return,
        "return_invoices": has_invoice_no & is_return,
        "unique_products": ~is_invoice & isnotnull("item"),
    }


def _date_and_sum_aggregates() -> list[Column]:
    return [
        bool_or("has_goods").alias("bought_goods"),
        F.min("opened").alias("first_purchase_date"),
        F.max("closed").alias("last_purchase_date"),
        *[
            F.sum(when(col("is_invoice"), col(name))).alias(name)
            for name in _additive_measures()
        ],
    ]


def _additive_measures() -> dict[str, Column]:
    is_merchandise = is_purchase_in_category(rules.MERCHANDISE)
    is_return = col("is_return")
    is_merchandise_return = is_return & (rules.return_category() == rules.MERCHANDISE)
    return {
        "monetary_value": when(is_merchandise, col("line_value")),
        "total_quantity": when(is_merchandise, col("quantity")),
        "postage_spend": when(
            is_purchase_in_category(rules.POSTAGE), col("line_value")
        ),
        "return_value": when(is_return, rules.absolute_line_value()),
        "merchandise_return_value": when(
            is_merchandise_return, rules.absolute_line_value()
        ),
    }
