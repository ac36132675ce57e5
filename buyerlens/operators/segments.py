"""Business profiles of segments: size, typical behaviour and monthly value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.elapsed import month_start
from buyerlens.model import SegmentModel
from buyerlens.operators import cleaning, features
from buyerlens.operators.accounts import apply_per_customer
from buyerlens.operators.quantiles import exact_quantiles
from buyerlens.operators.scoring import scored
from buyerlens.operators.shapes import unpivot_values, percent_of_group
from buyerlens.schema import CUSTOMER_ID, MODEL_FEATURES, SEGMENT_COLUMNS
from buyerlens.sources.scratch import materialize

SEGMENT_KEYS = ("cluster_no", "segment_name")

# Measures that are not used for clustering but help to interpret the segments.
CONTEXT_MEASURES = (
    "average_order_value",
    "total_quantity",
    "average_days_between_purchases",
    "postage_spend",
    "postage_invoices",
    "return_invoices",
    "merchandise_return_value",
)
BEHAVIOUR_FLAGS = ("repeat_customer", "has_postage", "has_merchandise_return")


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return the segment assignments from the most recent run."""
    latest_run_date = history.agg(F.max("run_date")).scalar()
    return history.where(col("run_date") == latest_run_date).select(*SEGMENT_COLUMNS)


def cluster_sizes(
    members: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return each cluster's customer count and its percentage of the ``within`` group's total."""
    counts = members.groupBy(*within, *keys).agg(
        count("*").alias("customer_count"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )
    customer_percent = percent_of_group("customer_count", within).alias(
        "customer_percent"
    )
    return counts.select(
        *within, *keys, "customer_count", customer_percent, *extra_aggs
    )


def cluster_profiles(
    members: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
    measures: Sequence[str] = MODEL_FEATURES,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute each cluster's size, share, exact median per measure and percentage rate per flag.

    ``members`` must contain the cluster ``keys`` and the untransformed customer features. It is
    scanned three times, so materialize it first. Medians are used because a few very large
    customers would dominate a mean.
    """
    group_keys = [*within, *keys]
    rate_aggs = {f"{name}_rate": avg(name) * 100 for name in flags}
    median_aggs = {
        f"median_{name}": F.max(when(col("feature") == name, col("median")))
        for name in measures
    }
    unpivoted = unpivot_values(members, measures, group_keys)
    medians = (
        exact_quantiles(unpivoted, [*group_keys, "feature"], {"median": 0.5})
        .groupBy(*group_keys)
        .agg(*[median.alias(name) for name, median in median_aggs.items()])
    )
    return (
        cluster_sizes(members, keys, within, **rate_aggs)
        .join(medians, group_keys, "left")
        .select(
            *group_keys, "customer_count", "customer_percent", *median_aggs, *rate_aggs
        )
    )


def business_profiles(members: DataFrame) -> DataFrame:
    """Compute :func:`cluster_profiles` per segment, with all context measures and behaviour rates."""
    measures = MODEL_FEATURES + CONTEXT_MEASURES
    materialized = materialize(
        members.select(*SEGMENT_KEYS, *measures, *BEHAVIOUR_FLAGS), "members"
    )
    return cluster_profiles(
        materialized, SEGMENT_KEYS, measures=measures, flags=BEHAVIOUR_FLAGS
    )


def monthly_value(lines: DataFrame, model: SegmentModel) -> DataFrame:
    """Score customers from their lines and aggregate buyers, orders and value by segment and month.

    Lines are pre-aggregated by invoice and month, then rolled up to monthly and lifetime totals.
    Only the lifetime totals need distinct products, which are counted separately from two columns.
    """
    identified = cleaning.identified_lines(lines)
    monthly_keys = [CUSTOMER_ID, "invoice_month"]

    def aggregate_monthly_invoices(customer_lines: DataFrame) -> DataFrame:
        activity = features.activity_from_clean_lines(customer_lines.distinct())
        with_month = activity.withColumn(
            "invoice_month", month_start(col("invoice_date"))
        )
        return features.invoice_totals(with_month, monthly_keys)

    invoices = materialize(
        apply_per_customer(identified, aggregate_monthly_invoices), "invoices"
    )
    merchandise = cleaning.merchandise(
        cleaning.classify_lines(identified.where(rules.is_paid()))
    )
    product_counts = merchandise.groupBy(CUSTOMER_ID).agg(
        count_distinct("stock_code").alias("unique_products")
    )
    lifetime_totals = features.roll_up(features.merge_items(invoices)).drop(
        "unique_products"
    )
    totals = materialize(lifetime_totals.join(product_counts, CUSTOMER_ID), "totals")
    segments = scored(features.build_feature_table(totals), model).select(
        *SEGMENT_COLUMNS
    )
    is_active = col("bought_goods") | (col("return_invoices") > 0)
    return (
        features.roll_up(invoices, monthly_keys)
        .where(isnotnull("invoice_month") & is_active)
        .join(segments, CUSTOMER_ID)
        .groupBy("invoice_month", *SEGMENT_KEYS)
        .agg(
            count_if("bought_goods").alias("buyers"),
            F.sum("frequency").alias("invoices"),
            F.sum("monetary_value").alias("merchandise_value"),
            F.sum("return_value").alias("return_value"),
        )
    )
