"""Single-pass approximate aggregates with documented error bounds, for exploring very large tables.

Each task aggregates its rows into a bounded-size sketch, and only the sketches are shuffled. They
are merged in two stages so that no single task receives a sketch from every other task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    when,
    xxhash64,
)

from buyerlens.functions.elapsed import month_start
from buyerlens.operators.shapes import fill_missing_labels
from buyerlens.schema import CUSTOMER_ID, NUMERIC_FEATURES, MODEL_FEATURES

PER_MILLES = (250, 500, 750, 950, 990, 995)

# Theta sketches are exact up to 2**_THETA_BITS distinct values, with 0.8% standard error beyond.
_THETA_BITS = 14
# KLL quantile sketch size. Exact up to this many values, with rank error within 0.03% beyond.
_KLL_SIZE = 12_000
# Accuracy for percentile_approx. The relative rank error is at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 1_000
# Counters allocated in the frequent-items sketch per potentially frequent item.
_COUNTERS_PER_ITEM = 20
_MERGE_GROUPS = 512


def monthly_coverage(lines: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers, invoices and products per month and country."""
    distinct_columns = {
        "customers": CUSTOMER_ID,
        "invoices": "invoice_no",
        "products": "stock_code",
    }
    month = month_start(col("invoice_date")).alias("invoice_month")
    return (
        _with_merge_group(lines)
        .groupBy(month, "country", "group")
        .agg(
            count("*").alias("rows"),
            *[_theta_sketch(c).alias(n) for n, c in distinct_columns.items()],
        )
        .groupBy("invoice_month", "country")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                theta_sketch_estimate(theta_union_agg(n, _THETA_BITS)).alias(n)
                for n in distinct_columns
            ],
        )
    )


def feature_quantiles(
    features: DataFrame, per_milles: Sequence[int] = PER_MILLES
) -> DataFrame:
    """Estimate quantiles of each numeric feature, with rank error under 0.03% at 99% confidence."""
    sketch_aggs = [
        struct(
            count(name).alias("values"),
            kll_sketch_agg_double(col(name).cast("double"), _KLL_SIZE).alias("sketch"),
        ).alias(name)
        for name in NUMERIC_FEATURES
    ]
    merged = (
        _with_merge_group(features)
        .groupBy("group")
        .agg(*sketch_aggs)
        .unpivot([], list(NUMERIC_FEATURES), "feature", "part")
        .where(col("part.values") > 0)
        .groupBy("feature")
        .agg(
            F.sum("part.values").alias("value_count"),
            kll_merge_agg_double("part.sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    probabilities = lit([per_mille / 1000 for per_mille in per_milles])
    quantiles = merged.withColumn(
        "found", kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return (
        fill_missing_labels(quantiles, "feature", NUMERIC_FEATURES)
        .select("*", posexplode(lit(list(per_milles))).alias("position", "per_mille"))
        .select(
            "feature",
            "per_mille",
            "value_count",
            get("found", "position").alias("estimate"),
        )
    )


def segment_medians(history: DataFrame, features: DataFrame) -> DataFrame:
    """Estimate the median per run, cluster and model feature, with a rank error of at most 0.1%."""
    median_aggs = [
        percentile_approx(col(name).cast("double"), 0.5, _MEDIAN_ACCURACY).alias(name)
        for name in MODEL_FEATURES
    ]
    group_keys = ["run_date", "cluster_no"]
    return (
        history.join(features, CUSTOMER_ID)
        .groupBy(*group_keys)
        .agg(count("*").alias("customer_count"), *median_aggs)
        .unpivot(
            [*group_keys, "customer_count"],
            list(MODEL_FEATURES),
            "feature",
            "median_estimate",
        )
        .select(*group_keys, "feature", "customer_count", "median_estimate")
    )


def frequent_items(
    df: DataFrame, keys: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Find every combination of ``keys`` occurring in at least ``share`` of rows with non-null keys.

    Uses Spark's frequent-items sketch. Regardless of row order, the error in ``estimated_rows`` is
    less than ``share / 4`` of those rows, and no item rarer than ``share / 2`` is reported.
    """
    max_items_tracked = math.ceil(_COUNTERS_PER_ITEM / share)
    top_k = math.ceil(2 / share)
    items = df.select(*keys).dropna()
    merged = (
        _with_merge_group(items.select(to_json(struct(*keys)).alias("item")))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged.select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .where(col("count") >= col("rows") * share * 0.75)
        .withColumn("key", from_json("item", items.schema))
        .select("key.*", col("count").alias("estimated_rows"))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", spark_partition_id() % _MERGE_GROUPS)


def _theta_sketch(column: str) -> Column:
    # A theta sketch depends only on the set of values, so row order and duplicates don't affect it.
    # Hash first so that empty strings are counted as a value.
    hashed = when(isnotnull(column), xxhash64(column))
    return theta_sketch_agg(hashed, _THETA_BITS)
