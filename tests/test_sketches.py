"""Tests that sketch estimates stay within their documented error bounds."""

import math

import numpy as np
from pyspark.sql.functions import col, lit, when

from buyerlens.operators import sketches
from buyerlens.queries import features, segments, transactions, transactions_sql
from buyerlens.schema import NUMERIC_FEATURES, MODEL_FEATURES
from tests.brute_force import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    collect_rows,
    run_sql,
)


def assert_near_rank(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(1, math.floor((quantile - rank_error) * n))
    max_rank = min(n, math.ceil((quantile + rank_error) * n) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_monthly_coverage(spark, data_dir):
    expected = run_sql(transactions_sql.EXACT_MONTHLY_COVERAGE, data_dir)
    assert_same_rows(transactions.approx_monthly_coverage(spark, data_dir), expected)


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    lines_df = spark.range(200_000).select(
        col("id").alias("customer_id"),
        (col("id") % 70_000).cast("string").alias("invoice_no"),
        *[lit(None).cast("string").alias(name) for name in ("stock_code", "country")],
        lit(None).cast("timestamp_ntz").alias("invoice_date"),
    )
    (baseline,) = collect_rows(sketches.monthly_coverage(lines_df.coalesce(1)))
    (with_duplicates,) = collect_rows(
        sketches.monthly_coverage(lines_df.union(lines_df).repartition(7))
    )
    assert with_duplicates == baseline | {"row_count": 400_000}
    assert abs(baseline["customers"] / 200_000 - 1) < 0.03
    assert abs(baseline["invoices"] / 70_000 - 1) < 0.03
    assert baseline["products"] == 0


def test_feature_quantiles(spark, data_dir):
    profiles = read_table(data_dir, "customer_profiles")
    actual = index_by_key(
        features.approx_feature_quantiles(spark, data_dir), "feature", "per_mille"
    )
    assert len(actual) == 120
    for (feature, per_mille), row in actual.items():
        values = profiles[feature].dropna()
        assert row["value_count"] == len(values)
        assert_near_rank(row["estimate"], values, per_mille / 1000, 0.001)


def test_quantiles_above_sketch_capacity_are_within_tolerance_and_use_two_stage_merge(
    spark,
):
    range_df = spark.range(150_000, numPartitions=6)
    estimates_df = sketches.feature_quantiles(
        range_df.select([col("id").alias(name) for name in NUMERIC_FEATURES])
    )
    assert "hashpartitioning(group" in get_physical_plan(estimates_df)
    assert "SinglePartition" not in get_physical_plan(estimates_df)
    for row in collect_rows(estimates_df):
        assert_near_rank(
            row["estimate"], np.arange(150_000), row["per_mille"] / 1000, 0.001
        )


def test_segment_medians(spark, data_dir):
    history = read_table(data_dir, "segment_history")
    members = history.merge(read_table(data_dir, "customer_profiles"))
    clusters = members.groupby(["run_date", "cluster_no"])
    rows = collect_rows(segments.approx_segment_medians(spark, data_dir))
    assert len(rows) == len(clusters) * len(MODEL_FEATURES)
    for row in rows:
        values = clusters.get_group((row["run_date"], row["cluster_no"]))[
            row["feature"]
        ]
        assert row["customer_count"] == len(values)
        assert_near_rank(row["median_estimate"], values, 0.5, 0.005)


def test_frequent_products(spark, data_dir):
    counts = read_table(data_dir, "invoice_lines").value_counts(
        ["stock_code", "description"]
    )
    actual = index_by_key(
        transactions.approx_frequent_products(spark, data_dir), *counts.index.names
    )
    assert set(counts[counts >= 0.002 * counts.sum()].index) <= set(actual)
    for product, row in actual.items():
        assert counts[product] >= 0.001 * counts.sum()
        assert abs(row["estimated_rows"] - counts[product]) <= 0.001 * counts.sum()


def test_detects_frequent_item_interleaved_with_rare_items(spark):
    row_id = col("id")
    item = when(row_id % 500 == 0, -1).when(row_id % 1001 == 1, -2).otherwise(row_id)
    items_df = spark.range(200_000, numPartitions=2).select(item.alias("item"))
    (actual,) = collect_rows(sketches.frequent_items(items_df, ["item"], share=0.002))
    assert actual["item"] == -1
    assert 300 <= actual["estimated_rows"] <= 400
