"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

import pytest

from buyerlens.queries import (
    cleaning,
    cleaning_sql,
    customers,
    customers_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    transactions,
    transactions_sql,
    workflows,
    workflows_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql, written_plans

SQL_BY_QUERY = {
    transactions.transaction_overview: transactions_sql.TRANSACTION_OVERVIEW,
    transactions.transaction_column_profile: transactions_sql.TRANSACTION_COLUMN_PROFILE,
    transactions.transaction_column_alerts: transactions_sql.TRANSACTION_COLUMN_ALERTS,
    transactions.transaction_frequent_values: transactions_sql.TRANSACTION_FREQUENT_VALUES,
    transactions.transaction_histograms: transactions_sql.TRANSACTION_HISTOGRAMS,
    transactions.missing_value_summary: transactions_sql.MISSING_VALUE_SUMMARY,
    transactions.transaction_coverage: transactions_sql.TRANSACTION_COVERAGE,
    transactions.top_countries: transactions_sql.TOP_COUNTRIES,
    cleaning.clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    cleaning.cleaning_reconciliation: cleaning_sql.CLEANING_RECONCILIATION,
    cleaning.unidentified_lines_sample: cleaning_sql.UNIDENTIFIED_LINES_SAMPLE,
    cleaning.duplicate_line_audit: cleaning_sql.DUPLICATE_LINE_AUDIT,
    cleaning.cancellation_alignment: cleaning_sql.CANCELLATION_ALIGNMENT,
    cleaning.cancellation_mismatch_lines: cleaning_sql.CANCELLATION_MISMATCH_LINES,
    cleaning.paid_purchase_checks: cleaning_sql.PAID_PURCHASE_CHECKS,
    cleaning.non_positive_price_lines: cleaning_sql.NON_POSITIVE_PRICE_LINES,
    cleaning.non_positive_price_summary: cleaning_sql.NON_POSITIVE_PRICE_SUMMARY,
    cleaning.non_positive_price_top_products: cleaning_sql.NON_POSITIVE_PRICE_TOP_PRODUCTS,
    cleaning.zero_price_products: cleaning_sql.ZERO_PRICE_PRODUCTS,
    cleaning.zero_price_invoice_lines: cleaning_sql.ZERO_PRICE_INVOICE_LINES,
    cleaning.zero_price_invoice_composition: cleaning_sql.ZERO_PRICE_INVOICE_COMPOSITION,
    cleaning.zero_price_invoice_types: cleaning_sql.ZERO_PRICE_INVOICE_TYPES,
    cleaning.zero_only_invoices: cleaning_sql.ZERO_ONLY_INVOICES,
    cleaning.zero_only_invoice_lines: cleaning_sql.ZERO_ONLY_INVOICE_LINES,
    cleaning.non_standard_code_summary: cleaning_sql.NON_STANDARD_CODE_SUMMARY,
    cleaning.stock_code_audit: cleaning_sql.STOCK_CODE_AUDIT,
    cleaning.non_merchandise_lines: cleaning_sql.NON_MERCHANDISE_LINES,
    cleaning.category_value_summary: cleaning_sql.CATEGORY_VALUE_SUMMARY,
    cleaning.category_rule_disagreements: cleaning_sql.CATEGORY_RULE_DISAGREEMENTS,
    cleaning.non_standard_returns: cleaning_sql.NON_STANDARD_RETURNS,
    cleaning.return_category_summary: cleaning_sql.RETURN_CATEGORY_SUMMARY,
    customers.build_customer_features: customers_sql.BUILD_CUSTOMER_FEATURES,
    customers.transaction_feature_statistics: customers_sql.TRANSACTION_FEATURE_STATISTICS,
    customers.invoice_purchase_gaps: customers_sql.INVOICE_PURCHASE_GAPS,
    customers.customer_postage_activity: customers_sql.CUSTOMER_POSTAGE_ACTIVITY,
    customers.high_return_customers: customers_sql.HIGH_RETURN_CUSTOMERS,
    customers.high_return_customer_lines: customers_sql.HIGH_RETURN_CUSTOMER_LINES,
    customers.customers_without_features: customers_sql.CUSTOMERS_WITHOUT_FEATURES,
    customers.monthly_rfm_snapshots: customers_sql.MONTHLY_RFM_SNAPSHOTS,
    features.prepare_clustering_input: features_sql.PREPARE_CLUSTERING_INPUT,
    features.fit_feature_scaler: features_sql.FIT_FEATURE_SCALER,
    features.feature_table_audit: features_sql.FEATURE_TABLE_AUDIT,
    features.feature_summary_statistics: features_sql.FEATURE_SUMMARY_STATISTICS,
    features.feature_sparsity: features_sql.FEATURE_SPARSITY,
    features.feature_skewness_comparison: features_sql.FEATURE_SKEWNESS_COMPARISON,
    features.feature_iqr_outliers: features_sql.FEATURE_IQR_OUTLIERS,
    features.feature_upper_tails: features_sql.FEATURE_UPPER_TAILS,
    features.feature_correlation_matrix: features_sql.FEATURE_CORRELATION_MATRIX,
    features.redundant_feature_pairs: features_sql.REDUNDANT_FEATURE_PAIRS,
    scoring.score_customers: scoring_sql.SCORE_CUSTOMERS,
    scoring.score_transactions: scoring_sql.SCORE_TRANSACTIONS,
    scoring.scored_segment_profiles: scoring_sql.SCORED_SEGMENT_PROFILES,
    scoring.model_package_validation: scoring_sql.MODEL_PACKAGE_VALIDATION,
    scoring.scoring_request_validation: scoring_sql.SCORING_REQUEST_VALIDATION,
    scoring.scaled_feature_drift: scoring_sql.SCALED_FEATURE_DRIFT,
    scoring.centroid_distances: scoring_sql.CENTROID_DISTANCES,
    scoring.segment_monthly_value: scoring_sql.SEGMENT_MONTHLY_VALUE,
    scoring.rescore_after_delivery: scoring_sql.RESCORE_AFTER_DELIVERY,
    segments.segment_profile_report: segments_sql.SEGMENT_PROFILE_REPORT,
    segments.segment_sizes: segments_sql.SEGMENT_SIZES,
    segments.run_agreement: segments_sql.RUN_AGREEMENT,
    segments.segment_migration: segments_sql.SEGMENT_MIGRATION,
    workflows.register_datasets: workflows_sql.REGISTER_DATASETS,
    deliveries.merge_next_delivery: deliveries_sql.MERGE_NEXT_DELIVERY,
    deliveries.refresh_customer_features: deliveries_sql.REFRESH_CUSTOMER_FEATURES,
    deliveries.upsert_segment_assignments: deliveries_sql.UPSERT_SEGMENT_ASSIGNMENTS,
    streams.stream_clean_transactions: streams_sql.STREAM_CLEAN_TRANSACTIONS,
    streams.stream_customer_rfm: streams_sql.STREAM_CUSTOMER_RFM,
    streams.stream_daily_quality: streams_sql.STREAM_DAILY_QUALITY,
    streams.stream_score_requests: streams_sql.STREAM_SCORE_REQUESTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_result_matches_sql(spark, data_dir, query):
    with written_plans() as plans:
        result_df = query(spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(
            forbidden_operator in plan
            for plan in [*plans, get_physical_plan(result_df)]
        )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [
        cleaning.zero_only_invoices,
        cleaning.non_standard_code_summary,
        customers.customers_without_features,
        deliveries.merge_next_delivery,
        deliveries.refresh_customer_features,
        segments.segment_profile_report,
    ],
)
def test_result_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(SQL_BY_QUERY[query], awkward_dir)
    )
