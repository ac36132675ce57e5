"""DuckDB SQL equivalents of the queries in :mod:`buyerlens.queries.features`."""

from buyerlens.operators.diagnostics import SPARSE_FEATURES, VOLUME_FEATURES
from buyerlens.queries.shared_sql import (
    STANDARDISED,
    build_feature_statistics_sql,
    build_feature_values_sql,
)
from buyerlens.schema import (
    CANDIDATE_FEATURES,
    FEATURE_COLUMNS,
    LOG_TRANSFORM_FEATURES,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
    PURCHASE_INTERVAL,
)

_MEASURES = build_feature_values_sql("customer_profiles", NUMERIC_FEATURES)
_CANDIDATES = build_feature_values_sql("customer_profiles", CANDIDATE_FEATURES)
_INCOMPLETE = " OR ".join(
    f"{c} IS NULL" for c in FEATURE_COLUMNS if c != PURCHASE_INTERVAL
)
_NOT_FINITE = " OR ".join(f"NOT isfinite({name}::DOUBLE)" for name in NUMERIC_FEATURES)


def _skewness(column: str) -> str:
    return f"""CASE WHEN count({column}) < 3 THEN NULL WHEN min({column}) = max({column}) THEN 0
        ELSE skewness({column}) END"""


def _correlations(values_sql: str, column: str) -> str:
    return f"""(
    SELECT feature_1, feature_2, ordered, count(u + v) AS pair_count,
        CASE WHEN min(u + 0 * v) < max(u + 0 * v) AND min(v + 0 * u) < max(v + 0 * u)
            THEN corr(u, v) END AS correlation
    FROM (
        SELECT a.feature AS feature_1, b.feature AS feature_2,
            a.feature_no < b.feature_no AS ordered, a.{column} AS u, b.{column} AS v
        FROM {values_sql} a JOIN {values_sql} b USING (customer_id))
    GROUP BY ALL)"""


PREPARE_CLUSTERING_INPUT = f"""
SELECT customer_id,
    {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in MODEL_FEATURES)}
FROM {STANDARDISED} GROUP BY ALL"""

FIT_FEATURE_SCALER = f"""
SELECT feature, feature_no, feature IN {LOG_TRANSFORM_FEATURES} AS logged, count(*) AS customers,
    avg(t) AS scaler_mean, CASE WHEN min(t) = max(t) THEN 1 ELSE stddev_pop(t) END AS scaler_scale,
    avg(z) AS scaled_mean, stddev_pop(z) AS scaled_std
FROM {STANDARDISED} GROUP BY ALL"""

FEATURE_TABLE_AUDIT = f"""
WITH counts AS (
    SELECT count(*) AS customers, count(*) - count(DISTINCT customer_id) AS repeated_ids,
        count(*) FILTER ({_INCOMPLETE}) AS incomplete,
        count(*) FILTER ({_NOT_FINITE}) AS not_finite,
        count(*) FILTER (postage_invoice_share NOT BETWEEN 0 AND 1) AS share_out_of_range,
        count(*) FILTER (monetary_value <= 0) AS non_positive_spend,
        count(*) FILTER (customer_tenure_days = 0) AS zero_tenure,
        count(*) - count({PURCHASE_INTERVAL}) AS no_interval,
        count(*) FILTER (repeat_customer = 1) AS repeat_customers,
        count(*) FILTER (has_postage = 1) AS with_postage,
        count(*) FILTER (return_invoices > 0) AS with_returns,
        count(*) FILTER (has_merchandise_return = 1) AS with_merchandise_returns
    FROM customer_profiles)
SELECT *, 100.0 * customer_count / (SELECT customers FROM counts) AS customer_percent
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME finding VALUE customer_count)"""

FEATURE_SUMMARY_STATISTICS = build_feature_statistics_sql("customer_profiles")

FEATURE_SPARSITY = f"""
SELECT feature, count(*) FILTER (x = 0) AS zero_count,
    100.0 * zero_count / count(*) AS zero_percent, count(positive) AS positive_count,
    100.0 * positive_count / count(*) AS positive_percent,
    CASE WHEN feature IN {SPARSE_FEATURES} THEN {_skewness("positive")} END AS positive_skewness
FROM (SELECT *, CASE WHEN x > 0 THEN x END AS positive FROM {_CANDIDATES}) GROUP BY feature"""

FEATURE_SKEWNESS_COMPARISON = f"""
SELECT feature, {_skewness("x")} AS skewness_before, {_skewness("t")} AS skewness_after,
    abs(skewness_before) AS absolute_before, abs(skewness_after) AS absolute_after,
    absolute_before - absolute_after AS improvement
FROM {_CANDIDATES} GROUP BY feature"""

FEATURE_IQR_OUTLIERS = f"""
WITH fences AS (
    SELECT feature, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM {_CANDIDATES} GROUP BY feature)
SELECT fences.*, count(*) FILTER (t < lower_bound OR t > upper_bound) AS outlier_count,
    100.0 * outlier_count / count(*) AS outlier_percent
FROM fences JOIN {_CANDIDATES} USING (feature) GROUP BY 1, 2, 3, 4, 5"""

FEATURE_UPPER_TAILS = f"""
SELECT feature, quantile_cont(t, 0.95) AS p95, quantile_cont(t, 0.99) AS p99,
    quantile_cont(t, 0.995) AS p99_5, max(t) AS maximum, maximum / nullif(p99, 0) AS max_to_p99
FROM {_CANDIDATES} WHERE feature IN {VOLUME_FEATURES} GROUP BY feature"""

FEATURE_CORRELATION_MATRIX = (
    f"SELECT * EXCLUDE ordered FROM {_correlations(_MEASURES, 'x')}"
)

REDUNDANT_FEATURE_PAIRS = f"""
SELECT feature_space, feature_1, feature_2, correlation, abs(correlation) AS absolute_correlation
FROM (
    SELECT 'raw' AS feature_space, * FROM {_correlations(_MEASURES, "x")}
    UNION ALL SELECT 'transformed', * FROM {_correlations(_CANDIDATES, "t")})
WHERE ordered AND absolute_correlation >= 0.8"""
