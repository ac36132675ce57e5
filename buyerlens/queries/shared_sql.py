"""DuckDB SQL fragments shared by multiple queries."""

from buyerlens.operators.segments import BEHAVIOUR_FLAGS, CONTEXT_MEASURES
from buyerlens.schema import (
    CANDIDATE_FEATURES,
    LINE_COLUMNS,
    LOG_TRANSFORM_FEATURES,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
)

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
CANCELLED = "coalesce(invoice_no LIKE 'C%', false)"
NEGATIVE = "coalesce(quantity < 0, false)"
BOTH_DELIVERIES = "(FROM invoice_lines UNION ALL FROM invoice_lines_next)"
LATEST_RUN = "(FROM segment_history WHERE run_date = (SELECT max(run_date) FROM segment_history))"

RETURN_CATEGORY_EXPR = """
CASE stock_code WHEN 'M' THEN 'Manual transaction' WHEN 'POST' THEN 'Postage'
    WHEN 'CRUK' THEN 'Commission' WHEN 'D' THEN 'Discount' ELSE 'Merchandise' END"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
NORMALISED_STOCK_CODE = f"upper(regexp_replace(stock_code, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'))"


def build_category_expr(stock_code_expr: str) -> str:
    """Build a CASE expression that maps a stock code to its transaction category."""
    return f"""
    CASE {stock_code_expr} WHEN 'POST' THEN 'Postage' WHEN 'DOT' THEN 'Postage'
        WHEN 'M' THEN 'Manual transaction' WHEN 'BANK CHARGES' THEN 'Bank charge'
        WHEN 'PADS' THEN 'Nominal-value item' ELSE 'Merchandise' END"""


def build_cleaning_ctes(source: str = "invoice_lines") -> str:
    """Build the ``clean``, ``purchases``, ``paid``, ``goods`` and ``returned`` CTEs."""
    return f"""
    clean AS (
        SELECT *, {build_category_expr(NORMALISED_STOCK_CODE)} AS transaction_category,
            quantity * unit_price AS line_value,
            CASE WHEN {CANCELLED} THEN 'returns' WHEN unit_price = 0 THEN 'zero_price'
                WHEN quantity > 0 AND unit_price > 0 THEN 'paid' ELSE 'unassigned' END AS dataset
        FROM (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM {source} WHERE customer_id IS NOT NULL)),
    purchases AS (FROM clean WHERE dataset <> 'returns'),
    paid AS (FROM clean WHERE dataset = 'paid'),
    goods AS (FROM paid WHERE transaction_category = 'Merchandise'),
    returned AS (
        SELECT *, {RETURN_CATEGORY_EXPR} AS return_category FROM clean WHERE dataset = 'returns')"""


ORDER_GAPS = """
SELECT *, epoch(invoice_date - lag(invoice_date) OVER (
        PARTITION BY customer_id ORDER BY invoice_date, invoice_no)) / 86400
    AS days_since_previous_purchase
FROM (SELECT customer_id, invoice_no, min(invoice_date) AS invoice_date FROM goods
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)"""


def build_features_sql(
    source: str = "invoice_lines",
    as_of: str = "(SELECT max(invoice_date) + INTERVAL 1 DAY FROM goods)",
) -> str:
    """Build SQL that derives the customer feature table from uncleaned invoice lines."""
    return f"""
    WITH {build_cleaning_ctes(source)},
    bought AS (
        SELECT customer_id, min(invoice_date) AS first_at, max(invoice_date) AS last_at,
            count(DISTINCT invoice_no) AS n, count(DISTINCT stock_code) AS products,
            sum(line_value) AS spend, sum(quantity)::BIGINT AS units
        FROM goods GROUP BY ALL HAVING count(invoice_date) > 0 AND n > 0),
    gaps AS (
        SELECT customer_id, avg(days_since_previous_purchase) AS gap
        FROM ({ORDER_GAPS}) GROUP BY ALL),
    billed AS (
        SELECT customer_id, count(DISTINCT invoice_no) AS bills,
            count(DISTINCT invoice_no) FILTER (transaction_category = 'Postage') AS posted,
            coalesce(sum(line_value) FILTER (transaction_category = 'Postage'), 0) AS postage
        FROM paid GROUP BY ALL),
    sent_back AS (
        SELECT customer_id, count(DISTINCT invoice_no) AS credits, sum(abs(line_value)) AS refund,
            sum(abs(line_value)) FILTER (return_category = 'Merchandise') AS goods_refund
        FROM returned GROUP BY ALL)
    SELECT customer_id, last_at AS last_purchase_date,
        date_sub('day', last_at, {as_of}) AS recency,
        n AS frequency, spend AS monetary_value, spend / n AS average_order_value,
        products AS unique_products, first_at AS first_purchase_date,
        date_sub('day', first_at, last_at) AS customer_tenure_days, units AS total_quantity,
        units / n AS average_quantity_per_order, gap AS average_days_between_purchases,
        (n > 1)::INT AS repeat_customer, postage AS postage_spend, posted AS postage_invoices,
        bills AS paid_invoices, posted / bills AS postage_invoice_share,
        (posted > 0)::INT AS has_postage, coalesce(credits, 0) AS return_invoices,
        coalesce(refund, 0) AS return_value, coalesce(goods_refund, 0) AS merchandise_return_value,
        coalesce(goods_refund, 0) / spend AS observed_merchandise_return_value_rate,
        (coalesce(goods_refund, 0) > 0)::INT AS has_merchandise_return
    FROM bought LEFT JOIN gaps USING (customer_id) JOIN billed USING (customer_id)
        LEFT JOIN sent_back USING (customer_id)"""


def build_feature_values_sql(
    table: str, feature_names: tuple[str, ...], key: str = "customer_id"
) -> str:
    """Build SQL that unpivots to one row per key and feature, with raw ``x`` and transformed ``t``."""
    selects = [
        f"SELECT {key}, '{name}' AS feature, {position} AS feature_no, {name}::DOUBLE AS x, "
        + (f"ln(1 + {name})" if name in LOG_TRANSFORM_FEATURES else f"{name}::DOUBLE")
        + f" AS t FROM {table}"
        for position, name in enumerate(feature_names)
    ]
    return f"({' UNION ALL '.join(selects)})"


def build_feature_statistics_sql(feature_table: str) -> str:
    """Build SQL for the count, mean, stddev, min, max and quartiles of each numeric feature."""
    return f"""
    SELECT feature, count(x) AS value_count, count(*) - count(x) AS missing_count,
        100.0 * missing_count / count(*) AS missing_percent, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {build_feature_values_sql(feature_table, NUMERIC_FEATURES)} GROUP BY feature"""


def build_segment_profiles_sql(segment_table: str) -> str:
    """Build SQL for each segment's size, share, medians and rates from the stored customer profiles."""
    medians = [
        f"median({name}) AS median_{name}" for name in MODEL_FEATURES + CONTEXT_MEASURES
    ]
    rates = [f"100 * avg({name}) AS {name}_rate" for name in BEHAVIOUR_FLAGS]
    return f"""
    SELECT cluster_no, segment_name, count(*) AS customer_count,
        100.0 * count(*) / sum(count(*)) OVER () AS customer_percent, {", ".join(medians + rates)}
    FROM {segment_table} JOIN customer_profiles USING (customer_id) GROUP BY cluster_no, segment_name"""


def build_scaled_features_sql(
    table: str, version: str = "3", key: str = "customer_id"
) -> str:
    """Build SQL that applies the stored scaler, giving index ``axis`` and ``z`` per key and model feature."""
    return f"""(
    SELECT {key}, feature, list_position(feature_order, feature) AS axis,
        (CASE WHEN list_contains(preprocessing_metadata ->> '$.log_transform_features[*]', feature)
            THEN ln(1 + x) ELSE x END - scaler_mean[axis]) / scaler_scale[axis] AS z
    FROM {build_feature_values_sql(table, MODEL_FEATURES, key)}
        JOIN model_packages ON model_version = '{version}')"""


def build_ranked_centroids_sql(
    table: str, version: str = "3", key: str = "customer_id"
) -> str:
    """Build SQL that ranks the centroids by distance for each key; ``place`` 1 is the nearest."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY distance, cluster_no) AS place
    FROM (
        SELECT {key}, cluster_no::INT AS cluster_no,
            model_metadata ->> ('$.segment_names."' || cluster_no || '"') AS segment_name,
            sqrt(sum((z - centroids[cluster_no + 1][axis]) ** 2 ORDER BY axis)) AS distance
        FROM {build_scaled_features_sql(table, version, key)}
            JOIN (SELECT *, unnest(range(len(centroids))) AS cluster_no FROM model_packages)
            ON model_version = '{version}'
        GROUP BY ALL))"""


def scored(table: str, version: str = "3", key: str = "customer_id") -> str:
    """Build SQL that assigns each key a cluster and segment using a registered model."""
    ranked_sql = build_ranked_centroids_sql(table, version, key)
    return f"(SELECT {key}, cluster_no, segment_name FROM {ranked_sql} WHERE place = 1)"


STANDARDISED = f"""(
SELECT *, CASE WHEN min(t) OVER same = max(t) OVER same THEN 0
    ELSE (t - avg(t) OVER same) / stddev_pop(t) OVER same END AS z
FROM {build_feature_values_sql("customer_profiles", MODEL_FEATURES)} WINDOW same AS (PARTITION BY feature))"""

VALID_REQUESTS = f"""
valid AS MATERIALIZED (
    SELECT DISTINCT * FROM scoring_requests WHERE customer_id IS NOT NULL
        AND {" AND ".join(f"isfinite({name})" for name in CANDIDATE_FEATURES)}
        AND {" AND ".join(f"{name} > -1" for name in LOG_TRANSFORM_FEATURES)})"""

LATEST_SCORED_REQUESTS = f"""
WITH {VALID_REQUESTS}
SELECT customer_id, request_id, submitted_at, cluster_no, segment_name
FROM valid JOIN {scored("valid", key="request_id")} USING (request_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY submitted_at DESC, request_id DESC) = 1
"""
