"""DuckDB reference queries for :mod:`buyerlens.queries.customers`."""

from buyerlens.queries.shared_sql import (
    ORDER_GAPS,
    build_cleaning_ctes,
    build_features_sql,
    build_feature_statistics_sql,
)

_WITH_CLEAN_SETS = f"WITH {build_cleaning_ctes()}"

BUILD_CUSTOMER_FEATURES = build_features_sql()

TRANSACTION_FEATURE_STATISTICS = f"""
WITH built AS MATERIALIZED ({build_features_sql()}) {build_feature_statistics_sql("built")}"""

INVOICE_PURCHASE_GAPS = f"{_WITH_CLEAN_SETS} {ORDER_GAPS}"

CUSTOMER_POSTAGE_ACTIVITY = f"""{_WITH_CLEAN_SETS}
SELECT customer_id, sum(line_value) FILTER (transaction_category = 'Postage') AS postage_spend,
    count(DISTINCT invoice_no) FILTER (transaction_category = 'Postage') AS postage_invoices,
    count(DISTINCT invoice_no) AS paid_invoices,
    postage_invoices / nullif(paid_invoices, 0) AS postage_invoice_share
FROM paid GROUP BY customer_id HAVING postage_spend IS NOT NULL"""

HIGH_RETURN_CUSTOMERS = f"""
SELECT customer_id, monetary_value, merchandise_return_value, observed_merchandise_return_value_rate
FROM ({build_features_sql()}) WHERE observed_merchandise_return_value_rate > 1 + 1e-9"""

HIGH_RETURN_CUSTOMER_LINES = f"""{_WITH_CLEAN_SETS}
SELECT customer_id, activity, invoice_no, invoice_date, stock_code, description, quantity,
    unit_price, abs(line_value) AS line_value
FROM (
    SELECT 'purchase' AS activity, * FROM goods UNION ALL BY NAME
    SELECT 'return' AS activity, * FROM returned WHERE return_category = 'Merchandise')
SEMI JOIN ({HIGH_RETURN_CUSTOMERS}) USING (customer_id)"""

CUSTOMERS_WITHOUT_FEATURES = f"""{_WITH_CLEAN_SETS},
kinds AS (
    SELECT *, CASE WHEN dataset <> 'paid' THEN dataset
        WHEN transaction_category IN ('Merchandise', 'Postage') THEN transaction_category
        ELSE 'other' END AS kind
    FROM clean ANTI JOIN ({build_features_sql()}) USING (customer_id))
SELECT customer_id,
    CASE WHEN count(*) FILTER (kind = 'Merchandise') = 0 THEN 'no_merchandise'
        WHEN count(invoice_date) FILTER (kind = 'Merchandise') = 0 THEN 'no_date'
        ELSE 'no_invoice_number' END AS reason,
    count(*) FILTER (kind = 'Merchandise') AS merchandise_lines,
    count(*) FILTER (kind = 'Postage') AS postage_lines,
    count(*) FILTER (kind = 'other') AS other_paid_lines,
    count(*) FILTER (kind = 'returns') AS return_lines,
    count(*) FILTER (kind = 'zero_price') AS zero_price_lines,
    count(*) FILTER (kind = 'unassigned') AS unassigned_lines
FROM kinds GROUP BY customer_id"""

MONTHLY_RFM_SNAPSHOTS = f"""{_WITH_CLEAN_SETS},
dated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS booked FROM goods
    WHERE invoice_date IS NOT NULL)
SELECT snapshot_month, customer_id, max(invoice_date) AS last_purchase_date,
    date_sub('day', max(invoice_date),
        max(max(invoice_date)) OVER (PARTITION BY snapshot_month) + INTERVAL 1 DAY) AS recency,
    count(DISTINCT invoice_no) AS frequency, sum(line_value) AS monetary_value
FROM dated JOIN (SELECT DISTINCT booked AS snapshot_month FROM dated) ON booked <= snapshot_month
GROUP BY snapshot_month, customer_id"""
