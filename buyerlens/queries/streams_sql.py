"""DuckDB SQL equivalents of the final output tables of :mod:`buyerlens.queries.streams`."""

from buyerlens.queries.cleaning_sql import CLEAN_TRANSACTIONS
from buyerlens.queries.shared_sql import (
    CANCELLED,
    LATEST_SCORED_REQUESTS,
    NEGATIVE,
    build_cleaning_ctes,
)

STREAM_CLEAN_TRANSACTIONS = CLEAN_TRANSACTIONS

STREAM_CUSTOMER_RFM = f"""
WITH {build_cleaning_ctes()}
SELECT customer_id, min(invoice_date) AS first_purchase_date,
    max(invoice_date) AS last_purchase_date,
    date_sub('day', max(invoice_date), (SELECT max(invoice_date) + INTERVAL 1 DAY FROM goods))
        AS recency,
    count(DISTINCT invoice_no) AS frequency, count(DISTINCT stock_code) AS unique_products,
    sum(quantity)::BIGINT AS total_quantity, sum(line_value) AS monetary_value
FROM goods GROUP BY customer_id"""

STREAM_DAILY_QUALITY = f"""
SELECT invoice_date::DATE AS invoice_day, count(*) AS row_count,
    count(*) - count(customer_id) AS missing_customer_rows,
    count(*) FILTER ({CANCELLED}) AS cancelled_rows,
    count(*) FILTER (quantity <= 0) AS non_positive_quantity_rows,
    count(*) FILTER (unit_price <= 0) AS non_positive_price_rows,
    count(customer_id) FILTER ({CANCELLED} <> {NEGATIVE}) AS mismatch_rows
FROM invoice_lines GROUP BY ALL"""

STREAM_SCORE_REQUESTS = LATEST_SCORED_REQUESTS
