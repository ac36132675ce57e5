"""DuckDB reference queries for :mod:`buyerlens.queries.cleaning`."""

from buyerlens.queries.shared_sql import (
    CANCELLED,
    LINE_COLUMNS_SQL,
    NEGATIVE,
    RETURN_CATEGORY_EXPR,
    build_category_expr,
    build_cleaning_ctes,
)

_WITH_CLEAN_SETS = f"WITH {build_cleaning_ctes()}"
_NO_DIGIT = r"NOT coalesce(regexp_matches(stock_code, '\p{Nd}'), false)"
_ON_ZERO_PRICE_INVOICE = (
    "invoice_no IN (SELECT invoice_no FROM purchases WHERE unit_price = 0)"
)

CLEAN_TRANSACTIONS = f"""{_WITH_CLEAN_SETS}
SELECT dataset, {LINE_COLUMNS_SQL},
    CASE WHEN dataset <> 'returns' THEN transaction_category END AS transaction_category,
    CASE WHEN dataset <> 'returns' THEN line_value END AS line_value
FROM clean WHERE dataset <> 'unassigned'"""

CLEANING_RECONCILIATION = f"""{_WITH_CLEAN_SETS}
SELECT 'Original source dataset' AS stage, count(*) AS row_count, 0::BIGINT AS rows_excluded
    FROM invoice_lines
UNION ALL SELECT 'After missing CustomerID removal', count(customer_id),
    count(*) - count(customer_id) FROM invoice_lines
UNION ALL SELECT 'After exact duplicate removal', count(*),
    (SELECT count(customer_id) FROM invoice_lines) - count(*) FROM clean
UNION ALL SELECT 'Cancelled / return activity', count(*), count(*) FROM returned
UNION ALL SELECT 'Zero-price activity', count(*), count(*) FROM clean WHERE dataset = 'zero_price'
UNION ALL SELECT 'Unassigned activity', count(*), count(*) FROM clean WHERE dataset = 'unassigned'
UNION ALL SELECT 'Final paid-purchase dataset', count(*), 0 FROM paid
UNION ALL SELECT 'Postage activity', count(*), 0 FROM paid WHERE transaction_category = 'Postage'
UNION ALL SELECT 'Other non-standard activity', count(*), 0 FROM paid
    WHERE transaction_category NOT IN ('Postage', 'Merchandise')"""

UNIDENTIFIED_LINES_SAMPLE = f"""
SELECT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE customer_id IS NULL
ORDER BY invoice_date, invoice_no, stock_code, description, quantity, unit_price, country
LIMIT 10"""

DUPLICATE_LINE_AUDIT = f"""
SELECT {LINE_COLUMNS_SQL}, count(*) OVER (PARTITION BY {LINE_COLUMNS_SQL}) AS repeat_count
FROM invoice_lines WHERE customer_id IS NOT NULL QUALIFY repeat_count > 1"""

CANCELLATION_ALIGNMENT = f"""{_WITH_CLEAN_SETS},
counts AS (
    SELECT count(*) FILTER ({CANCELLED}) AS "Cancelled invoice rows",
        count(*) FILTER ({NEGATIVE}) AS "Negative quantity rows",
        count(*) FILTER ({CANCELLED} AND {NEGATIVE}) AS "Cancelled AND negative quantity",
        count(*) FILTER ({CANCELLED} AND NOT {NEGATIVE}) AS "Cancelled but not negative",
        count(*) FILTER ({NEGATIVE} AND NOT {CANCELLED}) AS "Negative but not cancelled"
    FROM clean)
UNPIVOT counts ON COLUMNS(*) INTO NAME measure VALUE row_count"""

CANCELLATION_MISMATCH_LINES = f"""{_WITH_CLEAN_SETS}
SELECT {LINE_COLUMNS_SQL}, CASE WHEN {CANCELLED} THEN 'Cancelled but not negative'
    ELSE 'Negative but not cancelled' END AS mismatch
FROM clean WHERE {CANCELLED} <> {NEGATIVE}"""

PAID_PURCHASE_CHECKS = f"""{_WITH_CLEAN_SETS},
counts AS (
    SELECT count(*) - count(customer_id) AS "Missing CustomerID",
        count(*) - count(invoice_no) AS "Missing InvoiceNo",
        count(*) - count(stock_code) AS "Missing StockCode",
        count(*) - count(description) AS "Missing Description",
        count(*) - count(invoice_date) AS "Missing InvoiceDate",
        count(*) - count(country) AS "Missing Country",
        count(*) FILTER (quantity <= 0) AS "Quantity <= 0",
        count(*) FILTER (unit_price <= 0) AS "UnitPrice <= 0"
    FROM paid)
UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE issue_count"""

NON_POSITIVE_PRICE_LINES = f"""{_WITH_CLEAN_SETS}
SELECT {LINE_COLUMNS_SQL}, CASE WHEN unit_price = 0 THEN 'zero' ELSE 'negative' END AS price_group
FROM purchases WHERE unit_price <= 0"""

NON_POSITIVE_PRICE_SUMMARY = f"""
SELECT g.price_group, count(unit_price) AS row_count, count(quantity) AS quantity_count,
    avg(quantity) AS mean_quantity, stddev_samp(quantity) AS std_quantity,
    min(quantity) AS min_quantity, quantile_cont(quantity, 0.25) AS q1_quantity,
    median(quantity) AS median_quantity, quantile_cont(quantity, 0.75) AS q3_quantity,
    max(quantity) AS max_quantity
FROM (SELECT unnest(['zero', 'negative', 'non_positive']) AS price_group) g
    LEFT JOIN ({NON_POSITIVE_PRICE_LINES}) l ON g.price_group IN (l.price_group, 'non_positive')
GROUP BY ALL"""

NON_POSITIVE_PRICE_TOP_PRODUCTS = f"""{_WITH_CLEAN_SETS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, stock_code, description))::INT AS rank_no,
    stock_code, description, count(*) AS row_count
FROM purchases WHERE unit_price <= 0 AND stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code, description QUALIFY rank_no <= 20"""

ZERO_PRICE_PRODUCTS = f"""{_WITH_CLEAN_SETS}
SELECT stock_code, description, count(*) AS row_count
FROM purchases WHERE unit_price = 0 GROUP BY ALL"""

ZERO_PRICE_INVOICE_LINES = f"""{_WITH_CLEAN_SETS}
SELECT {LINE_COLUMNS_SQL}, line_value FROM purchases WHERE {_ON_ZERO_PRICE_INVOICE}"""

ZERO_PRICE_INVOICE_COMPOSITION = f"""{_WITH_CLEAN_SETS}
SELECT invoice_no, count(*) AS total_lines, count(*) FILTER (unit_price = 0) AS zero_price_lines,
    count(*) FILTER (unit_price > 0) AS positive_price_lines,
    coalesce(sum(line_value), 0) AS invoice_value,
    CASE WHEN positive_price_lines > 0 THEN 'Contains paid items' ELSE 'Zero-price only' END
        AS invoice_type
FROM purchases WHERE {_ON_ZERO_PRICE_INVOICE} GROUP BY invoice_no"""

ZERO_PRICE_INVOICE_TYPES = f"""
SELECT invoice_type, count(*) AS invoices, sum(zero_price_lines)::BIGINT AS zero_price_lines
FROM ({ZERO_PRICE_INVOICE_COMPOSITION}) GROUP BY ALL"""

ZERO_ONLY_INVOICES = f"""{_WITH_CLEAN_SETS}
SELECT invoice_no, customer_id, count(*) AS transaction_lines,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(DISTINCT stock_code) AS unique_products, 0::DOUBLE AS invoice_value
FROM purchases ANTI JOIN (FROM purchases WHERE unit_price > 0) USING (invoice_no)
WHERE {_ON_ZERO_PRICE_INVOICE} GROUP BY invoice_no, customer_id"""

ZERO_ONLY_INVOICE_LINES = f"""{_WITH_CLEAN_SETS}
SELECT {LINE_COLUMNS_SQL} FROM purchases ANTI JOIN (FROM purchases WHERE unit_price > 0) USING (invoice_no)
WHERE {_ON_ZERO_PRICE_INVOICE}"""

NON_STANDARD_CODE_SUMMARY = f"""{_WITH_CLEAN_SETS}
SELECT stock_code, description, count(*) AS row_count,
    count(DISTINCT invoice_no) AS unique_invoices, count(DISTINCT customer_id) AS unique_customers,
    sum(quantity)::BIGINT AS total_quantity, min(unit_price) AS min_unit_price,
    median(unit_price) AS median_unit_price, max(unit_price) AS max_unit_price,
    sum(line_value) AS total_value
FROM paid WHERE {_NO_DIGIT} GROUP BY ALL"""

STOCK_CODE_AUDIT = f"""{_WITH_CLEAN_SETS}
SELECT invoice_no, customer_id, stock_code, description, quantity, unit_price, invoice_date, country
FROM paid WHERE stock_code = 'PADS'"""

NON_MERCHANDISE_LINES = f"""{_WITH_CLEAN_SETS}
SELECT {LINE_COLUMNS_SQL}, transaction_category, line_value
FROM paid WHERE transaction_category <> 'Merchandise'"""

CATEGORY_VALUE_SUMMARY = f"""{_WITH_CLEAN_SETS}
SELECT transaction_category, count(*) AS row_count, count(DISTINCT customer_id) AS unique_customers,
    sum(line_value) AS total_value
FROM paid GROUP BY ALL"""

CATEGORY_RULE_DISAGREEMENTS = f"""{_WITH_CLEAN_SETS}
SELECT stock_code, transaction_category AS normalised_category,
    {build_category_expr("stock_code")} AS exact_category, {RETURN_CATEGORY_EXPR} AS return_category,
    count(*) FILTER (dataset <> 'returns') AS purchase_lines,
    count(*) FILTER (dataset = 'returns') AS return_lines
FROM clean WHERE normalised_category <> exact_category OR exact_category <> return_category
GROUP BY ALL"""

NON_STANDARD_RETURNS = f"""{_WITH_CLEAN_SETS}
SELECT stock_code, description, count(*) AS row_count,
    count(DISTINCT invoice_no) AS unique_invoices, count(DISTINCT customer_id) AS unique_customers,
    coalesce(sum(abs(line_value)), 0) AS total_return_value
FROM returned WHERE {_NO_DIGIT} GROUP BY ALL"""

RETURN_CATEGORY_SUMMARY = f"""{_WITH_CLEAN_SETS}
SELECT return_category, count(*) AS row_count,
    coalesce(sum(abs(line_value)), 0) AS total_return_value
FROM returned GROUP BY ALL"""
