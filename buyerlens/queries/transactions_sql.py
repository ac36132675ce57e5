"""DuckDB SQL equivalents of the queries in :mod:`buyerlens.queries.transactions`."""

from collections.abc import Iterable

from buyerlens.queries.shared_sql import (
    CANCELLED,
    LINE_COLUMNS_SQL,
    build_cleaning_ctes,
)
from buyerlens.schema import LINE_COLUMNS, LINE_TYPES

_STRING_COLUMNS = [name for name, dtype in LINE_TYPES.items() if dtype == "string"]
_DISCRETE_COLUMNS = [*_STRING_COLUMNS, "quantity", "customer_id"]


def _union_per_column(template: str, columns: Iterable[str] = LINE_COLUMNS) -> str:
    selects = [
        f"SELECT '{name}' AS column_name, {template.format(c=name)}" for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


_SOURCE_AND_PAID_CTES = f"""
{build_cleaning_ctes()},
datasets AS (SELECT unnest(['source', 'paid']) AS dataset),
members AS (
    FROM datasets LEFT JOIN (
        SELECT 'source' AS dataset, 1 AS one, {LINE_COLUMNS_SQL} FROM invoice_lines
        UNION ALL SELECT 'paid', 1, {LINE_COLUMNS_SQL} FROM paid) USING (dataset))"""

_NUMERIC_VALUES = _union_per_column(
    "CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END AS x FROM invoice_lines",
    ["quantity", "unit_price"],
)
_COLUMN_COUNTS = _union_per_column(
    "count(*) AS row_count, count({c}) AS filled_count, count(DISTINCT {c}) AS distinct_count "
    "FROM invoice_lines"
)

QUALITY_FINDING_SIZES = f"""
SELECT issue, row_count, 100.0 * row_count / total AS row_percent
FROM (
    UNPIVOT (
        SELECT count(*) AS total,
            count(*) - count(customer_id) AS "Missing CustomerID",
            count(*) - count(DISTINCT ({LINE_COLUMNS_SQL})) AS "Exact duplicate rows",
            count(*) FILTER ({CANCELLED}) AS "Cancelled invoices",
            count(*) FILTER (quantity <= 0) AS "Non-positive quantity",
            count(*) FILTER (unit_price <= 0) AS "Non-positive UnitPrice"
        FROM invoice_lines)
    ON COLUMNS(* EXCLUDE total) INTO NAME issue VALUE row_count)"""

TRANSACTION_OVERVIEW = f"""
SELECT column_name, list_position({list(LINE_COLUMNS)}, column_name) - 1 AS column_no,
    {list(LINE_TYPES.values())}[column_no + 1] AS data_type, row_count, filled_count,
    row_count - filled_count AS missing_count, 100.0 * missing_count / row_count AS missing_percent
FROM {_COLUMN_COUNTS}"""

TRANSACTION_COLUMN_PROFILE = f"""
WITH numbers AS (
    SELECT column_name, count(*) FILTER (x = 0) AS zero_count,
        count(*) FILTER (x < 0) AS negative_count, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {_NUMERIC_VALUES} GROUP BY ALL),
texts AS (
    SELECT column_name, min(n) AS min_length, avg(n) AS mean_length, max(n) AS max_length
    FROM {_union_per_column("length({c})::INT AS n FROM invoice_lines", _STRING_COLUMNS)} GROUP BY ALL)
SELECT * EXCLUDE row_count
FROM {_COLUMN_COUNTS} LEFT JOIN numbers USING (column_name) LEFT JOIN texts USING (column_name)"""

TRANSACTION_COLUMN_ALERTS = f"""
WITH facts AS (
    SELECT *, 100.0 * (row_count - filled_count) / row_count AS missing
    FROM {_COLUMN_COUNTS} LEFT JOIN (
        SELECT column_name, 100.0 * count(*) FILTER (x = 0) / count(*) AS zeros,
            CASE WHEN min(x) < max(x) THEN skewness(x) END AS skew
        FROM {_NUMERIC_VALUES} GROUP BY ALL) USING (column_name))
SELECT column_name, 'missing' AS alert, missing AS value FROM facts WHERE missing > 1
UNION ALL SELECT column_name, 'zeros', zeros FROM facts WHERE zeros > 1
UNION ALL SELECT column_name, 'constant', distinct_count FROM facts WHERE distinct_count = 1
UNION ALL SELECT column_name, 'unique', distinct_count FROM facts
    WHERE distinct_count > 1 AND distinct_count = row_count
UNION ALL SELECT column_name, 'high_cardinality', distinct_count FROM facts
    WHERE column_name IN {tuple(_STRING_COLUMNS)} AND distinct_count > 50
UNION ALL SELECT column_name, 'skewed', skew FROM facts WHERE abs(skew) > 20"""

TRANSACTION_FREQUENT_VALUES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INT
        AS rank_no,
    value_text, count(*) AS row_count,
    100.0 * count(*) / (SELECT count(*) FROM invoice_lines) AS row_percent
FROM {_union_per_column("{c}::VARCHAR AS value_text FROM invoice_lines", _DISCRETE_COLUMNS)}
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text QUALIFY rank_no <= 10"""

TRANSACTION_HISTOGRAMS = f"""
WITH numbers AS (
    FROM (FROM {_NUMERIC_VALUES}
        UNION ALL SELECT 'invoice_date', epoch_us(invoice_date) / 1e6 FROM invoice_lines)
    WHERE x IS NOT NULL),
ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM numbers GROUP BY ALL),
binned AS (
    SELECT column_name, x,
        CASE WHEN lo = hi THEN 0 ELSE least(floor(50 * (x - lo) / (hi - lo)), 49) END AS bin_no
    FROM numbers JOIN ranges USING (column_name)),
bins AS (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 50 END))::INT AS bin_no FROM ranges)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, count(x) AS row_count
FROM bins LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL"""

MISSING_VALUE_SUMMARY = f"""
WITH {_SOURCE_AND_PAID_CTES}
SELECT dataset, column_name, count(one) - count(cell) AS missing_count,
    100.0 * missing_count / nullif(count(one), 0) AS missing_percent
FROM {_union_per_column("dataset, one, {c}::VARCHAR AS cell FROM members")} GROUP BY dataset, column_name"""

TRANSACTION_COVERAGE = f"""
WITH {_SOURCE_AND_PAID_CTES}
SELECT dataset, count(one) AS row_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries, min(invoice_date) AS first_invoice_date,
    max(invoice_date) AS last_invoice_date
FROM members GROUP BY ALL"""

TOP_COUNTRIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS rank_no, country,
    count(*) AS transaction_rows
FROM invoice_lines WHERE country IS NOT NULL GROUP BY country QUALIFY rank_no <= 10"""

EXACT_MONTHLY_COVERAGE = """
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, country, count(*) AS row_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT stock_code) AS products
FROM invoice_lines GROUP BY ALL"""
