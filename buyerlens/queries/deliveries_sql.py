"""DuckDB SQL equivalents of the queries in :mod:`buyerlens.queries.deliveries`."""

from buyerlens.queries.shared_sql import (
    BOTH_DELIVERIES,
    LATEST_RUN,
    LATEST_SCORED_REQUESTS,
    LINE_COLUMNS_SQL,
    build_features_sql,
)

MERGE_NEXT_DELIVERY = f"""
SELECT {LINE_COLUMNS_SQL}, max(origin) AS origin
FROM (SELECT *, 'stored' AS origin FROM invoice_lines
    UNION ALL SELECT *, 'inserted' FROM invoice_lines_next)
WHERE customer_id IS NOT NULL GROUP BY ALL"""

REFRESH_CUSTOMER_FEATURES = f"""
SELECT *, customer_id NOT IN (SELECT customer_id FROM ({build_features_sql()})) AS is_new
FROM ({build_features_sql(BOTH_DELIVERIES)})"""

UPSERT_SEGMENT_ASSIGNMENTS = f"""
SELECT customer_id, coalesce(b.cluster_no, a.cluster_no) AS cluster_no,
    coalesce(b.segment_name, a.segment_name) AS segment_name, a.cluster_no AS previous_cluster_no,
    CASE WHEN b.cluster_no IS NULL THEN 'kept' WHEN a.cluster_no IS NULL THEN 'inserted'
        WHEN a.cluster_no = b.cluster_no AND a.segment_name = b.segment_name THEN 'confirmed'
        ELSE 'changed' END AS outcome
FROM {LATEST_RUN} a FULL JOIN ({LATEST_SCORED_REQUESTS}) b USING (customer_id)"""
