"""DuckDB SQL equivalents of the queries in :mod:`buyerlens.queries.scoring`."""

from buyerlens.queries.shared_sql import (
    BOTH_DELIVERIES,
    VALID_REQUESTS,
    build_cleaning_ctes,
    build_features_sql,
    build_segment_profiles_sql,
    build_ranked_centroids_sql,
    build_scaled_features_sql,
    scored,
)
from buyerlens.schema import CANDIDATE_FEATURES, LOG_TRANSFORM_FEATURES

SCORE_CUSTOMERS = f"SELECT * FROM {scored('customer_profiles')}"

SCORE_TRANSACTIONS = f"""
WITH built AS MATERIALIZED ({build_features_sql()})
SELECT * FROM built JOIN {scored("built")} USING (customer_id)"""

SCORED_SEGMENT_PROFILES = build_segment_profiles_sql(scored("customer_profiles"))

MODEL_PACKAGE_VALIDATION = """
WITH parsed AS (
    SELECT *, try_cast(preprocessing_metadata AS JSON) AS preprocessing,
        try_cast(model_metadata AS JSON) AS model
    FROM model_packages)
SELECT model_version, len(feature_order)::INT AS feature_count,
    len(centroids)::INT AS cluster_count,
    coalesce((preprocessing ->> '$.final_model_features[*]') = feature_order, false)
        AS preprocessing_matches,
    coalesce((model ->> '$.model_features[*]') = feature_order, false) AS model_matches,
    len(scaler_mean) = feature_count AND len(scaler_scale) = feature_count AS scaler_matches,
    list_distinct([len(centroid) FOR centroid IN centroids]) = [feature_count] AS centroids_match,
    list_count([model ->> ('$.segment_names."' || n || '"') FOR n IN range(cluster_count)])
        = cluster_count AS names_complete,
    preprocessing_matches AND model_matches AND scaler_matches AND centroids_match
        AND names_complete AS consistent
FROM parsed"""

SCORING_REQUEST_VALIDATION = f"""
WITH once AS (SELECT DISTINCT * FROM scoring_requests),
judged AS (
    SELECT request_id, column_name, customer_id,
        CASE WHEN x IS NULL OR isnan(x) THEN 'missing' WHEN isinf(x) THEN 'infinite'
            WHEN x <= -1 AND column_name IN {LOG_TRANSFORM_FEATURES} THEN 'outside_log_domain' END AS fault
    FROM once UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(CANDIDATE_FEATURES)}))
    UNION ALL
    SELECT request_id, 'customer_id', customer_id, CASE WHEN customer_id IS NULL THEN 'missing'
        WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'repeated' END
    FROM once)
SELECT * FROM judged WHERE fault IS NOT NULL"""

SCALED_FEATURE_DRIFT = f"""
WITH {VALID_REQUESTS}
SELECT feature, count(*) AS request_count, avg(z) AS scaled_mean, stddev_pop(z) AS scaled_std,
    min(z) AS scaled_min, max(z) AS scaled_max
FROM {build_scaled_features_sql("valid")} GROUP BY ALL"""

CENTROID_DISTANCES = f"""
WITH ranked AS {build_ranked_centroids_sql("customer_profiles")}
SELECT customer_id, a.cluster_no, a.distance, b.cluster_no AS second_cluster_no,
    b.distance AS second_distance
FROM ranked a JOIN ranked b USING (customer_id) WHERE a.place = 1 AND b.place = 2"""

SEGMENT_MONTHLY_VALUE = f"""
WITH {build_cleaning_ctes()}, built AS MATERIALIZED ({build_features_sql()})
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, cluster_no, segment_name,
    count(DISTINCT customer_id) FILTER (dataset = 'paid') AS buyers,
    count(DISTINCT (customer_id, invoice_no)) FILTER (dataset = 'paid' AND invoice_no IS NOT NULL)
        AS invoices,
    coalesce(sum(line_value) FILTER (dataset = 'paid'), 0) AS merchandise_value,
    coalesce(sum(abs(line_value)) FILTER (dataset = 'returns'), 0) AS return_value
FROM (FROM goods UNION ALL BY NAME FROM returned) JOIN {scored("built")} USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY ALL"""

RESCORE_AFTER_DELIVERY = f"""
WITH earlier AS MATERIALIZED ({build_features_sql()}),
later AS MATERIALIZED ({build_features_sql(BOTH_DELIVERIES)})
SELECT customer_id, b.cluster_no AS cluster_before, b.segment_name AS segment_before,
    a.cluster_no AS cluster_after, a.segment_name AS segment_after,
    CASE WHEN b.cluster_no IS NULL THEN 'new' WHEN b.cluster_no <> a.cluster_no THEN 'moved'
        ELSE 'stayed' END AS movement
FROM {scored("later")} a LEFT JOIN {scored("earlier")} b USING (customer_id)"""

CUSTOMERS_BY_NEW_AND_OLD_CLUSTER = f"""
SELECT a.cluster_no AS new_cluster_no, b.cluster_no AS old_cluster_no,
    b.segment_name AS old_name, count(*) AS customers
FROM {scored("customer_profiles", "3")} a JOIN {scored("customer_profiles", "2")} b
    USING (customer_id)
GROUP BY ALL"""
