"""DuckDB reference SQL for the queries in :mod:`buyerlens.llm.queries` that SQL can express."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        list_inner_product(asked.weights, offered.weights)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""

# Covers only the rule-based part of url_verdicts.
URL_RULE_VERDICTS = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, name, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, arg_max(name || prefix, length(name || prefix)) AS rule,
    arg_max(verdict, length(name || prefix)) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
