"""DuckDB SQL equivalents of the queries in :mod:`buyerlens.queries.segments`."""

from buyerlens.queries.shared_sql import LATEST_RUN, build_segment_profiles_sql

SEGMENT_PROFILE_REPORT = build_segment_profiles_sql(LATEST_RUN)

SEGMENT_SIZES = """
SELECT run_date, cluster_no, segment_name, count(*) AS customer_count,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS customer_percent
FROM segment_history GROUP BY run_date, cluster_no, segment_name"""

RUN_AGREEMENT = """
WITH runs AS (SELECT run_date, count(*) AS members FROM segment_history GROUP BY ALL),
shared AS (
    SELECT x.run_date AS earlier_run, y.run_date AS later_run,
        x.cluster_no = y.cluster_no AS numbered_alike,
        x.segment_name = y.segment_name AS named_alike,
        count(*) OVER (PARTITION BY x.run_date, y.run_date, x.cluster_no, y.cluster_no) AS in_both,
        count(*) OVER (PARTITION BY x.run_date, y.run_date, x.cluster_no) AS in_earlier,
        count(*) OVER (PARTITION BY x.run_date, y.run_date, y.cluster_no) AS in_later
    FROM segment_history x JOIN segment_history y USING (customer_id)),
pairs AS (
    SELECT earlier_run, later_run, count(*) AS n, count(*) FILTER (numbered_alike) AS numbered,
        count(*) FILTER (named_alike) AS named, sum(in_both - 1) / 2 AS s,
        sum(in_earlier - 1) / 2 AS a, sum(in_later - 1) / 2 AS b, a * b / (n * (n - 1) / 2) AS e
    FROM shared GROUP BY earlier_run, later_run)
SELECT x.run_date AS earlier_run, y.run_date AS later_run, coalesce(n, 0) AS shared_customers,
    x.members - shared_customers AS only_earlier, y.members - shared_customers AS only_later,
    coalesce(numbered, 0) AS same_cluster, coalesce(named, 0) AS same_name,
    CASE WHEN n > 1 THEN coalesce((s - e) / nullif((a + b) / 2 - e, 0), 1) END
        AS adjusted_rand_index
FROM runs x JOIN runs y ON x.run_date < y.run_date
    LEFT JOIN pairs ON pairs.earlier_run = x.run_date AND pairs.later_run = y.run_date"""

SEGMENT_MIGRATION = """
WITH steps AS (
    SELECT run_date AS from_run, lead(run_date) OVER (ORDER BY run_date) AS to_run
    FROM segment_history GROUP BY run_date QUALIFY to_run IS NOT NULL),
leaving AS (FROM steps JOIN segment_history ON run_date = from_run),
arriving AS (FROM steps JOIN segment_history ON run_date = to_run),
moves AS (
    SELECT from_run, to_run, leaving.cluster_no AS from_cluster_no,
        arriving.cluster_no AS to_cluster_no, count(*) AS customer_count
    FROM leaving FULL JOIN arriving USING (from_run, to_run, customer_id) GROUP BY ALL)
SELECT *, 100.0 * customer_count / sum(customer_count) OVER (PARTITION BY from_run, from_cluster_no)
    AS from_percent
FROM moves"""
