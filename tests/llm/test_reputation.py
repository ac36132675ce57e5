"""Tests for URL rules and host reputation."""

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, when

from buyerlens.llm import queries, queries_sql, urls
from buyerlens.llm.reputation import beta_lower_bound, fit_reputation, classify_urls
from buyerlens.sources.tables import create_small_table
from tests.llm.corpus import add_clashing_columns, make_pages_df
from tests.support import assert_same_rows, index_by_key, get_physical_plan, run_sql


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labeled URLs from a mapping of host to (total pages, bad pages)."""
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n, n_bad) in host_counts.items()
        for i in range(n)
    ]
    schema = {"url": "string", "is_bad": "boolean"}
    return add_clashing_columns(
        create_small_table(
            spark, [*rows, (None, None), ("http://a.com/", None)], schema
        )
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/A?b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=x://a.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/\nÉ#/": ("com", "/de/\nÉ", "com/de/", "block"),
        "http://u@É.com:80/de/": ("u@É.com:80", "/de/", None, "allow"),
        "http://a.com/fr/"
        + "x" * 10**6: ("a.com", "/fr/" + "x" * 10**6, "com/fr/", "allow"),
    }
    empty_reputation = fit_reputation(make_outcomes_df(spark, {}))
    pages_df = make_pages_df(spark, [(None, url, None) for url in cases] * 2)
    actual = classify_urls(pages_df, empty_reputation, queries.URL_RULES).collect()
    assert sorted(row[1:5] for row in actual) == sorted([*cases.values()] * 2)
    assert classify_urls(make_pages_df(spark, []), empty_reputation).count() == 0


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = {
        "a.b.example.com": ("example.com", "com"),
        "me@shop.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "192.0.2.7:80": ("192.0.2.7", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", ""),
        "": ("", ""),
    }
    domain = urls.extract_registered_domain(urls.normalize_host(col("host")))
    hosts_df = create_small_table(spark, zip(cases), {"host": "string"})
    assert (
        dict(
            hosts_df.select(
                "host", struct(domain, urls.extract_public_suffix(domain))
            ).collect()
        )
        == cases
    )


def test_host_estimates_shrink_towards_domain_and_suffix_priors(spark):
    host_counts = {f"h{i}.good{i % 10}.com": (40, 2 + i % 3) for i in range(60)}
    host_counts |= {f"h{i}.spam.com": (40, 34 + i % 3) for i in range(8)}
    host_counts |= {f"www.farm{i}.biz": (20, 18) for i in range(30)}
    host_counts |= {"unlucky.good1.com": (2, 2), "rotten.good2.com": (400, 240)}
    expected = {
        "unlucky.good1.com": "allow",
        "rotten.good2.com": "block",
        "rotten.good2.com:8080": "block",
        "new.good2.com": "allow",
        "new.spam.com": "block",
        "new.new.biz": "block",
        "new.new.com": "allow",
        "new.new.new": "allow",
    }
    pages_df = make_pages_df(spark, [(1, f"https://{host}/", "") for host in expected])
    actual = index_by_key(
        classify_urls(pages_df, fit_reputation(make_outcomes_df(spark, host_counts))),
        "host",
    )
    assert {host: row["verdict"] for host, row in actual.items()} == expected
    assert all(
        0 <= row["bad_share_bound"] < row["bad_share"] < 1 for row in actual.values()
    )


def test_recovers_prior_strength_from_simulated_hosts(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 1500)
    bad_counts = rng.binomial(page_counts, rng.beta(4, 16, len(page_counts)))
    counts = zip(page_counts.tolist(), bad_counts.tolist())
    host_counts = {f"h{i}.d{i % 20}.com": pair for i, pair in enumerate(counts)}
    reputation = fit_reputation(make_outcomes_df(spark, host_counts))
    _, domain_level, host_level = reputation.levels
    assert host_level.strength == pytest.approx(20, rel=0.15)
    assert domain_level.strength > 300


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1.0, 3.0, 40.0, 9e3) for b in (0.5, 1.0, 5.0, 300.0)
    ]
    df = create_small_table(spark, shapes, {"a": "double", "b": "double"})
    for a, b, bound in df.select(
        "*", beta_lower_bound(col("a"), col("b"), 0.95)
    ).collect():
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert abs(bound - np.quantile(samples, 0.05)) < (
            0.002 if min(a, b) >= 3 else 0.03
        )


def test_query_applies_url_rules_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert "Python" not in get_physical_plan(verdicts_df)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    expected = run_sql(queries_sql.URL_RULE_VERDICTS, sample_dir)
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
