"""URL filtering by host reputation, estimated from labelled pages with empirical Bayes.

A host's bad-page rate has a beta prior centred on its registered domain's rate. The domain's prior
is centred on its suffix's rate, and the suffix's on the global rate. Each level's prior strength is
estimated from the overdispersion of its members. As a result, two bad pages do not block a host in
a reputable domain, and an unlabelled host inherits its domain's reputation.

Only built-in aggregations and joins are used, and only a few scalars per level are collected to
the driver.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from buyerlens.functions.numeric import null_to_zero
from buyerlens.llm import urls
from buyerlens.operators.joins import Lookup, estimate_size_bytes
from buyerlens.sources.scratch import materialize_with_metrics

# Prior strength as a page pseudo-count: minimum, maximum, and default when labels are insufficient.
_WEAKEST, _STRONGEST, _UNTOLD = 2.0, 1000.0, 10.0


@dataclass(frozen=True)
class ReputationLevel:
    """The ``pages`` and ``bad`` counts per site, domain or suffix, and the prior strength."""

    name: str
    evidence: Lookup
    strength: float


@dataclass(frozen=True)
class Reputation:
    """A fitted model: the global bad-page rate and the levels, ordered from suffix to site."""

    bad_share: float
    levels: Sequence[ReputationLevel]
    long_suffixes: Collection[str]

    def of_hosts(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return each host's posterior mean ``bad_share`` and lower bound ``bad_share_bound``."""
        scored = hosts.withColumn("site", urls.normalize_host(col("host")))
        scored = scored.withColumn(
            "domain", urls.extract_registered_domain(col("site"), self.long_suffixes)
        )
        scored = scored.withColumn("suffix", urls.extract_public_suffix(col("domain")))
        scored = scored.withColumn("bad_share", lit(self.bad_share))
        for level in self.levels:
            weight = level.strength + null_to_zero("pages")
            posterior_mean = (
                level.strength * col("bad_share") + null_to_zero("bad")
            ) / weight
            scored = level.evidence.join(scored, [level.name], "left")
            scored = scored.withColumns(
                {"bad_share": posterior_mean, "weight": weight}
            ).drop("pages", "bad")
        alpha = col("weight") * col("bad_share")
        lower_bound = beta_lower_bound(alpha, col("weight") - alpha, confidence)
        return scored.select("host", "bad_share", lower_bound.alias("bad_share_bound"))


def fit_reputation(
    labelled_pages: DataFrame,
    long_suffixes: Collection[str] = urls.MULTI_LABEL_SUFFIXES,
) -> Reputation:
    """Fit a reputation model on all labelled pages, each with a ``url`` and an ``is_bad`` label.

    Null labels are ignored, duplicate rows count every time, and URLs without a host are grouped
    under the empty host. With no labels, the global rate is 0.5 and no host is known to be bad.
    """
    site = urls.normalize_host(urls.extract_host(col("url"))).alias("site")
    counts = count("is_bad").cast("double").alias("pages"), count_if("is_bad").alias(
        "bad"
    )
    evidence = Lookup.of(
        labelled_pages.where(col("is_bad").isNotNull()).groupBy(site).agg(*counts)
    )
    parent_keys = {
        "site": urls.extract_registered_domain(col("site"), long_suffixes).alias(
            "domain"
        ),
        "domain": urls.extract_public_suffix(col("domain")).alias("suffix"),
        "suffix": lit("").alias("web"),
    }
    levels = []
    for name, parent_key in parent_keys.items():
        strength = _estimate_prior_strength(evidence.rows, parent_key)
        levels.insert(0, ReputationLevel(name, evidence, strength))
        # A member's pages are correlated, so cap the effective sample size it adds to its parent.
        discount = (strength + 1) / (strength + col("pages"))
        sums = [
            F.sum(discount * col(column)).alias(column) for column in ("pages", "bad")
        ]
        pooled = evidence.rows.groupBy(parent_key).agg(*sums)
        parent_counts, metrics = materialize_with_metrics(
            pooled,
            "evidence",
            size=estimate_size_bytes(pooled),
            pages=F.sum("pages"),
            bad=F.sum("bad"),
        )
        evidence = Lookup(parent_counts, metrics["size"])
    global_bad_share = ((metrics["bad"] or 0) + 0.5) / ((metrics["pages"] or 0) + 1)
    return Reputation(global_bad_share, levels, long_suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[urls.UrlRule] = (),
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and both host scores per row.

    The longest match in ``rules``, which should be a short list, takes precedence. Otherwise a page
    is blocked if its host's bad-page rate exceeds ``max_bad_share`` with the given posterior
    ``confidence``. A null URL, or one without ``://``, gets an empty host and path and is
    classified as usual.
    """
    url = col("url").cast("string")
    host = urls.extract_host(url).alias("host")
    path = urls.extract_path(url).alias("path")
    url_parts = pages.select("page_id", host, path)
    host_scores = Lookup.of(
        reputation.of_hosts(url_parts.select("host").distinct(), confidence)
    )
    rule = urls.match_longest_rule(col("host"), col("path"), rules)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return host_scores.join(url_parts, ["host"], "left").select(
        *url_parts.columns,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution at the given confidence.

    Uses Paulson's approximation (1942), which treats the cube roots of the two underlying gamma
    variables as normal. At 95%, the error is below 0.002 if both shape parameters are at least 3,
    and below 0.03 otherwise. ``beta`` is clamped to at least 0.5, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a_variance = 1 / (9 * alpha)
    b_variance = 1 / (9 * beta)
    a_mean, b_mean = 1 - a_variance, 1 - b_variance
    margin = a_mean**2 - z**2 * a_variance
    root = margin / (
        a_mean * b_mean + z * sqrt(b_mean**2 * a_variance + margin * b_variance)
    )
    bound = 1 - beta / (alpha * root**3 + beta)
    return when((a_mean > 0) & (margin > 0), bound).otherwise(0.0)


def _estimate_prior_strength(evidence: DataFrame, parent_key: Column) -> float:
    """Estimate the beta-binomial prior strength from within-parent variance (method of moments)."""
    pages = col("pages")
    bad = col("bad").cast("double")
    total, dof = F.sum(pages), count("*") - 1
    variance = try_divide(F.sum(bad) * (1 - F.sum(bad) / total), total - 1)
    between_sum_squares = F.sum(bad * bad / pages) - F.sum(bad) ** 2 / total
    parent_stats = evidence.groupBy(parent_key).agg(
        (between_sum_squares - variance * dof).alias("excess"),
        (variance * (total - F.sum(pages * pages) / total - dof)).alias("greatest"),
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("greatest")).first()
    if (max_excess or 0) < 1e-6:
        return _UNTOLD
    return max(_WEAKEST, 1 / max(excess / max_excess, 1 / (_STRONGEST + 1)) - 1)
