"""Column expressions for parsing URLs and host names and matching them against rules."""

import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List when it is available.
MULTI_LABEL_SUFFIXES = tuple("""
    ac.jp ac.uk blogspot.com co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br
    com.cn com.hk com.mx com.sg com.tr com.tw com.ua edu.au edu.cn github.io gov.au gov.uk ne.jp
    net.au or.jp org.au org.br org.uk wordpress.com
    """.split())

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_MAX_SUFFIX_LABELS = 4


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip user info, port and trailing dot, so variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def extract_registered_domain(
    host: Column, public_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Extract the registered domain (public suffix plus one label). IP addresses are unchanged."""
    domain = when(host.rlike(_IP_ADDRESS_PATTERN), host)
    for num_labels in range(_MAX_SUFFIX_LABELS, 1, -1):
        suffixes = [
            suffix for suffix in public_suffixes if suffix.count(".") + 1 == num_labels
        ]
        is_public_suffix = substring_index(host, ".", -num_labels).isin(suffixes)
        domain = domain.when(
            is_public_suffix, substring_index(host, ".", -num_labels - 1)
        )
    return domain.otherwise(substring_index(host, ".", -2))


def extract_public_suffix(domain: Column) -> Column:
    """Extract a registered domain's public suffix; empty for IPs and single-label names."""
    return when(domain.rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        regexp_extract(domain, r"\.(.*)", 1)
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` (host and path) and ``verdict`` of the longest matching rule, or null.

    Ties are broken by longest host, then in favour of block rules.
    """

    def build_rule_expr(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("name"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    null_struct = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(build_rule_expr, sorted_rules), null_struct)
