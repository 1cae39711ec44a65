"""Allow or block pages using URL rules, falling back to the host's link graph rating when no rule matches."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.functions.columns import any_of, first_match
from ledgerlens.llm.frames import pack_rows, unpack_rows

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, 1)
    )


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _is_in_domain(domain: str) -> Column:
    return (F.col("host") == domain) | F.col("host").endswith(f".{domain}")


def host_edges(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one edge from each page's host (``source``) to each distinct host its anchors link to (``target``).

    Relative links stay within the host, so they produce no edges. Neither do pages without a host or without HTML.
    """
    targets = F.array_distinct(F.regexp_extract_all(html_col, F.lit(_LINKED_HOST), 1))
    edges_df = pages_df.select(
        url_host(url_col).alias("source"), F.explode(targets).alias("target")
    )
    return edges_df.filter("source != ''").withColumn(
        "target", _ascii_lower(F.col("target"))
    )


def select_seed_hosts(
    pages_df: DataFrame,
    trusted_domains: Sequence[str],
    blocked_words: Sequence[str],
    url_col: str = "url",
) -> DataFrame:
    """Return seeds (``host``, ``trusted``): page hosts that are in a trusted domain or contain a blocked word."""
    hosts_df = pages_df.select(url_host(url_col).alias("host")).distinct()
    is_blocked = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(blocked_words)).cast("array<string>")
    )
    return hosts_df.filter(
        is_blocked | any_of(map(_is_in_domain, trusted_domains))
    ).withColumn("trusted", ~is_blocked)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    hosts_df: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule takes precedence, and block rules win ties. If none matches, ``rule`` is null and the
    verdict comes from ``hosts_df``, the output of `link_graph.rate_hosts`. Unknown hosts get scores of 0 and are
    allowed, as are null URLs and URLs without ``://``, whose host and path are empty. Duplicate rows are preserved.
    """
    packed_df = pack_rows(pages_df, host=url_host(url_col), path=url_path(url_col))
    rated_df = lookup_join(
        packed_df,
        hosts_df.select("host", "trust", "distrust", "blocked"),
        ["host"],
        "left",
    )

    def make_decision(rule_name: str | None, verdict: str) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"),
            F.lit(verdict).alias("verdict"),
        )

    cases = [
        (
            _is_in_domain(rule.host) & F.col("path").startswith(rule.path),
            make_decision(rule.name, rule.verdict),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    decision = first_match(
        *cases,
        (F.col("blocked"), make_decision(None, BLOCK)),
        otherwise=make_decision(None, ALLOW),
    )
    result_df = (
        rated_df.withColumn("decided", decision)
        .select("*", "decided.*")
        .fillna(0.0, ["trust", "distrust"])
    )
    return unpack_rows(
        result_df, "host", "path", "rule", "verdict", "trust", "distrust"
    )
