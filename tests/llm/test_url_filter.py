from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import jobs, statements
from ledgerlens.llm.link_graph import rate_hosts
from ledgerlens.llm.url_filter import ALLOW, BLOCK, UrlRule, host_edges, classify_urls
from tests.llm import corpora
from tests.rows import make_local_df, values


def run_rate_hosts(spark, edges, seeds, **options):
    edges = make_local_df(spark, "source string, target string", edges)
    seeds = list(seeds)
    return rate_hosts(
        edges, make_local_df(spark, "host string, trusted boolean", seeds), **options
    )


def compute_random_walk_scores(
    adjacency: np.ndarray, seeds: list[int], steps: int
) -> np.ndarray:
    restart = np.isin(np.arange(len(adjacency)), seeds) / len(seeds)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else restart for row in adjacency]
    )
    scores = restart
    for _ in range(steps):
        scores = 0.85 * scores @ transition_matrix + 0.15 * restart
    return scores * len(adjacency)


@pytest.mark.parametrize(
    ("session", "steps", "error"), [("spark", 200, 0.02), ("strained", 3, 1e-8)]
)
def test_trust_and_distrust_match_reference_random_walks(
    request, session, steps, error
):
    rng = random.Random(1)
    adjacency = np.zeros((30, 30))
    pairs = [(rng.randrange(27), rng.randrange(30)) for _ in range(150)] + [
        (0, host) for host in range(30)
    ]
    adjacency[tuple(zip(*pairs, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)
    edges = [*((f"{a:02}", f"{b:02}") for a, b in pairs), (None, "01"), ("01", None)]
    seeds = [
        ("01", True),
        ("02", True),
        ("02", True),
        ("03", False),
        ("03", True),
        (None, True),
        ("04", None),
    ]
    hosts = sorted(
        run_rate_hosts(
            request.getfixturevalue(session), edges, seeds, max_steps=steps
        ).collect()
    )
    assert [host.trust for host in hosts] == pytest.approx(
        compute_random_walk_scores(adjacency, [1, 2], steps), abs=error
    )
    assert [host.distrust for host in hosts] == pytest.approx(
        compute_random_walk_scores(adjacency.T, [3], steps), abs=error
    )


def test_blocks_link_farm_but_not_targets_of_spam_links(spark, tmp_path):
    links = {
        "farm.net": "casino.net",
        "feeder.net": "farm.net",
        "casino.net": "victim.net",
        "uni.edu": "blog.net",
    }
    links |= {"victim.net": "victim.net", "blog.net": "victim.net"}
    pages = [
        (n, f"http://{host}/", f'<a href="//{target}/">')
        for n, (host, target) in enumerate(links.items())
    ]
    verdicts_df = jobs.url_verdicts(spark, corpora.write_corpus(tmp_path, pages=pages))
    assert values(verdicts_df.filter("verdict = 'block'"), "host") == [
        "casino.net",
        "farm.net",
        "feeder.net",
    ]
    assert values(verdicts_df.filter("trust > 0"), "host") == [
        "blog.net",
        "uni.edu",
        "victim.net",
    ]


def test_extracts_edges_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF = 'HTTPS://B.org/x'> <a href=//c.org> <a href="/d.org"> <img src="http://e.org">
        <a data-href="http://f.org"> <a href="mailto:g@g.org"> <a href="http://c.org?again">"""
    pages = [
        (1, "http://a.org", html + "<a " * 300_000),
        (2, None, html),
        (3, "http://a.org", None),
    ]
    edges_df = host_edges(corpora.table(spark, "pages", pages))
    assert values(edges_df, "source", "target") == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected = {
        "HTTP://Www.EXAMPLE.org/es/É?x#y": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://casino.org/": ("casino.org", "/", "org/", ALLOW),
        "http://casino.org?/": ("casino.org", "", None, BLOCK),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "a://com/de/b://c\n": ("com", "/de/b://c\n", "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = jobs.url_verdicts(
        spark, corpora.write_corpus(tmp_path, pages=enumerate(expected))
    )
    assert [tuple(row[1:5]) for row in sorted(verdicts_df.collect())] == list(
        expected.values()
    )


def test_tied_rules_block_and_duplicate_rows_keep_their_columns(spark):
    pages_df = corpora.with_clashing_columns(
        corpora.table(spark, "pages", [(None, "http://a.b/cd")] * 2)
    )
    rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/cd")]
    classified = classify_urls(
        pages_df.withColumnRenamed("html", "HOST"), rules, run_rate_hosts(spark, [], [])
    ).collect()
    assert [(row.host, row.verdict) for row in classified] == [("a.b", BLOCK)] * 2
    corpora.assert_clashing_columns_kept(classified)


def test_job_matches_reference_sql(spark, sample_dir):
    corpora.assert_columns_match(
        jobs.url_verdicts(spark, sample_dir), statements.URL_RULE_MATCHES, sample_dir
    )
