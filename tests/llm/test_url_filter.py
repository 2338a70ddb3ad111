"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from keymend.llm.link_graph import build_host_edges, propagate_trust
from keymend.llm.queries import URL_RULES, url_verdicts
from keymend.llm.url_filter import Rule, filter_urls
from tests.llm.support import DEFINITIONS, VERY_LONG_TEXT, with_conflicting_columns
from tests.support import assert_matches_sql, row_multiset

PAGES = "page_id long, url string, html string"
EDGES = "source string, target string, weight long"


def exact_ranks(weights, seeds, damping):
    """Solve personalized PageRank exactly; dangling nodes teleport to the seeds."""
    restart = np.isin(np.arange(len(weights)), seeds) / len(seeds)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), restart
    )
    return np.linalg.solve(
        np.eye(len(weights)) - damping * transitions.T, (1 - damping) * restart
    )


def test_ranks_match_exact_solution(table, either_join):
    rng = random.Random(4)
    weights = np.zeros((15, 15))
    edges = [
        (rng.randrange(12), rng.choice([0, rng.randrange(15)]), rng.randint(1, 3))
        for _ in range(50)
    ]
    for source, target, weight in edges:
        weights[source, target] += weight
    graph = table(
        EDGES,
        *((str(a), str(b), w) for a, b, w in edges),
        (None, "1", 1),
        ("1", "2", 0),
        ("1", "2", None),
    )
    seeds = table(
        "host string, trusted boolean",
        ("1", True),
        ("1", True),
        ("2", True),
        ("0", False),
        ("3", None),
    )

    ranks = {
        int(host): scores
        for host, *scores in propagate_trust(graph, seeds, damping=0.5).collect()
    }

    expected = np.column_stack(
        (exact_ranks(weights, [1, 2], 0.5), exact_ranks(weights.T, [0], 0.5))
    )
    assert np.array([ranks.get(host, [0, 0]) for host in range(15)]) == pytest.approx(
        expected, abs=1e-3
    )


def test_builds_edges_from_links_and_republished_articles(table):
    article = f"<article>{'news ' * 50}</article>"
    links = """<A class="x" HREF='https://B.test/x'> <a href="//c.test"> <a href="/own"> <a href=http://a.test>"""
    pages = [
        (1, "http://a.test/", links + article),
        (2, "http://b.test/", article),
        (3, "http://c.test/", None),
    ]
    pages += [(4, "http://a.test/2", '<a href="http://b.test">'), (5, None, links)]
    expected = [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 1),
        ("b.test", "a.test", 1),
    ]
    assert row_multiset(build_host_edges(table(PAGES, *pages))) == row_multiset(
        expected
    )


def test_host_linking_to_blocked_host_is_blocked_unless_rule_allows_page(table):
    pages = [
        (1, "http://wiki.org/", '<a href="http://cited.test">'),
        (2, "http://cited.test/", ""),
        (3, "http://casino-1.test/", '<a href="http://victim.test">'),
        (4, "http://victim.test/", ""),
        (5, "http://farm.com/en/", '<a href="http://casino-1.test">'),
        (6, "http://farm.com/fr/", '<a href="http://casino-1.test">'),
    ]
    verdicts = dict(
        filter_urls(table(PAGES, *pages), URL_RULES)
        .select("page_id", "verdict")
        .collect()
    )
    assert verdicts == {
        1: "allow",
        2: "allow",
        3: "block",
        4: "allow",
        5: "block",
        6: "allow",
    }


def test_query_rules_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = url_verdicts(spark, str(data_dir))
    assert_matches_sql(
        result.select("page_id", "host", "path", "rule"),
        DEFINITIONS["url_rules"],
        data_dir,
    )
    rule_verdicts = set(
        row_multiset(result.filter("rule IS NOT NULL").select("rule", "verdict"))
    )
    assert rule_verdicts <= {
        (rule.host + rule.path, rule.verdict) for rule in URL_RULES
    }


def test_edge_case_rows(table):
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.org/es/", "", "", None, "allow"),
        (
            3,
            "HTTP://A.Example.ORG/es/X?u=http://b.com/de/",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (4, "http://badexample.org/es/#top", "badexample.org", "/es/", "org/", "allow"),
        (5, "http://other.org?q=/", "other.org", "", None, "allow"),
        (None, "http://Ä.com/fr/", "Ä.com", "/fr/", "com/fr/", "allow"),
        (6, "http://ab.com/fr/", "ab.com", "/fr/", "ab.com/", "block"),
        (6, "http://ab.com/fr/", "ab.com", "/fr/", "ab.com/", "block"),
    ]
    pages = table(
        PAGES,
        *(
            (page_id, url, VERY_LONG_TEXT if page_id == 5 else None)
            for page_id, url, *_ in cases
        ),
    )
    verdicts = filter_urls(
        with_conflicting_columns(pages), [*URL_RULES, Rule("block", "ab.com")]
    )
    assert row_multiset(verdicts.drop("trust", "distrust")) == row_multiset(
        (page_id, *rest) for page_id, _, *rest in cases
    )


def test_empty_tables(table):
    assert filter_urls(table(PAGES), URL_RULES).isEmpty()
    assert (
        filter_urls(table(PAGES, (1, "http://a.test/", "")), [], blocked_words=[])
        .first()
        .verdict
        == "allow"
    )
