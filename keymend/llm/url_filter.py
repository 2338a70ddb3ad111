"""Allow or block pages using explicit URL rules, falling back to host reputation in the link graph."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    length,
    lit,
    size,
    split,
    startswith,
    struct,
    transform,
    when,
)

from keymend.llm.link_graph import build_host_edges, propagate_trust, url_host, url_path
from keymend.operators.joins import lookup_join
from keymend.operators.stacking import create_report_df
from keymend.sources.scratch import materialize

# Hostname keywords that mark a host as a distrust seed.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")


class Rule(NamedTuple):
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    margin: float = 1.0,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    The longest matching rule applies, and block rules win ties. If no rule matches, host reputation is used.
    A host is a distrust seed if its name contains a word in ``blocked_words`` or the rules block most of its pages,
    and a trust seed if they allow most. Distrust seeds are blocked, as is any host whose distrust exceeds its trust
    by at least ``margin``. Both scores are scaled to a mean of 1 across hosts.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows and rows with a
    null id are each classified. Empty input returns no rows.

    Args:
        edges: the graph for `propagate_trust`; defaults to `build_host_edges` applied to ``pages``.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (the matched rule's host and path, or null), ``verdict``, and the
        host's ``trust`` and ``distrust``.
    """
    urls = materialize(
        pages.select(
            "page_id", url_host("url").alias("host"), url_path("url").alias("path")
        )
    )
    rule_results = materialize(_apply_rules(urls, rules))
    hosts = materialize(
        rule_results.groupBy("host").agg(_seed_label(blocked_words).alias("trusted"))
    )
    ranks = propagate_trust(build_host_edges(pages) if edges is None else edges, hosts)

    n_hosts = hosts.count()
    scaled_scores = {
        column: coalesce(column, lit(0.0)) * n_hosts for column in ("trust", "distrust")
    }
    host_scores = materialize(
        hosts.join(ranks, "host", "left").withColumns(scaled_scores)
    )
    is_blocked = ~col("trusted") | (col("distrust") - col("trust") >= margin)
    verdict = coalesce("verdict", when(is_blocked, "block").otherwise("allow")).alias(
        "verdict"
    )
    return lookup_join(rule_results, host_scores, "host").select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def _apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``. Rules are looked up once per distinct host."""
    rules_df = create_report_df(
        urls.sparkSession,
        map(Rule._asdict, rules),
        "verdict string, host string, path string",
    )
    name = concat("host", "path")
    ranked_rule = struct(
        length(name).alias("length"), "verdict", name.alias("rule"), "path"
    ).alias("ranked")
    host_parts = split("host", r"\.")
    domains = transform(
        host_parts,
        lambda _, i: array_join(F.slice(host_parts, i + 1, size(host_parts)), "."),
    )
    rules_by_host = (
        urls.select("host")
        .distinct()
        .withColumn("domain", explode(domains))
        .join(rules_df.select(col("host").alias("domain"), ranked_rule), "domain")
        .groupBy("host")
        .agg(collect_list("ranked").alias("rules"))
    )
    best_match = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["path"]))
    )
    return lookup_join(urls, materialize(rules_by_host), "host").select(
        *urls.columns,
        best_match["rule"].alias("rule"),
        best_match["verdict"].alias("verdict")
    )


def _seed_label(blocked_words: Sequence[str]) -> Column:
    """Aggregate a host's pages into a label: true for a trust seed, false for a distrust seed, otherwise null."""

    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*blocked_words)
    )
    return when(has_blocked_word | is_majority("block"), False).when(
        is_majority("allow"), True
    )
