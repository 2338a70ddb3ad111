"""Build the host-level link graph, and propagate trust and distrust along its edges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    stack,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from keymend.llm.corpus import lower_ascii, text_or_empty
from keymend.operators.joins import lookup_join
from keymend.operators.skew import KeyProfiles
from keymend.sources.scratch import materialize
from keymend.sources.work_tables import WorkTables

# An article shorter than this may be identical on two hosts by chance.
MIN_ARTICLE_CHARACTERS = 200

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_RANK_TYPES = ("trust", "distrust")


def url_host(url_col: str) -> Column:
    """Extract the host (from the first ``://`` to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return lower_ascii(
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url_col: str) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2)


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build host edges (``source``, ``target``, ``weight``) from pages (``page_id``, ``url``, ``html``), weighted by
    how often the pages of one host cite another host.

    A page cites the hosts it links to. If it republishes an ``<article>``, it also cites the original host (lowest
    ``page_id``), because scrapers copy without linking. Pages without a host or without HTML produce no edges.
    """
    html = text_or_empty("html")
    article = substring_index(substring_index(html, "</article>", 1), "<article", -1)
    has_article = html.contains("<article") & (
        length(article) >= MIN_ARTICLE_CHARACTERS
    )
    parsed_pages = materialize(
        pages.select(
            "page_id",
            url_host("url").alias("source"),
            array_distinct(
                transform(
                    regexp_extract_all(html, lit(_LINKED_HOST_PATTERN)), lower_ascii
                )
            ).alias("linked"),
            when(has_article, xxhash64(article)).alias("article"),
        ).filter(col("source") != "")
    )
    articles = parsed_pages.filter(isnotnull("article"))
    original_host = F.min(struct("page_id", "source"))["source"].alias("target")
    republished = (
        articles.groupBy("article")
        .agg(original_host, count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    return (
        parsed_pages.select("source", explode("linked").alias("target"))
        .union(
            lookup_join(articles, materialize(republished), "article", "inner").select(
                "source", "target"
            )
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Run personalised PageRank from the trusted seeds, and on the reversed graph from the blocked seeds.

    A host gains trust when a trusted host cites it, and distrust when it cites a distrusted one. Rank that reaches
    a dangling node is redistributed to the seeds. Both ranks are updated in the same Spark job, and each iteration
    is written to the shared folder. Edges with a null or without a positive weight are ignored, and the weights of
    duplicate edges are summed.

    Args:
        edges: ``source``, ``target`` and ``weight``.
        seeds: ``host`` and ``trusted``, which is false for a blocked host.
        tolerance: the convergence threshold on the total change in rank.

    Returns:
        ``host``, ``trust`` and ``distrust`` for each host reached. Each rank sums to 1, or to 0 if it has no seeds.
    """
    transitions = _transition_probabilities(edges)
    key_profiles = KeyProfiles(transitions, ["side", "host"])
    seeds = seeds.dropna().select(
        when(col("trusted"), _RANK_TYPES[0]).otherwise(_RANK_TYPES[1]).alias("side"),
        "host",
    )
    work_tables = WorkTables(edges.sparkSession)
    state = work_tables.materialize(
        "0", seeds.distinct().withColumns({"is_seed": lit(True), "inflow": lit(0.0)})
    )
    seed_counts = dict(state.groupBy("side").count().collect())

    def compute_rank(restart_probability: float) -> Column:
        restart_per_seed = restart_probability / _value_for_rank_type(seed_counts)
        return damping * col("inflow") + when(
            col("is_seed"), restart_per_seed
        ).otherwise(0.0)

    totals: dict[str, float] = {}
    for iteration in range(1, max_iterations + 1 if seed_counts else 0):
        ranks = state.select(
            "side",
            "host",
            compute_rank(1.0 if iteration == 1 else 1 - damping).alias("rank"),
        )
        contributions = lookup_join(
            transitions, ranks, ["side", "host"], "inner", keys_from=key_profiles
        ).select(
            "side",
            col("next_host").alias("host"),
            (col("rank") * col("share")).alias("inflow"),
        )
        observation = Observation()
        next_state = (
            contributions.unionByName(
                state.select("side", "host", "is_seed", col("inflow").alias("earlier")),
                True,
            )
            .fillna({"inflow": 0.0, "earlier": 0.0, "is_seed": False})
            .groupBy("side", "host")
            .agg(
                F.max("is_seed").alias("is_seed"),
                F.sum("inflow").alias("inflow"),
                F.sum("earlier").alias("earlier"),
            )
            .observe(
                observation,
                expr("sum(abs(inflow - earlier)) AS change"),
                *_sum_by_rank_type(col("inflow"))
            )
        )
        state = work_tables.materialize(str(iteration), next_state)
        work_tables.release(str(iteration - 1))
        totals = observation.get
        if totals["change"] < tolerance:
            break
    # Redistributing dangling-node mass to the seeds only scales all ranks uniformly, so normalise once at the end.
    remaining_mass = 1 - damping + damping * _value_for_rank_type(totals)
    return state.groupBy("host").agg(
        *_sum_by_rank_type(compute_rank(1 - damping) / remaining_mass)
    )


def _value_for_rank_type(values: Mapping[str, float]) -> Column:
    """Look up the value for each row's rank type (``side``); null if there is none."""
    return coalesce(
        *(
            when(col("side") == rank_type, values.get(rank_type))
            for rank_type in _RANK_TYPES
        )
    ).cast("double")


def _sum_by_rank_type(value: Column) -> list[Column]:
    return [
        F.sum(when(col("side") == rank_type, value).otherwise(0.0)).alias(rank_type)
        for rank_type in _RANK_TYPES
    ]


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from ``host`` to ``next_host`` for each rank type (``side``)."""
    edges = edges.select("source", "target", "weight").dropna().filter("weight > 0")
    both_directions = stack(
        lit(2),
        lit(_RANK_TYPES[0]),
        "source",
        "target",
        lit(_RANK_TYPES[1]),
        "target",
        "source",
    )
    directed_edges = materialize(
        edges.select(both_directions.alias("side", "host", "next_host"), "weight")
    )
    totals = materialize(
        directed_edges.groupBy("side", "host").agg(F.sum("weight").alias("total"))
    )
    with_totals = lookup_join(directed_edges, totals, ["side", "host"])
    return materialize(
        with_totals.select(
            "side", "host", "next_host", (col("weight") / col("total")).alias("share")
        )
    )
