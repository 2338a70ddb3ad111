"""Suggest redirects between accounts whose names are spelling variants of the same person's name.

Naming conventions differ between organisations, so the matching model is learned from the redirects that
administrators have already created:

1. Words that redirects usually add or drop, such as an email domain, are treated as stop words and ignored.
2. Each of the `RULES` assigns every name a match key, and names that share a key are treated as one person.
   A rule's precision is measured on the names in existing redirects: it is the confirmed fraction of the
   merges it adds over the previous rule. Rules are accepted in order while they exceed the precision threshold.
3. Names are grouped by the last accepted rule, and each undecided name is mapped to its group's canonical name.

Matching only groups names by key and counts them. There is no pairwise comparison, so cost is linear in group size.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    inline,
    least,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from keymend.functions.names import abbreviations, name_digits, name_words
from keymend.operators.graphs import connected_groups
from keymend.operators.joins import lookup_columns, lookup_join
from keymend.operators.membership import keep_in
from keymend.reports.values import describe_values
from keymend.sources.scratch import materialize, materialize_if_large
from keymend.store import ENTRIES, STRING_CLASS, VALUES, Tables

# Ordered from strictest to loosest; each rule matches everything the previous one does.
RULES = (
    "same_words",  # ignoring case, punctuation and stop words
    "any_word_order",
    "initial_for_word",  # only when exactly one full name matches the abbreviation
    "any_number",
)

# Minimum number of distinct names containing a stop word, both absolute and as a fraction of the redirect count.
MIN_STOP_WORD_NAMES = 4
MIN_STOP_WORD_FRACTION = 0.02
# Minimum fraction of a stop word's occurrences that appear on only one side of a redirect.
MIN_ONE_SIDED_FRACTION = 0.7


@dataclass(frozen=True)
class NameMatchingModel:
    """The stop words (``decorations``) and the estimated precision of each accepted rule, learned from redirects."""

    decorations: list[str]
    precision: dict[str, float]


@dataclass(frozen=True)
class MergeSuggestions:
    """``rows`` has ``from_id``, ``to_id``, ``from_name``, ``to_name``, ``rule`` and ``confidence``.

    It is a flat id map, and appending it to the redirects neither overrides an existing decision nor creates a cycle.
    """

    rows: DataFrame
    model: NameMatchingModel


def suggest_merges(
    tables: Tables,
    redirects: DataFrame,
    min_precision: float = 0.5,
    string_class: str = STRING_CLASS,
) -> MergeSuggestions:
    """Fit a name matching model on ``redirects`` and suggest new redirects for the accounts in the audit log.

    Existing redirects are incomplete, so a rule's measured precision tends to underestimate its true precision.
    """
    accounts = materialize(_get_accounts(tables, redirects, string_class))
    names = accounts.groupBy("name").agg(
        F.min("id").alias("name_id"),
        F.sum("n_entries").alias("n_entries"),
        *(
            bool_or(flag).alias(flag)
            for flag in ("is_decided", "is_given_up", "is_target")
        ),
    )
    training_pairs = materialize(_build_training_pairs(redirects, accounts))
    stop_words = _learn_stop_words(training_pairs)
    keyed_names = materialize(_with_rule_keys(names, stop_words))
    merge_counts = _count_merges_by_rule(
        keyed_names, _cluster_known_names(training_pairs, keyed_names)
    )
    model = NameMatchingModel(stop_words, _accept_rules(merge_counts, min_precision))
    return MergeSuggestions(_propose_merges(accounts, keyed_names, model), model)


def _get_accounts(tables: Tables, redirects: DataFrame, string_class: str) -> DataFrame:
    """Return each account id in the audit log or redirects, with its name, entry count and redirect status flags."""
    account_refs = (
        tables[ENTRIES]
        .selectExpr("audit_user_id", "1", "false", "false", "false")
        .union(
            redirects.selectExpr(
                "from_id", "0", "true", "from_id IS DISTINCT FROM to_id", "false"
            )
        )
        .union(redirects.selectExpr("to_id", "0", "false", "false", "true"))
        .toDF("id", "n_entries", "is_decided", "is_given_up", "is_target")
    )
    accounts = materialize_if_large(
        account_refs.groupBy("id").agg(
            F.sum("n_entries").alias("n_entries"),
            *(bool_or(flag).alias(flag) for flag in account_refs.columns[2:]),
        )
    )
    values = materialize_if_large(keep_in(tables[VALUES], accounts, "id"))
    return (
        describe_values(tables, string_class, values)
        .selectExpr("id", "text AS name")
        .dropna()
        .join(accounts, "id")
    )


def _build_training_pairs(redirects: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct (source, target) name pairs of the redirects, excluding identical names."""
    pairs = lookup_columns(
        redirects, accounts, "id", "name", {"from_id": "from_name", "to_id": "to_name"}
    )
    return (
        pairs.filter(col("from_name") != col("to_name"))
        .select("from_name", "to_name")
        .distinct()
    )


def _learn_stop_words(training_pairs: DataFrame) -> list[str]:
    """Find frequent words that usually appear on only one side of a pair. The frequency cutoff keeps the list small."""
    symmetric_pairs = training_pairs.union(
        training_pairs.select("to_name", "from_name")
    ).toDF("name", "other")
    is_one_sided = ~array_contains("other_words", col("word"))
    min_names = max(
        MIN_STOP_WORD_NAMES, MIN_STOP_WORD_FRACTION * training_pairs.count()
    )
    stop_words = (
        symmetric_pairs.withColumn("other_words", name_words("other"))
        .withColumn("word", explode(name_words("name")))
        .filter(length("word") > 1)
        .groupBy("word")
        .agg(
            count_distinct("name").alias("n_names"),
            avg(is_one_sided.cast("int")).alias("one_sided"),
        )
        .filter(
            (col("n_names") >= min_names) & (col("one_sided") >= MIN_ONE_SIDED_FRACTION)
        )
    )
    return sorted(row.word for row in stop_words.collect())


def _with_rule_keys(names: DataFrame, stop_words: list[str]) -> DataFrame:
    """Add one match key column per rule, dropping names with no words left after stop word removal."""
    parsed = materialize(
        names.withColumn(
            "words", F.filter(name_words("name"), lambda word: ~word.isin(stop_words))
        )
        .filter(size("words") > 0)
        .withColumns(
            {
                "sorted": array_join(sort_array("words"), " "),
                "letters": array_join("words", ""),
            }
        )
    )
    expansions = (
        parsed.select(explode(abbreviations(col("words"))).alias("letters"), "sorted")
        .groupBy("letters")
        .agg(F.min("sorted").alias("written_out"), F.max("sorted").alias("last"))
        .filter(col("written_out") == col("last"))
        .drop("last")
    )
    digits = name_digits("name")
    full_name = coalesce("written_out", "sorted")
    keys = [
        *(concat_ws(" ", words, digits) for words in ("words", "sorted", full_name)),
        full_name,
    ]
    return lookup_join(parsed, expansions, "letters").select(
        *names.columns,
        *(key.alias(rule) for rule, key in zip(RULES, keys, strict=True)),
    )


def _cluster_known_names(
    training_pairs: DataFrame, keyed_names: DataFrame
) -> DataFrame:
    """Map each ``name_id`` in the training pairs to ``person``, the id of its connected component."""
    edges = lookup_columns(
        training_pairs,
        keyed_names,
        "name",
        "name_id",
        {"from_name": "from_id", "to_name": "to_id"},
    )
    clusters = connected_groups(edges, "from_id", "to_id")
    return clusters.union(clusters.select("before_id", "before_id").distinct()).toDF(
        "name_id", "person"
    )


def _count_merges_by_rule(
    keyed_names: DataFrame, clusters: DataFrame
) -> dict[str, tuple[int, int]]:
    """Count the merges each rule adds among the labelled names, and how many of them are confirmed.

    A rule that combines n groups from the previous rule makes n - 1 merges. A person with names in
    k of those groups confirms k - 1 of them.
    """
    rule_assignments = [
        struct(
            lit(rule).alias("rule"),
            col(rule).alias("key"),
            col(previous_rule).alias("part"),
        )
        for previous_rule, rule in pairwise(["name", *RULES])
    ]
    n_merges = count_distinct("part") - 1
    n_confirmed = count_distinct("part", "person") - count_distinct("person")
    counts = (
        keyed_names.join(clusters, "name_id")
        .select("person", inline(array(*rule_assignments)))
        .groupBy("rule", "key")
        .agg(
            n_merges.alias("n_merges"),
            least(n_confirmed, n_merges).alias("n_confirmed"),
        )
        .groupBy("rule")
        .sum("n_merges", "n_confirmed")
    )
    return {rule: (merges, confirmed) for rule, merges, confirmed in counts.collect()}


def _accept_rules(
    merge_counts: dict[str, tuple[int, int]], min_precision: float
) -> dict[str, float]:
    """Accept rules with observed merges until one fails the precision threshold, as looser rules inherit its errors."""
    accepted = {}
    for rule in RULES:
        n_merges, n_confirmed = merge_counts.get(rule, (0, 0))
        if n_merges:
            # Laplace smoothing avoids overconfident estimates from small samples.
            precision = (n_confirmed + 1) / (n_merges + 2)
            if precision <= min_precision:
                break
            accepted[rule] = precision
    return accepted


def _propose_merges(
    accounts: DataFrame, keyed_names: DataFrame, model: NameMatchingModel
) -> DataFrame:
    loosest_rule = next(reversed(model.precision), RULES[0])
    active_names = keyed_names.filter(~col("is_given_up"))
    priority = struct("is_target", "n_entries", bitwise_not("name_id"))
    candidate = struct("name", "name_id", *RULES)
    survivors = active_names.groupBy(loosest_rule).agg(
        max_by(candidate, priority).alias("to")
    )
    rule, confidence = _first_matching_rule(model)
    proposals = (
        lookup_join(active_names.filter(~col("is_decided")), survivors, loosest_rule)
        .filter(col("name_id") != col("to.name_id"))
        .select("name", "to.name_id", "to.name", rule, confidence)
        .toDF("from_name", "to_id", "to_name", "rule", "confidence")
        .dropna(subset="rule")
    )
    account_ids = accounts.selectExpr("id AS from_id", "name AS from_name")
    return lookup_join(
        account_ids, materialize(proposals), "from_name", "inner"
    ).select("from_id", "to_id", "from_name", "to_name", "rule", "confidence")


def _first_matching_rule(model: NameMatchingModel) -> tuple[Column, Column]:
    """Return columns for the strictest accepted rule that matches a name to its survivor, and that rule's precision."""
    rule = lit(None).cast("string")
    confidence = lit(None).cast("double")
    for name, precision in reversed(model.precision.items()):
        is_match = col(name) == col(f"to.{name}")
        rule = when(is_match, name).otherwise(rule)
        confidence = when(is_match, precision).otherwise(confidence)
    return rule, confidence
