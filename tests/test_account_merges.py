"""Evaluate suggested redirects on held-out people and redirects. All names are synthetic."""

import random
import re
from collections import Counter
from itertools import chain
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keymend.functions.names import name_words
from keymend.queries.folder import open_store, read_table
from keymend.reports.account_merges import suggest_merges
from keymend.store import (
    CLASSES,
    ENTRIES,
    REDIRECT_SCHEMA,
    REDIRECTS,
    SCHEMAS,
    STRING_CLASS,
    STRINGS,
    VALUES,
)
from tests.stores import NOON, word
from tests.support import create_df, read_store


def run_suggest_merges(spark, names, redirects):
    """Run ``suggest_merges`` on a store where account ``i`` has the name ``names[i]`` and one audit entry."""
    store = {
        CLASSES: [word(1, STRING_CLASS)],
        STRINGS: [(i, name, None, None) for i, name in enumerate(names)],
        VALUES: [(i, 1, 3, i) for i in range(len(names))],
        ENTRIES: [
            (i, 1, user_id, NOON, None)
            for i, user_id in enumerate([*range(len(names)), None, 10**9])
        ],
    }
    tables = {
        name: create_df(spark, SCHEMAS[name], rows) for name, rows in store.items()
    }
    return suggest_merges(
        tables, create_df(spark, REDIRECT_SCHEMA, [(*pair, NOON) for pair in redirects])
    )


@pytest.mark.parametrize(
    "name, words",
    [
        ("JDoe2", ["j", "doe"]),
        ("DOE_JANE", ["doe", "jane"]),
        ("élan.Žak@a.b", ["élan", "žak", "a", "b"]),
        ("42", []),
    ],
)
def test_name_words(spark, name, words):
    assert spark.range(1).select(name_words(lit(name))).first()[0] == words


def test_learned_naming_conventions_generalize_to_holdout_people(spark):
    rng = random.Random(0)
    names, owners, redirects = [], [], []
    for person_id in range(60):
        first, last = (
            "".join(rng.choices("abcdefghiklmnop", k=length)).title()
            for length in (4, 7)
        )
        # In this dataset, a numeric suffix denotes a different person with the same name.
        for suffix in ("", "2"):
            variants = [
                f"{first}.{last}",
                f"{last}_{first}-guest",
                f"{first[0]}{last}".lower(),
            ]
            if person_id % 2:
                redirects += [
                    (len(names) + 1, len(names)),
                    (len(names) + 2, len(names)),
                ]
            names += [variant + suffix for variant in variants]
            owners += [(person_id, suffix)] * 3
    unresolvable_names = ["Jan.Smith", "Joe.Smith", "JSmith", "", "123", None]
    catch_all_id = len(names) + len(unresolvable_names)
    redirects += [
        (0, 0),
        (10**8, None),
        *((source, catch_all_id) for source, _ in redirects[::4]),
    ]

    suggestions = run_suggest_merges(
        spark, [*names, *unresolvable_names, "formerStaff"], redirects
    )

    rows = suggestions.rows.collect()
    assert suggestions.model.decorations == ["guest"]
    assert (
        "initial_for_word" in suggestions.model.precision
        and "any_number" not in suggestions.model.precision
    )
    assert all(owners[row.from_id] == owners[row.to_id] for row in rows)
    assert len(rows) == len({row.from_id for row in rows}) == 30 * 2 * 2
    assert not {row.from_id for row in rows} & (
        {row.to_id for row in rows} | {source for source, _ in redirects}
    )


def test_no_suggestions_without_training_redirects(spark):
    assert run_suggest_merges(spark, ["Ann.Lee", "ann.lee"], []).rows.isEmpty()


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        component = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(component, component))
    return components


def read_value_names(store_dir):
    store = read_store(store_dir)
    text_by_id = {row[0]: row[1] for row in store[STRINGS]}
    return {row[0]: text_by_id.get(row[3]) for row in store[VALUES]}


def name_pairs(redirects, names):
    pairs = (
        (names.get(row.from_id), names.get(row.to_id)) for row in redirects.collect()
    )
    return [pair for pair in pairs if None not in pair]


def test_recall_on_holdout_redirects_in_sample_store(spark, data_root):
    store_dir = str(data_root / "sf0.01")
    names = read_value_names(store_dir)
    redirects = read_table(spark, store_dir, REDIRECTS)
    is_holdout = F.crc32(col("from_id").cast("string")) % 5 == 0

    suggestions = suggest_merges(
        open_store(spark, store_dir), redirects.filter(~is_holdout)
    ).rows

    train_pairs = name_pairs(redirects.filter(~is_holdout), names)
    before = reference_connected_components(train_pairs)
    after = reference_connected_components(train_pairs + name_pairs(suggestions, names))
    disconnected_pairs = [
        (a, b)
        for a, b in name_pairs(redirects.filter(is_holdout), names)
        if b not in before.get(a, {a})
    ]
    assert len(disconnected_pairs) > 50
    assert sum(b in after.get(a, {a}) for a, b in disconnected_pairs) > 0.85 * len(
        disconnected_pairs
    )


def test_precision_on_holdout_people_in_sample_store(spark, data_root):
    store_dir = str(data_root / "sf0.1")
    names = read_value_names(store_dir)
    redirects = read_table(spark, store_dir, REDIRECTS)
    pairs = set(name_pairs(redirects, names))
    # A person is a connected component of names in the redirect graph, excluding the catch-all account.
    # Redirect chains have gaps, so also connect names with the same word and number tokens.
    [(catch_all_name, _)] = Counter(target for _, target in pairs).most_common(1)
    pairs = [pair for pair in pairs if catch_all_name not in pair]
    tokens_by_name = {
        name: set(re.findall(r"[a-z]+|\d+", name.lower())) - {"mail", "example", "ext"}
        for name in chain(*pairs)
    }
    token_edges = [
        (name, " ".join(sorted(tokens))) for name, tokens in tokens_by_name.items()
    ]
    person_by_name = {
        name: min(component)
        for name, component in reference_connected_components(
            pairs + token_edges
        ).items()
    }
    holdout_names = {
        name for name in person_by_name if crc32(person_by_name[name].encode()) % 3 == 0
    }
    train_rows = [
        row
        for row in redirects.collect()
        if not {names.get(row.from_id), names.get(row.to_id)} & holdout_names
    ]

    suggestions = suggest_merges(
        open_store(spark, store_dir), create_df(spark, REDIRECT_SCHEMA, train_rows)
    ).rows.collect()

    # Evaluate only the rules that the ground-truth definition of a person doesn't already assume.
    for rule in ("initial_for_word", "any_number"):
        eval_rows = [
            row
            for row in suggestions
            if row.rule == rule
            and row.from_name in holdout_names
            and row.to_name in person_by_name
        ]
        precision = sum(
            person_by_name[row.from_name] == person_by_name[row.to_name]
            for row in eval_rows
        ) / len(eval_rows)
        assert len(eval_rows) > 300 and precision > 0.85, rule
