"""Tests for the repair plan: hand-computed results, edge cases, and comparison with a brute-force reference."""

import pytest

from keymend import RepairOptions, RepairPlan
from keymend.errors import AmbiguousMatchError, IntegrityError
from keymend.reports.health import count_unique_violations
from keymend.reports.preview import second_run_changes
from keymend.store import (
    APPS,
    CLASSES,
    COMPONENTS,
    CONTEXTS,
    ENTRIES,
    LINKS,
    SCHEMAS,
    STRINGS,
    UNIQUE_KEYS,
    VALUES,
)
from tests import row_by_row
from tests.stores import (
    NOON,
    random_dirty_store,
    small_store,
    store_with_unforeseen_collision,
    word,
)
from tests.support import row_multiset, store_multisets, create_df, collect_id_map

UNPAIRED_APP = {APPS: [(9, 0, 914, 1, 39)], ENTRIES: [(5, 9, 2, NOON, None)]}


@pytest.fixture
def plan_for(spark):
    def build_plan(store, options=None, **option_kwargs):
        tables = {
            name: create_df(spark, schema, store[name])
            for name, schema in SCHEMAS.items()
        }
        return RepairPlan(tables, options or RepairOptions(**option_kwargs))

    return build_plan


def collect_context_triples(plan) -> dict[int, tuple]:
    return {
        row[0]: row[1:]
        for row in row_multiset(
            plan.rewrite(CONTEXTS).result().select("id", *COMPONENTS)
        )
    }


def test_small_store_step_by_step(plan_for):
    store = small_store()
    plan = plan_for(store)

    assert collect_id_map(plan.dictionaries.class_map) == {21: 1}
    assert collect_id_map(plan.dictionaries.string_map) == {918: 37}
    assert collect_id_map(plan.value_map) == {
        878: 2,
        879: 3,
        881: 72,
        883: 73,
        884: 5,
        885: 74,
        913: 81,
        914: 82,
        916: 86,
    }
    assert row_multiset(plan.plain_dictionaries.value_moves) == {(920, 21, 1, 919): 1}
    assert row_multiset(plan.contested_contexts) == {(81, 86, 3, 2, 1, 1, 38): 1}
    assert collect_id_map(plan.app_map) == {5: 2, 6: 3, 7: 1, 8: 4}
    assert collect_context_triples(plan) == {
        38: (81, 86, 3),
        71: (81, 86, 879),
        72: (81, 920, 3),
        73: (914, 916, 879),
    }

    repaired = store_multisets(plan.repaired())
    assert repaired[CLASSES] == row_multiset(
        row for row in store[CLASSES] if row[0] != 21
    )
    assert repaired[STRINGS] == row_multiset(
        [*store[STRINGS][:-1], word(919, "NewUser")]
    )
    assert repaired[VALUES] == row_multiset(
        [*(row for row in store[VALUES] if row[1] != 21), (920, 1, 3, 919)]
    )
    assert repaired[LINKS] == row_multiset(
        [(49, 0, 2, 82), (685, 0, 2, 82), (685, 1, 81, 920)]
    )
    assert repaired[APPS] == row_multiset(store[APPS][:4])
    assert sorted(row[:3] for row in repaired[ENTRIES]) == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 1, 920),
        (4, 3, None),
    ]


@pytest.mark.parametrize("seed, null_share", [(1, 0.0), (2, 0.05), (3, 0.3)])
def test_repair_matches_reference_on_random_stores(plan_for, seed, null_share):
    store = random_dirty_store(seed, null_share)
    assert store_multisets(plan_for(store).repaired()) == store_multisets(
        row_by_row.repair(store)[0]
    )


def test_repair_matches_reference_with_broadcast_disabled(plan_for, shuffled):
    store = random_dirty_store(4)
    assert store_multisets(plan_for(store).repaired()) == store_multisets(
        row_by_row.repair(store)[0]
    )


def test_class_map_skips_intermediate_duplicates_and_null_names(plan_for):
    extra_classes = [
        word(22, "java.lang.Long"),
        word(42, "java.lang.Long"),
        (50, None, "A", 0),
        (51, None, "A", 0),
    ]
    assert collect_id_map(
        plan_for(small_store(prop_class=extra_classes)).dictionaries.class_map
    ) == {21: 1, 42: 2}


def test_duplicate_null_string_prevents_all_lowercasing(plan_for):
    store = small_store(prop_string_value=[(950, None, "A", 0), (951, None, "A", 0)])
    assert row_multiset(plan_for(store).rewrite(STRINGS).result()) == row_multiset(
        store[STRINGS]
    )


@pytest.mark.parametrize(
    "doubt", [(91, 1, 3, None), (91, None, 3, 919), (91, None, None, None)]
)
def test_null_in_key_blocks_remapping_of_possible_matches(plan_for, doubt):
    dictionaries = plan_for(small_store(prop_value=[doubt])).plain_dictionaries
    assert not row_multiset(dictionaries.value_moves)
    assert row_multiset(dictionaries.stranded_values) == {(920, 21, 1, 919): 1}


def test_custom_string_class_without_duplicates_still_has_values_remapped(plan_for):
    values_df = (
        plan_for(small_store(), string_class="java.lang.Long").rewrite(VALUES).result()
    )
    assert row_multiset(values_df.filter("id IN (90, 913)")) == row_multiset(
        [(90, 2, 1, 37), (913, 1, 3, 918)]
    )


def test_blocked_triple_also_blocks_partially_mapped_contexts_and_null_matches(
    plan_for,
):
    extra_contexts = [
        (76, 0, 913, 86, 3, 688),
        (77, 0, 913, None, 879, 689),
        (78, 0, 914, None, 879, 690),
    ]
    repaired = collect_context_triples(
        plan_for(small_store(prop_unique_ctx=extra_contexts))
    )
    assert [repaired[76], repaired[77], repaired[78]] == [
        (913, 86, 3),
        (81, None, 879),
        (82, None, 3),
    ]


@pytest.mark.parametrize(
    "collisions, n_violations", [("block", 1), ("block_partial", 0), ("merge", 0)]
)
def test_partial_collision_violates_unique_key_unless_blocked_or_merged(
    plan_for, collisions, n_violations
):
    plan = plan_for(store_with_unforeseen_collision(), collisions=collisions)
    assert count_unique_violations(plan.repaired(UNIQUE_KEYS)) == {
        VALUES: 0,
        CONTEXTS: n_violations,
    }


def test_dangling_contexts_cascade_delete_or_raise(plan_for):
    assert collect_context_triples(
        plan_for(small_store(), on_dangling="cascade")
    ).keys() == {38, 72}
    with pytest.raises(IntegrityError, match="context 7[13]"):
        plan_for(small_store(), on_dangling="error").rewrite(CONTEXTS)


@pytest.mark.parametrize(
    "apps, app_rows, entry_app",
    [("delete", [], None), ("keep_unpaired", [(9, 0, 82, 1, 39)], 9)],
)
def test_unmatched_app_is_deleted_or_kept_as_configured(
    plan_for, apps, app_rows, entry_app
):
    repaired = plan_for(small_store(**UNPAIRED_APP), apps=apps).repaired(
        [APPS, ENTRIES]
    )
    assert row_multiset(repaired[APPS].filter("id = 9")) == row_multiset(app_rows)
    assert repaired[ENTRIES].filter("id = 5").first().audit_app_id == entry_app


def test_ambiguous_app_name_raises_only_in_strict_mode(plan_for):
    store = small_store(audit_app=[(10, 0, 72, 1, 40)])
    assert collect_id_map(plan_for(store).app_map)[5] == 2
    with pytest.raises(AmbiguousMatchError):
        plan_for(store, strict=True).rewrite(APPS)


def test_second_run_of_default_repair_merges_next_duplicate(plan_for):
    store = random_dirty_store(6)
    first_run, _ = row_by_row.repair(store)
    second_run, _ = row_by_row.repair(first_run)

    def count_expected_changes(name):
        if name in (LINKS, ENTRIES):
            n_updated = sum(
                old != new
                for old, new in zip(first_run[name], second_run[name], strict=True)
            )
        else:
            n_updated = len(set(second_run[name]) - set(first_run[name]))
        return (
            name,
            len(first_run[name]),
            n_updated,
            len(first_run[name]) - len(second_run[name]),
        )

    assert len(second_run[VALUES]) < len(first_run[VALUES])
    assert row_multiset(second_run_changes(plan_for(store))) == row_multiset(
        map(count_expected_changes, SCHEMAS)
    )
