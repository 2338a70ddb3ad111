"""Dry-run reports of a repair's changes, per step and per row."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from keymend.concurrency import run_concurrently
from keymend.functions.conditions import any_of
from keymend.operators.composite import filter_full_conflicts, survivor
from keymend.operators.diff import keyed_diff
from keymend.operators.integrity import unique_violations
from keymend.operators.membership import keep_in
from keymend.operators.rewrite import Rewrite
from keymend.operators.stacking import union_with_label, aggregate_counts, union_all
from keymend.plans.repair import RepairPlan
from keymend.sources.scratch import materialize_all
from keymend.store import (
    APPS,
    CLASSES,
    COMPONENTS,
    CONTEXTS,
    ENTRIES,
    LINKS,
    STRINGS,
    VALUES,
)

KEYED_TABLES = (CLASSES, STRINGS, VALUES, CONTEXTS, APPS)


class Step(NamedTuple):
    action: str
    purpose: str


# The plain repair as the equivalent sequence of SQL statements.
STEPS = {
    1: Step("create", "pair the copied classes"),
    2: Step("create", "pair the copied strings"),
    3: Step("update", "lower-case the keys of strings without a copy"),
    4: Step("update", "point the newest string class at original strings"),
    5: Step("create", "pair the values that merge"),
    6: Step("create", "list the values that can move"),
    7: Step("update", "move them to the original class"),
    8: Step("create", "map the contexts' components"),
    9: Step("create", "pair the colliding contexts"),
    10: Step("update", "repoint the first component"),
    11: Step("update", "repoint the second component"),
    12: Step("update", "repoint the third component"),
    13: Step("update", "repoint the links' keys"),
    14: Step("update", "repoint the links' values"),
    15: Step("create", "pair the copied apps"),
    16: Step("update", "repoint the entries' apps"),
    17: Step("update", "repoint the entries' users"),
    18: Step("delete", "delete the copied classes"),
    19: Step("delete", "delete the copied apps"),
    20: Step("delete", "delete the merged values"),
}


def count_rows_by_step(plan: RepairPlan) -> DataFrame:
    """Return ``step_no``, ``action`` and the affected row count ``n_rows`` for each of the plain repair's `STEPS`."""
    rewrites = plan.narrow_rewrites()
    n_rows = count("*")

    def count_changes(
        table: str,
        columns: Mapping[int, str],
        extra: Mapping[int, Column] | None = None,
    ) -> DataFrame:
        counts = {
            step: count_if(rewrites[table].changed(column))
            for step, column in columns.items()
        }
        return aggregate_counts(rewrites[table].rows, {**counts, **(extra or {})})

    counts = union_all(
        [
            aggregate_counts(plan.plain_dictionaries.class_map, {1: n_rows}),
            aggregate_counts(plan.plain_dictionaries.string_map, {2: n_rows}),
            aggregate_counts(plan.value_map, {5: n_rows}),
            aggregate_counts(plan.plain_dictionaries.value_moves, {6: n_rows}),
            aggregate_counts(
                plan.contested_contexts,
                {9: F.sum(col("n_fully_mapped") * col("n_holders"))},
            ),
            aggregate_counts(plan.app_map, {15: n_rows}),
            count_changes(STRINGS, {3: "string_end_lower"}),
            count_changes(
                VALUES,
                {4: "long_value", 7: "actual_type_id"},
                {20: count_if(rewrites[VALUES].deleted)},
            ),
            count_changes(CONTEXTS, dict(enumerate(COMPONENTS, start=10)), {8: n_rows}),
            count_changes(LINKS, {13: "key_prop_id", 14: "value_prop_id"}),
            count_changes(ENTRIES, {16: "audit_app_id", 17: "audit_user_id"}),
            count_changes(CLASSES, {}, {18: count_if(rewrites[CLASSES].deleted)}),
            count_changes(APPS, {}, {19: count_if(rewrites[APPS].deleted)}),
        ]
    )
    action = element_at(lit([step.action for step in STEPS.values()]), col("label"))
    return counts.select(
        col("label").alias("step_no"), action.alias("action"), col("n").alias("n_rows")
    )


def count_hazards(plan: RepairPlan) -> DataFrame:
    """Return the count ``n`` of each ``hazard`` that blocks the plain repair or makes it skip rows or lose history.

    * ``middle_class``, ``middle_string``: duplicates that remain because they are neither the oldest nor the newest.
    * ``null_text_pair``: duplicate strings with null text; a single one disables all lower-casing.
    * ``stranded_value``: values whose class is deleted but that are neither merged nor moved.
    * ``colliding_context``: contexts that are only partially rewritten.
    * ``partial_collision``: collisions that the repair doesn't detect, which may violate the unique key.
    * ``context_without_bundle``: contexts that are skipped entirely.
    * ``shared_bundle``: contexts that aren't uniquely identified by their bundle and a mapped component.
    * ``unpaired_app``, ``orphaned_entry``: apps deleted without a replacement, and the entries that reference them.
    * ``ambiguous_app_name``: names shared by multiple apps.
    """
    dictionaries = plan.plain_dictionaries
    orphaned_values, conflicts, app_map = run_concurrently(
        plan.spark,
        lambda: dictionaries.stranded_values,
        lambda: plan.contested_contexts,
        lambda: plan.app_map,
    )
    unpaired_apps = app_map.filter(isnull("before_id"))
    orphaned_entries = keep_in(
        plan.tables[ENTRIES], unpaired_apps, {"audit_app_id": "after_id"}
    )
    n_rows = count("*")
    n_middle = F.sum(col("n_rows") - 2)
    n_partly_mapped = col("n_sharing") - col("n_holders") - col("n_fully_mapped")
    is_skipped = isnull("prop1_id") & any_of(
        isnotnull(survivor(column)) for column in COMPONENTS
    )
    is_null_text = isnull("string_value")
    return union_all(
        [
            aggregate_counts(dictionaries.class_map, {"middle_class": n_middle}),
            aggregate_counts(
                dictionaries.string_map,
                {"middle_string": n_middle, "null_text_pair": count_if(is_null_text)},
            ),
            aggregate_counts(orphaned_values, {"stranded_value": n_rows}),
            aggregate_counts(
                filter_full_conflicts(conflicts),
                {"colliding_context": F.sum("n_fully_mapped")},
            ),
            aggregate_counts(conflicts, {"partial_collision": F.sum(n_partly_mapped)}),
            aggregate_counts(
                plan.context_map, {"context_without_bundle": count_if(is_skipped)}
            ),
            aggregate_counts(
                _contexts_sharing_a_bundle(plan.context_map), {"shared_bundle": n_rows}
            ),
            aggregate_counts(unpaired_apps, {"unpaired_app": n_rows}),
            aggregate_counts(orphaned_entries, {"orphaned_entry": n_rows}),
            aggregate_counts(
                unique_violations(plan.tables[APPS], "app_name_id"),
                {"ambiguous_app_name": n_rows},
            ),
        ]
    ).toDF("hazard", "n")


def _contexts_sharing_a_bundle(context_map: DataFrame) -> DataFrame:
    mapped = array(
        *(when(isnotnull(survivor(column)), col(column)) for column in COMPONENTS)
    )
    components = context_map.select(
        "id", "prop1_id", posexplode(mapped).alias("position", "component")
    ).dropna()
    key = ["prop1_id", "position", "component"]
    return (
        keep_in(components, unique_violations(components, key), key)
        .select("id")
        .distinct()
    )


def unique_violations_by_step(plan: RepairPlan) -> DataFrame:
    """List the unique constraint violations after each statement of the plain repair that rewrites a key.

    The repair itself validates only the ``final`` stage. Violations limited to earlier stages are harmless here,
    but would make the same statements fail in a database.
    """
    values, contexts = plan.rewrites([VALUES, CONTEXTS]).values()
    old_class = col("actual_type_id")
    new_class = values.new("actual_type_id")
    payload = values.new("long_value")
    value_keys = {
        "input": [old_class, col("long_value")],
        "repointed": [old_class, payload],
        "moved": [new_class, payload],
        "final": [when(~values.deleted, new_class), payload],
    }
    context_keys = {
        stage: [
            *map(contexts.new, COMPONENTS[:n_rewritten]),
            *map(col, COMPONENTS[n_rewritten:]),
        ]
        for n_rewritten, stage in enumerate(
            ["input", "component_1", "component_2", "final"]
        )
    }
    return union_with_label(
        {
            VALUES: _violations_by_stage(values, value_keys).withColumn(
                "key3", lit(None).cast("long")
            ),
            CONTEXTS: _violations_by_stage(contexts, context_keys),
        }
    ).select(
        "table_name", "stage", "first_id", "last_id", "key1", "key2", "key3", "n_rows"
    )


def _violations_by_stage(
    rewrite: Rewrite, keys_by_stage: Mapping[str, Sequence[Column]]
) -> DataFrame:
    stages = [
        struct(
            lit(stage).alias("stage"),
            *(part.alias(f"key{n}") for n, part in enumerate(key, start=1)),
        )
        for stage, key in keys_by_stage.items()
    ]
    stage_keys = rewrite.rows.select("id", inline(array(*stages)))
    return unique_violations(stage_keys, stage_keys.columns[1:], "id")


def change_log(plan: RepairPlan) -> DataFrame:
    """Return the `keyed_diff` of each keyed table, comparing only the rows affected by the repair."""
    affected = {
        name: rewrite.touched() for name, rewrite in plan.rewrites(KEYED_TABLES).items()
    }
    return union_with_label(
        {
            name: keyed_diff(rewrite.original(), rewrite.result(), "id")
            for name, rewrite in affected.items()
        }
    )


def change_counts(plan: RepairPlan) -> DataFrame:
    """Count the input, updated and deleted rows per table."""
    return union_with_label(
        {name: rewrite.counts() for name, rewrite in plan.narrow_rewrites().items()}
    )


def second_run_changes(plan: RepairPlan) -> DataFrame:
    """Return the `change_counts` of rerunning the repair on its output, where a middle duplicate is now the newest."""
    repaired = {
        name: rewrite.result() for name, rewrite in plan.narrow_rewrites().items()
    }
    return change_counts(RepairPlan(materialize_all(repaired), plan.options))
