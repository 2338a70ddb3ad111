"""Queries that return individual tables after a repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from keymend.functions.conditions import or_zero
from keymend.jobs.repair import write_some_tables
from keymend.plans.options import RepairOptions
from keymend.queries.folder import plan_repair, create_scratch_output
from keymend.store import APPS, CLASSES, CONTEXTS, ENTRIES, LINKS, STRINGS, VALUES


def repaired_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes with the newest duplicate of each removed."""
    return plan_repair(spark, data_dir).rewrite(CLASSES).result()


def repaired_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strings, with the lookup key lowercased for those that have no duplicates."""
    return plan_repair(spark, data_dir).rewrite(STRINGS).result()


def repoint_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values after their first update, which remaps those of the newest string class to original strings."""
    values = plan_repair(spark, data_dir).plain_dictionaries.repointed_values()
    return values.result(changed=values.updated)


def repaired_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values with strings remapped, non-colliding rows moved to the original class and merged rows deleted."""
    return plan_repair(spark, data_dir).rewrite(VALUES).result()


def repaired_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contexts with components remapped, skipping updates that would complete a colliding composite key."""
    return plan_repair(spark, data_dir).rewrite(CONTEXTS).result()


def contexts_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired contexts, moving those that still reference a deleted value to a side table."""
    plan = plan_repair(spark, data_dir, RepairOptions(on_dangling="cascade"))
    return write_some_tables(plan, [CONTEXTS], create_scratch_output(spark))[CONTEXTS]


def contexts_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contexts with all components remapped at once, deduplicated by the resulting composite key."""
    plan = plan_repair(spark, data_dir, RepairOptions(copies="all", collisions="merge"))
    return plan.rewrite(CONTEXTS).result(n_merged=col("n_merged"))


def repaired_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links with key and value remapped to the original value ids."""
    return plan_repair(spark, data_dir).rewrite(LINKS).result()


def repaired_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit apps, excluding those whose name is a duplicate value."""
    return plan_repair(spark, data_dir).rewrite(APPS).result()


def apps_keep_unpaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair apps and entries, renaming apps with no original instead of deleting them, and count entries per app."""
    plan = plan_repair(spark, data_dir, RepairOptions(apps="keep_unpaired"))
    entries = write_some_tables(plan, [APPS, ENTRIES], create_scratch_output(spark))[
        ENTRIES
    ]
    entry_counts = entries.groupBy(col("audit_app_id").alias("id")).agg(
        count("*").alias("n_entries")
    )
    apps = plan.rewrite(APPS)
    apps_with_counts = apps.result(renamed=apps.updated).join(
        entry_counts, "id", "left"
    )
    return apps_with_counts.select("id", "app_name_id", "renamed", or_zero("n_entries"))


def repaired_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries remapped to the original app and user ids."""
    return plan_repair(spark, data_dir).rewrite(ENTRIES).result()
