"""Queries that return the id maps and intermediate results used by a repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keymend.jobs.common import log_duplicate_apps
from keymend.operators.composite import (
    find_composite_collisions,
    find_partial_collisions,
    survivor,
    target,
)
from keymend.plans.options import RepairOptions
from keymend.queries.folder import plan_repair
from keymend.sources.work_tables import WorkTables
from keymend.store import COMPONENTS

_ALL_COPIES_OPTIONS = RepairOptions(copies="all")
_OLD_AND_NEW_COMPONENTS = [
    *(f"{column} AS value{n}_after" for n, column in enumerate(COMPONENTS, start=1)),
    *(
        f"{survivor(column)} AS value{n}_before"
        for n, column in enumerate(COMPONENTS, start=1)
    ),
]


def class_copy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the newest duplicate of each class to its original."""
    return plan_repair(spark, data_dir).dictionaries.class_map.select(
        "java_class_name", "before_id", "after_id"
    )


def string_copy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the newest duplicate of each string to its original."""
    string_map = plan_repair(spark, data_dir).dictionaries.string_map
    return string_map.select("string_value", "string_crc", "before_id", "after_id")


def string_map_all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every duplicate of a string, not just the newest, to its original."""
    string_map = plan_repair(
        spark, data_dir, _ALL_COPIES_OPTIONS
    ).dictionaries.string_map
    return string_map.select("after_id", "before_id", "n_rows", "is_newest")


def value_merge_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repair's main id map, from each value of a duplicate class to its match in the original class.

    The map is materialized as a separate work table, and its upstream work tables are released.
    """
    plan = plan_repair(spark, data_dir)
    with plan.work:
        return WorkTables(spark).materialize("value_map", plan.dictionaries.value_map)


def value_map_all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map values across all duplicates of their class and string, including values with no match in an original."""
    return plan_repair(spark, data_dir, _ALL_COPIES_OPTIONS).dictionaries.value_map


def value_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of a duplicate class that are guaranteed not to collide when moved to the original class."""
    return plan_repair(spark, data_dir).plain_dictionaries.value_moves


def stranded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that the plain repair leaves in a deleted class because a null makes the collision check unknown."""
    return plan_repair(spark, data_dir).plain_dictionaries.stranded_values


def context_component_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each context's three key components with their mapped ids."""
    return plan_repair(spark, data_dir).context_map.selectExpr(
        "id", *_OLD_AND_NEW_COMPONENTS, "prop1_id"
    )


def context_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each context whose three components are all mapped with the context that already has the target key."""
    collisions = find_composite_collisions(
        plan_repair(spark, data_dir).context_map, COMPONENTS
    )
    return collisions.selectExpr(
        "id AS after_id", "holder.id AS before_id", *_OLD_AND_NEW_COMPONENTS, "prop1_id"
    )


def context_collisions_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contexts whose composite key would collide after remapping, including partially mapped keys."""
    plan = plan_repair(spark, data_dir)
    target_columns = [
        col(target(column)).alias(f"target{n}")
        for n, column in enumerate(COMPONENTS, start=1)
    ]
    collisions = find_partial_collisions(
        plan.context_map, COMPONENTS, plan.contested_contexts
    )
    return collisions.select(
        "id", *target_columns, "n_mapped", "n_sharing", "holder_id"
    )


def app_copy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each audit app whose name is a duplicate value to the app with the original name, if any."""
    plan = plan_repair(spark, data_dir)
    log_duplicate_apps(plan)
    return plan.app_map
