"""Post-repair jobs that clean up dictionary tables and write the change log.

Jobs that take a destination write their output to that new folder. Each returns a report with one row per item,
which is saved alongside the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull

from keymend.functions.columns import unique_column_name
from keymend.functions.conditions import or_zero
from keymend.functions.text import checksum, lookup_key
from keymend.operators.duplicates import duplicate_map
from keymend.operators.joins import lookup_join
from keymend.operators.membership import flag_in
from keymend.operators.mutations import delete_matching
from keymend.operators.remap import remap_scoped
from keymend.operators.rewrite import Rewrite
from keymend.operators.stacking import union_with_label
from keymend.plans.repair import RepairPlan
from keymend.reports.preview import change_log
from keymend.sources.files import SharedPath
from keymend.sources.parquet import mark_complete, write_with_manifest, write_tables
from keymend.sources.scratch import materialize, materialize_if_large
from keymend.store import (
    CLASSES,
    STRING_CLASS,
    STRING_ID,
    STRING_KEY,
    STRINGS,
    TEXT_DICTIONARIES,
    VALUE_KEY,
    VALUES,
    Tables,
    TextDictionary,
    string_class_ids,
)


def _flag_string_references(
    values: DataFrame, classes: DataFrame, string_class: str, flag_col: str
) -> DataFrame:
    """Flag values that reference a string id, based on their class or, for other classes, their ``persisted_type``."""
    flagged = flag_in(
        values,
        string_class_ids(classes, string_class),
        {"actual_type_id": "id"},
        flag_col,
    )
    return flagged.withColumn(
        flag_col, col(flag_col) | (col("persisted_type") == STRING_ID)
    )


def repoint_string_holders(
    tables: Tables, string_class: str = STRING_CLASS
) -> DataFrame:
    """Remap the values to canonical string ids so that `purge_string_copies` can delete all duplicates.

    Remapping can make a value's key collide with an older value's. The added ``merges_into`` column holds the older
    id, or null if there is none. Pass it to `apply_id_map` as an id map to restore key uniqueness.
    """
    flag_col, merges_into_col = (
        unique_column_name(name, tables[VALUES])
        for name in ("_holds_string", "merges_into")
    )
    string_map = duplicate_map(
        tables[STRINGS], STRING_KEY, null_keys="group", copies="all"
    ).select("after_id", "before_id")
    values = _flag_string_references(
        tables[VALUES], tables[CLASSES], string_class, flag_col
    )
    values = materialize(
        remap_scoped(
            values, "long_value", materialize_if_large(string_map), col(flag_col)
        ).drop(flag_col)
    )
    value_map = duplicate_map(values, VALUE_KEY, copies="all").select(
        "after_id", col("before_id").alias(merges_into_col)
    )
    return lookup_join(values, materialize_if_large(value_map), {"id": "after_id"})


def purge_string_copies(plan: RepairPlan, destination: str) -> DataFrame:
    """Write the repaired strings table, dropping duplicates that no repaired value references.

    Classes other than the string class can hold string ids, so a value also counts as a reference if its
    ``persisted_type`` indicates a string id.

    Returns:
        One row per duplicate string, with ``id``, ``before_id``, ``n_uses`` and a ``deleted`` flag.
    """
    folder = SharedPath(plan.spark, destination).require_empty()
    strings, values = plan.repaired([STRINGS, VALUES]).values()
    values = values.select(*VALUE_KEY, "persisted_type")
    reference_counts = (
        _flag_string_references(
            values, plan.tables[CLASSES], plan.options.string_class, "holds_string"
        )
        .filter("holds_string")
        .groupBy(col("long_value").alias("id"))
        .agg(count("*").alias("n_uses"))
    )
    duplicates = plan.dictionaries.string_map.selectExpr(
        "after_id AS id", "before_id"
    ).join(reference_counts, "id", "left")
    report = duplicates.select(
        "id", "before_id", or_zero("n_uses"), isnull("n_uses").alias("deleted")
    )
    report = write_tables({"string_copies": report}, folder)["string_copies"]
    write_tables(
        {STRINGS: delete_matching(strings, report.filter("deleted"), "id")}, folder
    )
    mark_complete(folder, {"tables": ["string_copies", STRINGS]})
    return report


def rebuild_lookup_keys(tables: Tables, destination: str) -> DataFrame:
    """Write the classes and strings tables with lookup keys and checksums recomputed from the text.

    Rows with null text keep their existing key and checksum.

    Returns:
        For each row: ``table_name``, ``id``, ``lookup_key``, ``checksum`` and whether either value ``changed``.
    """
    rebuilt, reports = {}, {}
    for dictionary in TEXT_DICTIONARIES:
        rewrite = _derive_keys(tables[dictionary.table], dictionary)
        rebuilt[dictionary.table] = rewrite.result()
        reports[dictionary.table] = (
            rewrite.result(_changed=rewrite.updated)
            .select("id", dictionary.lookup_key, dictionary.checksum, "_changed")
            .toDF("id", "lookup_key", "checksum", "changed")
        )
    folder = SharedPath(tables[CLASSES].sparkSession, destination)
    return write_with_manifest(
        {**rebuilt, "rebuilt_keys": union_with_label(reports)}, folder
    )["rebuilt_keys"]


def _derive_keys(df: DataFrame, dictionary: TextDictionary) -> Rewrite:
    derived_columns = {
        dictionary.lookup_key: lookup_key(dictionary.text, dictionary.key_length),
        dictionary.checksum: checksum(dictionary.text),
    }
    return Rewrite(
        df,
        df.columns,
        {name: coalesce(expr, name) for name, expr in derived_columns.items()},
    )


def write_change_log(plan: RepairPlan, destination: str) -> DataFrame:
    """Write a change log record for each row the repair deletes and each column it updates in a keyed table."""
    return write_with_manifest(
        {"change_log": change_log(plan)}, SharedPath(plan.spark, destination)
    )["change_log"]
