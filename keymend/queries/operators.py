"""Queries that apply individual schema-agnostic operators to the store and to parts, line items and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lower, sha2

from keymend.functions.conditions import or_zero
from keymend.functions.text import is_mixed_case
from keymend.jobs import cleanup
from keymend.jobs.any_schema import ID_MAP, merge_copies
from keymend.operators import membership, mutations
from keymend.operators.duplicates import duplicate_map, normalize_key
from keymend.operators.integrity import split_history
from keymend.operators.remap import propagate_map
from keymend.operators.stacking import union_with_label
from keymend.queries.folder import open_store, read_table, create_scratch_output
from keymend.sources.scratch import materialize_if_large
from keymend.store import (
    CLASSES,
    COMPONENTS,
    CONTEXTS,
    STRING_CLASS,
    STRINGS,
    TEXT_DICTIONARIES,
    VALUES,
)

PART_KEY = ("p_name", "p_brand")


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the lookup key of every string that has a checksum."""
    condition = (col("string_crc") >= 0) & is_mixed_case("string_end_lower")
    assignments = {"string_end_lower": lower("string_end_lower")}
    return mutations.update_where(
        read_table(spark, data_dir, STRINGS), condition, assignments, flag="updated"
    )


def keep_latest_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to values of the newest string class, the only ones whose string ids the plain repair considers."""
    values = read_table(spark, data_dir, VALUES)
    classes = read_table(spark, data_dir, CLASSES)
    return membership.keep_latest_parent(
        values, "actual_type_id", classes, col("java_class_name") == STRING_CLASS
    )


def normalize_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the lookup key of every class name and string without duplicates, leaving other rows unchanged."""
    keys_by_table = {}
    for table_name, text_column, key_column, _, _ in TEXT_DICTIONARIES:
        df = read_table(spark, data_dir, table_name).select(
            "id", text_column, col(key_column).alias("lookup_key")
        )
        duplicates = materialize_if_large(duplicate_map(df, text_column))
        normalized = normalize_key(
            df.filter(isnotnull(text_column)), "lookup_key", duplicates, text_column
        )
        keys_by_table[table_name] = normalized.union(
            df.filter(isnull(text_column))
        ).drop(text_column)
    return union_with_label(keys_by_table)


def repoint_string_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap every value's string reference to the original string, and report any older value it then duplicates."""
    return cleanup.repoint_string_holders(open_store(spark, data_dir))


def keep_not_in_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to contexts whose composite key is NOT IN the edited contexts, with SQL null semantics on both sides."""
    contexts = read_table(spark, data_dir, CONTEXTS)
    return membership.keep_not_in(
        contexts.select("id", *COMPONENTS),
        contexts.filter(col("version") > 0),
        COMPONENTS,
    )


def keep_in_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to line items whose (part, supplier) pair has at least one return."""
    join_keys = ["l_partkey", "l_suppkey"]
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", *join_keys, "l_returnflag"
    )
    return membership.keep_in(
        line_items, line_items.filter(col("l_returnflag") == "R"), join_keys
    )


def part_copies_lines_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate parts, and count the line items that reference each duplicate and its original."""
    part_map = materialize_if_large(
        duplicate_map(read_table(spark, data_dir, "part"), PART_KEY, "p_partkey")
    )
    return split_history(
        read_table(spark, data_dir, "lineitem"), "l_partkey", part_map
    ).selectExpr(
        *PART_KEY,
        "before_id",
        "after_id",
        "n_after AS n_lines_moved",
        "n_before AS n_lines_kept"
    )


def merge_part_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parts, remap their line items, and count the duplicates and line items per surviving part."""
    tables = {name: read_table(spark, data_dir, name) for name in ("part", "lineitem")}
    merged = merge_copies(
        tables,
        "part",
        "p_partkey",
        PART_KEY,
        {"lineitem": "l_partkey"},
        create_scratch_output(spark),
    )
    duplicate_counts = (
        merged[ID_MAP]
        .groupBy(col("before_id").alias("p_partkey"))
        .agg(count("*").alias("n_copies"))
    )
    line_counts = (
        merged["lineitem"]
        .groupBy(col("l_partkey").alias("p_partkey"))
        .agg(count("*").alias("n_lines"))
    )
    parts_with_counts = (
        merged["part"]
        .join(duplicate_counts, "p_partkey", "left")
        .join(line_counts, "p_partkey", "left")
    )
    return parts_with_counts.select(
        "p_partkey", *PART_KEY, or_zero("n_copies"), or_zero("n_lines")
    )


def propagate_map_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the label of each duplicate document to the label of its original."""
    # Documents are large, so shuffle a SHA-256 digest of the full text instead of the text itself.
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id", sha2("text", 256).alias("digest")
    )
    document_map = duplicate_map(digests, "digest", "doc_id").select(
        "after_id", "before_id"
    )
    label_map = propagate_map(
        read_table(spark, data_dir, "labels"),
        "doc_id",
        materialize_if_large(document_map),
        "doc_id",
    )
    return label_map.selectExpr(
        "after_id", "original_parent AS original_doc_id", "before_id"
    )
