"""Find duplicate rows and map them to their surviving record.

The survivor is the row with the lowest id. An *id map* is a table with the columns ``after_id`` (a duplicate's
id, listed once) and ``before_id`` (the id that replaces it).
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from keymend.arguments import On, column_names, normalize_join_keys, validate_choice
from keymend.functions.columns import all_quoted, quoted, unique_column_name
from keymend.functions.conditions import is_true, all_not_null
from keymend.functions.hashing import row_hash
from keymend.functions.text import is_mixed_case
from keymend.operators.id_lookups import flag_possible_matches, prefilter_by_ids
from keymend.operators.joins import lookup_join
from keymend.operators.membership import flag_null_aware_match
from keymend.operators.rewrite import Rewrite
from keymend.operators.row_sums import is_byte_comparable
from keymend.sources.scratch import materialize, materialize_if_large
from keymend.sources.sizes import get_broadcast_threshold, is_estimated_small

NullKeys = Literal["skip", "group"]
DuplicateSelection = Literal["newest", "all"]


def duplicate_map(
    df: DataFrame,
    keys: str | Sequence[str],
    id_column: str = "id",
    *,
    null_keys: NullKeys = "skip",
    copies: DuplicateSelection = "newest",
) -> DataFrame:
    """Build the id map for a table that has unique ids but may have duplicates on the natural key ``keys``.

    Args:
        null_keys: ``skip`` ignores rows with a null in the key; ``group`` treats nulls as equal.
        copies: ``newest`` maps only the highest id in each group; ``all`` maps every id except the survivor.

    Returns:
        The keys, ``before_id``, ``after_id``, ``n_rows`` (the size of the group) and ``is_newest``.
    """
    validate_choice("null_keys", null_keys, NullKeys)
    validate_choice("copies", copies, DuplicateSelection)
    keys = column_names(keys)
    keys_df = df.select(*keys, col(id_column).alias("_id"))
    if null_keys == "skip":
        keys_df = keys_df.filter(all_not_null(keys))
    groups = (
        keys_df.groupBy(*keys)
        .agg(
            F.min("_id").alias("before_id"),
            F.max("_id").alias("after_id"),
            count("*").alias("n_rows"),
        )
        .filter(col("before_id") < col("after_id"))
    )
    if copies == "newest":
        return groups.withColumn("is_newest", lit(True))

    # The aggregation already yields both ids of a two-row group, so only the few larger groups are joined back.
    groups = materialize(groups, compact=True)
    match_flag = unique_column_name("_in_larger", keys_df)
    large_groups = materialize_if_large(groups.filter(col("n_rows") > 2))
    candidates = (
        flag_possible_matches(keys_df, large_groups, keys, match_flag)
        .filter(match_flag)
        .drop(match_flag)
    )
    remaining_duplicates = (
        lookup_join(candidates, large_groups, keys, "inner", null_safe=True)
        .filter((col("_id") > col("before_id")) & (col("_id") < col("after_id")))
        .select(
            *keys,
            "before_id",
            col("_id").alias("after_id"),
            "n_rows",
            lit(False).alias("is_newest"),
        )
    )
    return groups.withColumn("is_newest", lit(True)).unionByName(remaining_duplicates)


def find_duplicate_candidates(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, treating nulls as equal. The result usually includes false positives.

    Only hashes are shuffled, so this is a useful prefilter for `duplicate_map` on wide keys. ``df`` is read twice.
    """
    keys = all_quoted(column_names(keys))
    hash_column = unique_column_name("_key_hash", df)
    if (
        is_estimated_small(df)
        or get_broadcast_threshold(df.sparkSession) <= 0
        or not is_byte_comparable(df.select(*keys))
    ):
        return df
    hashed_df = df.withColumn(hash_column, row_hash(keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy(hash_column)
        .count()
        .filter(col("count") > 1)
        .select(hash_column)
    )
    return prefilter_by_ids(hashed_df, hash_column, duplicate_hashes).drop(hash_column)


def lower_case_key(df: DataFrame, column: str, exclude: DataFrame, on: On) -> Rewrite:
    """Lowercase ``column`` in the rows whose key is not in ``exclude``, using SQL ``NOT IN`` null semantics."""
    key = col(quoted(column))
    excluded_flag = unique_column_name("_excluded", df)
    may_change = is_true(is_mixed_case(key))
    excluded_keys = exclude.select(
        *all_quoted(dict.fromkeys(normalize_join_keys(on).values()))
    )
    flagged_df = flag_possible_matches(
        df, excluded_keys, on, excluded_flag, wildcards=True
    )
    needs_check = may_change & col(excluded_flag)
    checked_df = flag_null_aware_match(
        flagged_df.filter(needs_check).drop(excluded_flag), exclude, on, excluded_flag
    )
    combined_df = checked_df.unionByName(
        flagged_df.filter(~needs_check).withColumn(excluded_flag, ~may_change)
    )
    return Rewrite(
        combined_df,
        df.columns,
        {column: when(~col(excluded_flag), lower(key)).otherwise(key)},
    )


def normalize_key(df: DataFrame, column: str, exclude: DataFrame, on: On) -> DataFrame:
    """Apply `lower_case_key` and return the resulting DataFrame."""
    return lower_case_key(df, column, exclude, on).result()
