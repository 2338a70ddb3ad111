"""Key membership tests: ``IN``, and ``NOT IN`` with SQL null semantics."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from keymend.arguments import On, normalize_join_keys
from keymend.concurrency import map_concurrently, run_concurrently
from keymend.functions.columns import all_quoted, quoted, unique_column_name
from keymend.functions.conditions import all_of, any_of, all_not_null
from keymend.operators.id_lookups import flag_possible_matches
from keymend.operators.joins import lookup_join
from keymend.operators.skew import KeyProfiles
from keymend.sources.scratch import materialize_if_large
from keymend.sources.sizes import fits_broadcast

# The names of a key's non-null columns; its remaining columns are null.
NullPattern = tuple[str, ...]


def _distinct_keys(other: DataFrame, on: On) -> DataFrame:
    return materialize_if_large(
        other.select(*all_quoted(normalize_join_keys(on).values())).distinct()
    )


def keep_in(
    df: DataFrame, other: DataFrame, on: On, null_safe: bool = False
) -> DataFrame:
    """Keep the rows whose key is in ``other`` (semi join), including duplicates. Nulls match only if ``null_safe``."""
    return lookup_join(df, _distinct_keys(other, on), on, "semi", null_safe=null_safe)


def keep_unmatched(
    df: DataFrame, other: DataFrame, on: On, null_safe: bool = False
) -> DataFrame:
    """Keep the rows with no matching key in ``other`` (anti join), the complement of `keep_in`."""
    return lookup_join(df, _distinct_keys(other, on), on, "anti", null_safe=null_safe)


def flag_in(df: DataFrame, other: DataFrame, on: On, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` that is true for the rows `keep_in` would keep."""
    other_keys_df = _distinct_keys(other, on).withColumn(flag, lit(True))
    return lookup_join(df, other_keys_df, on).withColumn(flag, isnotnull(flag))


def keep_latest_parent(
    df: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    where: Column,
    id_column: str = "id",
) -> DataFrame:
    """Keep the rows that reference the highest id among the parent rows satisfying ``where``."""
    latest = parent.filter(where).agg(F.max(quoted(id_column)).alias(id_column))
    return lookup_join(df, latest, {foreign_key: id_column}, "semi")


def keep_not_in(df: DataFrame, other: DataFrame, on: On) -> DataFrame:
    """Keep the rows whose key definitely differs from every key in ``other``, following SQL ``NOT IN`` semantics.

    Two keys definitely differ if they differ in a column where neither is null. An empty ``other`` therefore keeps
    every row, and an all-null key in ``other`` keeps none.
    """
    match_flag = unique_column_name("_listed", df)
    return (
        flag_null_aware_match(df, other, on, match_flag)
        .filter(~col(match_flag))
        .drop(match_flag)
    )


def flag_null_aware_match(
    df: DataFrame, other: DataFrame, on: On, flag: str, through_nulls_only: bool = False
) -> DataFrame:
    """Add a boolean column ``flag`` that is true for the rows `keep_not_in` would drop.

    Spark plans a multi-column ``NOT IN`` as a broadcast nested loop join. This instead splits ``other``
    by null pattern and runs one equi-join per pattern, so both sides can be large.

    ``through_nulls_only`` skips the equality join between null-free keys, which is the most expensive one,
    for callers that have already run it.
    """
    join_keys = normalize_join_keys(on)
    key_columns = tuple(join_keys)
    other_keys_df = other.select(*all_quoted(join_keys.values())).toDF(*key_columns)
    other_patterns, row_patterns = run_concurrently(
        df.sparkSession,
        lambda: _collect_null_patterns(other_keys_df, key_columns),
        lambda: (
            _collect_null_patterns(df, key_columns)
            if len(key_columns) > 1
            else _all_null_patterns(key_columns)
        ),
    )
    if () in other_patterns:
        return df.withColumn(flag, lit(True))

    def intersect_patterns(other_pattern: NullPattern) -> set[NullPattern]:
        patterns = (
            pattern
            for pattern in row_patterns
            if not (through_nulls_only and pattern == other_pattern == key_columns)
        )
        return {
            tuple(column for column in other_pattern if column in pattern)
            for pattern in patterns
        }

    def build_index(other_pattern: NullPattern) -> DataFrame:
        has_pattern = all_of(
            (isnotnull if name in other_pattern else isnull)(quoted(name))
            for name in key_columns
        )
        return _build_wildcard_index(
            other_keys_df.filter(has_pattern).select(*all_quoted(other_pattern)),
            intersect_patterns(other_pattern),
            match_flags[other_pattern],
        )

    match_flags = {
        pattern: unique_column_name(f"_hit_{i}", df)
        for i, pattern in enumerate(other_patterns)
        if intersect_patterns(pattern)
    }
    flagged = df
    profiles = KeyProfiles(df, *match_flags)
    for other_pattern, index in map_concurrently(
        df.sparkSession, match_flags, build_index
    ).items():
        flagged = lookup_join(
            flagged, index, other_pattern, null_safe=True, keys_from=profiles
        )
    return flagged.withColumn(flag, any_of(map(isnotnull, match_flags.values()))).drop(
        *match_flags.values()
    )


def flag_wildcard_match(df: DataFrame, keys_df: DataFrame, flag: str) -> DataFrame:
    """Flag the rows that match one of the null-free keys in ``keys_df``, treating nulls in ``df`` as wildcards.

    ``keys_df`` contains only the key columns, named as in ``df``. Each key is expanded to one variant per
    possible null pattern, so a single null-safe equi-join finds every match.
    """
    index = _build_wildcard_index(keys_df, _all_null_patterns(keys_df.columns), flag)
    if fits_broadcast(index):
        return _flag_by_index(df, index, flag)

    # A null-free row can only match an original key; any other row can only match a variant with nulls.
    is_null_free = all_not_null(all_quoted(keys_df.columns))
    null_free_keys = materialize_if_large(index.filter(is_null_free))
    flagged = flag_possible_matches(
        df.filter(is_null_free), null_free_keys, keys_df.columns, flag
    )
    checked_candidates = _flag_by_index(
        flagged.filter(col(flag)).drop(flag), null_free_keys, flag
    )
    rows_with_nulls = _flag_by_index(
        df.filter(~is_null_free), index.filter(~is_null_free), flag
    )
    return checked_candidates.union(flagged.filter(~col(flag))).union(rows_with_nulls)


def _flag_by_index(df: DataFrame, index: DataFrame, flag: str) -> DataFrame:
    return lookup_join(df, index, index.drop(flag).columns, null_safe=True).withColumn(
        flag, isnotnull(flag)
    )


def _build_wildcard_index(
    keys_df: DataFrame, patterns: Collection[NullPattern], flag: str
) -> DataFrame:
    """Expand each key once per pattern, with ``flag`` true. Size is measured here so that it can run concurrently."""
    variants = [
        struct(
            *(
                when(lit(name in pattern), col(quoted(name))).alias(name)
                for name in keys_df.columns
            )
        )
        for pattern in sorted(patterns)
    ]
    index = materialize_if_large(
        keys_df.select(inline(array(*variants))).distinct()
    ).withColumn(flag, lit(True))
    fits_broadcast(index)
    return index


def _all_null_patterns(columns: Sequence[str]) -> list[NullPattern]:
    return [
        pattern
        for size in range(len(columns) + 1)
        for pattern in combinations(columns, size)
    ]


def _collect_null_patterns(df: DataFrame, columns: Sequence[str]) -> list[NullPattern]:
    """Collect the distinct null patterns in ``df``. There are at most ``2 ** len(columns)``."""
    not_null_masks = (
        df.select(*(isnotnull(quoted(column)) for column in columns))
        .distinct()
        .collect()
    )
    return sorted(
        tuple(column for column, is_not_null in zip(columns, mask) if is_not_null)
        for mask in not_null_masks
    )
