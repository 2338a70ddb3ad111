"""Equi-joins that keep tasks balanced regardless of input size or key skew.

Sizes and samples affect the plan, never the result: every plan compares the keys in their common type and collation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from keymend.arguments import On, normalize_join_keys
from keymend.functions.columns import all_quoted, quoted, unique_column_name
from keymend.functions.conditions import all_of, all_not_null
from keymend.operators.skew import HotKeys, KeyProfiles, explode_salts, add_salt
from keymend.sources.scratch import materialize, require_checkpoint_dir
from keymend.sources.sizes import (
    fits_broadcast,
    is_estimated_small,
    get_shuffle_partitions,
)

JoinType = Literal["left", "inner", "semi", "anti"]

# Split the join output of hot keys into this many slices per task, so that hash partitioning distributes it evenly.
SLICES_PER_TASK = 32


def lookup_join(
    df: DataFrame,
    other: DataFrame,
    on: On,
    how: JoinType = "left",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | KeyProfiles | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with one or a few rows per key.

    The result has the columns of ``df`` and, for left and inner joins, the non-key columns of
    ``other``. The first applicable strategy is used:

    1. Broadcast ``other`` if it is within the broadcast threshold.
    2. If ``df`` references few ids, prune ``other`` to those ids and broadcast it if it then fits.
    3. Shuffle both sides, salting each hot key (including null) in proportion to its row count.

    ``keys_from`` is used instead of ``df`` to profile the join keys. In a chain of joins, pass the chain's
    input or its profiles to avoid recomputing the earlier joins. It must contain every key in ``df``.
    """
    join = _JoinSpec.of(df, other, on)
    if fits_broadcast(join.other):
        return join.hinted("broadcast").run(how, null_safe)

    join_keys = list(normalize_join_keys(on))
    if not isinstance(keys_from, KeyProfiles):
        keys_from = KeyProfiles(df if keys_from is None else keys_from, join_keys)
    profile = keys_from[join_keys]
    if (
        profile.has_few_ids
        and isinstance(join.types[0], IntegralType)
        and not null_safe
    ):
        join = replace(
            join, other=materialize(profile.within_id_ranges(join.other, join.right[0]))
        )
        if fits_broadcast(join.other):
            return join.hinted("broadcast").run(how)

    if is_estimated_small(join.other):
        # Spark underestimates this side: its measured size is too large to broadcast, so force a sort-merge join.
        join = join.hinted("merge")
    if hot_keys := profile.hot_keys(join.types):
        join = join.salted(
            hot_keys, "n_salts", _deterministic_salt_source(df, join_keys)
        )
    return join.run(how, null_safe)


def lookup_columns(
    df: DataFrame,
    other: DataFrame,
    key_column: str,
    value_column: str,
    output_columns: Mapping[str, str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Look up several columns in one table. ``output_columns`` maps each to a new column for its ``value_column``."""
    profiles = KeyProfiles(
        df if keys_from is None else keys_from, *([column] for column in output_columns)
    )
    for column, output_column in output_columns.items():
        lookup_df = other.select(
            quoted(key_column), col(quoted(value_column)).alias(output_column)
        )
        df = lookup_join(df, lookup_df, {column: key_column}, keys_from=profiles)
    return df


def fan_out_join(
    df: DataFrame, other: DataFrame, on: On, *, distinct: bool = False
) -> DataFrame:
    """Inner-join two tables whose keys may be skewed on either or both sides. The columns are as in `lookup_join`.

    Small inputs can produce a huge output, so tasks are always balanced by output size: rows are counted per key,
    and keys with a large output are salted on both sides. Salts are derived from row content, so each side's rows
    should be distinct; ``distinct`` deduplicates them within the join's own shuffle. Both sides are read twice, so
    materialize them if they are expensive to compute.
    """
    join, n_partitions = _JoinSpec.of(df, other, on), get_shuffle_partitions(
        df.sparkSession
    )
    if hot_keys := _find_skewed_keys(join, n_partitions):
        if distinct:
            # Salting sends identical rows to the same task, so deduplicate the rows of hot keys first.
            df = _distinct_where(join.rows, hot_keys.n_salts(join.left, "n_left") > 1)
            join = replace(
                join,
                rows=df,
                other=_distinct_where(
                    join.other, hot_keys.n_salts(join.right, "n_right") > 1
                ),
            )
        left_hash, right_hash = (
            xxhash64(*all_quoted(side.columns)) for side in (join.rows, join.other)
        )
        join = (
            join.salted(hot_keys, "n_left", left_hash)
            .mirrored()
            .salted(hot_keys, "n_right", right_hash)
            .mirrored()
        )
    # Otherwise Spark would coalesce small partitions or broadcast a side without accounting for the output size.
    df = join.rows.repartition(n_partitions, *join.left)
    other = join.other.repartition(n_partitions, *join.right)
    if distinct:
        df, other = df.distinct(), other.distinct()
    return replace(join, rows=df, other=other).hinted("merge").run("inner")


def _distinct_where(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(condition).distinct().union(df.filter(~condition))


@dataclass(frozen=True, eq=False)
class _JoinSpec:
    """The two sides of a join, their join key expressions, and the helper columns to drop afterwards."""

    rows: DataFrame
    other: DataFrame
    left: Sequence[Column]
    right: Sequence[Column]
    types: Sequence[DataType]
    helpers: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, other: DataFrame, on: On) -> Self:
        """Rename the join keys of ``other`` to avoid ambiguity, and cast both sides' keys to a common type."""
        require_checkpoint_dir(df.sparkSession)
        left_keys, right_keys = zip(*normalize_join_keys(on).items())
        key_types = [df.schema[name].dataType for name in left_keys]
        if key_types != [other.schema[name].dataType for name in right_keys]:
            union_df = df.select(*all_quoted(left_keys)).union(
                other.select(*all_quoted(right_keys))
            )
            key_types = [field.dataType for field in union_df.schema]
        key_aliases = [
            unique_column_name(f"_other_key_{position}", df, other)
            for position in range(len(left_keys))
        ]

        def cast_keys(names: Sequence[str]) -> list[Column]:
            return [
                col(quoted(name)).cast(data_type)
                for name, data_type in zip(names, key_types)
            ]

        renamed = other.withColumnsRenamed(dict(zip(right_keys, key_aliases)))
        return cls(
            df,
            renamed,
            cast_keys(left_keys),
            cast_keys(key_aliases),
            key_types,
            key_aliases,
        )

    def hinted(self, strategy: str) -> Self:
        return replace(self, other=self.other.hint(strategy))

    def mirrored(self) -> Self:
        return replace(
            self, rows=self.other, other=self.rows, left=self.right, right=self.left
        )

    def salted(
        self, hot_keys: HotKeys, salt_count_column: str, salt_source: Column
    ) -> Self:
        """Salt the hot keys of ``self.rows``, and replicate those of ``self.other`` once per salt value."""
        salt, other_salt = (
            unique_column_name(name, self.rows, self.other)
            for name in ("_salt", "_other_salt")
        )
        n_keys = len(self.types)
        return replace(
            self,
            rows=add_salt(
                self.rows,
                hot_keys.n_salts(self.left[:n_keys], salt_count_column),
                salt_source,
                salt,
            ),
            other=explode_salts(
                self.other,
                hot_keys.n_salts(self.right[:n_keys], salt_count_column),
                other_salt,
            ),
            left=[*self.left, col(salt)],
            right=[*self.right, col(other_salt)],
            helpers=[*self.helpers, salt, other_salt],
        )

    def run(self, how: JoinType, null_safe: bool = False) -> DataFrame:
        join_condition = all_of(
            a.eqNullSafe(b) if null_safe else a == b
            for a, b in zip(self.left, self.right)
        )
        return self.rows.join(self.other, join_condition, how).drop(*self.helpers)


def _find_skewed_keys(join: _JoinSpec, n_partitions: int) -> HotKeys:
    """Return the keys that exceed half the average work per task, with the number of slices for each side."""
    key_columns = [f"part_{position}" for position in range(len(join.types))]
    tagged_keys = (
        join.rows.select(*join.left, lit(1))
        .union(join.other.select(*join.right, lit(0)))
        .toDF(*key_columns, "is_left")
    )
    # Add one to each side's count, so that the rows of an unmatched key still count as work.
    n_left = F.sum("is_left") + 1.0
    n_right = F.sum(1 - col("is_left")) + 1.0
    counts = materialize(
        tagged_keys.filter(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(n_left.alias("left"), n_right.alias("right"))
    )

    left_count = col("left")
    right_count = col("right")
    work_per_task = (
        counts.agg(F.sum(left_count * right_count)).first()[0] or 1
    ) / n_partitions
    n_slices = SLICES_PER_TASK * left_count * right_count / work_per_task
    left_slices = least(
        greatest(sqrt(n_slices * left_count / right_count), lit(1)),
        n_slices,
        left_count,
    )
    slice_counts = ceil(left_slices).alias("n_left"), ceil(
        least(n_slices / left_slices, right_count)
    ).alias("n_right")
    return HotKeys(
        counts.filter(left_count * right_count > work_per_task / 2).select(
            *key_columns, *slice_counts
        ),
        key_columns,
    )


def _deterministic_salt_source(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return a hash that varies across the rows of a key and, unlike a random value, is stable across task retries.

    One non-key integer column, typically the id, distributes distinct rows. The partition id distributes duplicates.
    """
    integer_columns = (
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    )
    non_key_columns = [name for name in integer_columns if name not in join_keys]
    return xxhash64(spark_partition_id(), *all_quoted(non_key_columns[:1]))
