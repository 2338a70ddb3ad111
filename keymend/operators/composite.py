"""Remap a composite unique key made up of foreign keys.

A row's *target* is its key with every mapped component replaced. The id map must be flat: no id is both
a duplicate and a survivor, and none maps to null. A row whose current key is already a target then has no
mapped component, so a single aggregation can find all collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from keymend.errors import SchemaError
from keymend.functions.columns import all_quoted, unique_column_name
from keymend.functions.conditions import (
    any_of,
    count_true,
    is_true,
    all_not_null,
    or_zero,
)
from keymend.operators.duplicates import duplicate_map
from keymend.operators.joins import fan_out_join, lookup_join
from keymend.operators.membership import flag_wildcard_match
from keymend.operators.remap import repoint
from keymend.operators.rewrite import Rewrite
from keymend.sources.scratch import materialize_if_large


def survivor(column: str) -> str:
    """Return the name of the column in which `map_composite_key` stores the id that ``column`` maps to."""
    return f"{column}_survivor"


def target(column: str) -> str:
    """Return the name of the column that holds this component of the target key."""
    return f"{column}_target"


def map_composite_key(
    df: DataFrame, columns: Sequence[str], id_map: DataFrame
) -> DataFrame:
    """Add a `survivor` column for each key component, holding the id it maps to, or null if it is unmapped.

    The other functions in this module take the result as ``mapped_df`` and read it more than once, so materialize it.
    """
    if existing_names := [
        name for name in map(survivor, columns) if unique_column_name(name, df) != name
    ]:
        raise SchemaError(f"the table already has {', '.join(existing_names)}")
    rewrite = repoint(df, dict.fromkeys(columns, id_map))
    survivors = (
        when(rewrite.changed(column), rewrite.new(column)).alias(survivor(column))
        for column in columns
    )
    return rewrite.rows.select(*all_quoted(df.columns), *survivors)


def _targets(mapped_df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Select each row's id, its `target` columns, and ``n_mapped``, the number of mapped components."""
    targets = (
        coalesce(survivor(column), column).alias(target(column)) for column in columns
    )
    n_mapped = count_true(isnotnull(survivor(column)) for column in columns)
    return mapped_df.select(id_column, *targets, n_mapped.alias("n_mapped"))


def _with_temp_target_columns(
    mapped_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add the target key columns under unused names, and return the DataFrame and those names."""
    names = [unique_column_name(target(column), mapped_df) for column in columns]
    targets = {
        name: coalesce(survivor(column), column) for name, column in zip(names, columns)
    }
    return mapped_df.withColumns(targets), names


def find_conflicting_keys(
    mapped_df: DataFrame, columns: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return one row per target key on which remapping would create a new duplicate. Keys with nulls are ignored.

    Returns:
        The `target` columns; ``n_sharing``, the number of rows with that target; ``n_fully_mapped``, how many of
        them have every component mapped; ``n_holders``, how many already have that key; and ``holder_id``, the
        lowest id that already has it, or null.
    """
    targets = [target(column) for column in columns]
    is_unmapped = col("n_mapped") == 0
    return (
        _targets(mapped_df, columns, id_column)
        .filter(all_not_null(targets))
        .groupBy(*targets)
        .agg(
            count("*").alias("n_sharing"),
            count_if(col("n_mapped") == len(columns)).alias("n_fully_mapped"),
            count_if(is_unmapped).alias("n_holders"),
            F.min(when(is_unmapped, col(id_column))).alias("holder_id"),
        )
        .filter(col("n_sharing") > greatest("n_holders", lit(1)))
    )


def filter_full_conflicts(conflicts: DataFrame) -> DataFrame:
    """Filter the output of `find_conflicting_keys` to existing keys that a fully mapped row would collide with."""
    return conflicts.filter((col("n_fully_mapped") > 0) & (col("n_holders") > 0))


def find_composite_collisions(
    mapped_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each fully mapped row to every row that already has its target key, returned as the struct ``holder``.

    If the key is unique, each collision has one such row. The repair only needs `find_conflicting_keys`, not these
    pairs.
    """
    fully_mapped_df = mapped_df.filter(
        all_not_null(survivor(column) for column in columns)
    )
    unmapped_df = mapped_df.filter(
        all_not_null(columns) & coalesce(*map(survivor, columns)).isNull()
    )
    return fan_out_join(
        fully_mapped_df,
        unmapped_df.select(
            *columns,
            struct(*all_quoted(_original_columns(mapped_df, columns))).alias("holder"),
        ),
        {survivor(column): column for column in columns},
    )


def find_partial_collisions(
    mapped_df: DataFrame,
    columns: Sequence[str],
    conflicts: DataFrame,
    id_column: str = "id",
) -> DataFrame:
    """Return the id, ``n_mapped`` and key statistics of each row with any mapped component and a conflicting target."""
    affected_df = _targets(mapped_df, columns, id_column).filter(col("n_mapped") > 0)
    return lookup_join(
        affected_df, conflicts, [target(column) for column in columns], "inner"
    )


def remap_composite_key(
    mapped_df: DataFrame,
    columns: Sequence[str],
    blocked_keys: DataFrame,
    eligible: Column | None = None,
) -> Rewrite:
    """Remap the key components from left to right, skipping any update that might produce a blocked key.

    ``blocked_keys`` is a subset of the output of `find_conflicting_keys`. A null component matches any value in a
    blocked key. Rows for which ``eligible`` isn't true are left unchanged.

    Blocked keys never contain a mapped id, so an update is safe as long as a later component is also mapped. Only
    a row's last update can be rejected, and that update produces the target key. A single join on the target key
    therefore resolves all updates, regardless of the number of components.
    """
    df, targets = _with_temp_target_columns(mapped_df, columns)
    is_affected = any_of(isnotnull(survivor(column)) for column in columns)
    blocked_flag = unique_column_name("_blocked", mapped_df)
    affected_df = flag_wildcard_match(
        df.filter(is_affected),
        blocked_keys.select(*map(target, columns)).toDF(*targets),
        blocked_flag,
    )
    df = affected_df.unionByName(df.filter(~is_affected), allowMissingColumns=True)
    assignments = {}
    for position, column in enumerate(columns):
        has_later_update = any_of(
            isnotnull(survivor(later_column))
            for later_column in columns[position + 1 :]
        )
        can_update = has_later_update | ~col(blocked_flag)
        if eligible is not None:
            can_update &= eligible
        assignments[column] = when(can_update, col(targets[position])).otherwise(
            col(column)
        )
    return Rewrite(df, _original_columns(mapped_df, columns), assignments)


def merge_composite_key(
    mapped_df: DataFrame, columns: Sequence[str], id_column: str = "id"
) -> Rewrite:
    """Remap all components at once, then deduplicate on keys without nulls, keeping the row with the lowest id.

    The helper column ``n_merged`` counts the duplicates dropped for each survivor. Underscores are appended to its
    name if the table already has such a column.
    """
    df, targets = _with_temp_target_columns(mapped_df, columns)
    survivor_id = unique_column_name("_keeper", mapped_df)
    n_merged = unique_column_name("n_merged", mapped_df)
    groups = duplicate_map(df, targets, id_column).select(
        *targets,
        col("before_id").alias(survivor_id),
        (col("n_rows") - 1).alias(n_merged),
    )
    return Rewrite(
        lookup_join(df, materialize_if_large(groups), targets).withColumn(
            n_merged, or_zero(n_merged)
        ),
        _original_columns(mapped_df, columns),
        {column: col(name) for column, name in zip(columns, targets)},
        deleted=is_true(col(id_column) != col(survivor_id)),
    )


def _original_columns(mapped_df: DataFrame, columns: Sequence[str]) -> list[str]:
    helper_columns = {survivor(column) for column in columns}
    return [name for name in mapped_df.columns if name not in helper_columns]
