"""Apply an id map to the tables that reference the mapped ids."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import IntegralType

from keymend.arguments import On, column_names, normalize_join_keys, validate_choice
from keymend.errors import AmbiguousMatchError
from keymend.functions.columns import all_quoted, quoted, unique_column_name
from keymend.functions.conditions import any_of, is_true, all_not_null
from keymend.operators.id_lookups import (
    IdBloomFilter,
    flag_possible_matches,
    look_up_ids,
)
from keymend.operators.joins import lookup_join
from keymend.operators.membership import flag_null_aware_match
from keymend.operators.mutations import lookup
from keymend.operators.rewrite import Rewrite
from keymend.operators.skew import KeyProfiles
from keymend.sources.scratch import materialize
from keymend.sources.sizes import (
    BYTES_PER_FIELD,
    get_broadcast_threshold,
    fits_broadcast,
    is_estimated_small,
    estimate_size_bytes,
)

NullTarget = Literal["write", "keep"]

# Splitting the input costs a second scan, which only pays off if at most this fraction of rows is still shuffled.
MAX_SPLIT_FRACTION = 0.25


def as_id_map(df: DataFrame, after_column: str, before_column: str) -> DataFrame:
    """Build a deduplicated id map from two columns. Raise `AmbiguousMatchError` if an id has multiple targets."""
    id_map = df.select(quoted(after_column), quoted(before_column)).toDF(
        "after_id", "before_id"
    )
    id_map = materialize(id_map.dropna(subset="after_id").distinct())
    conflict = id_map.groupBy("after_id").count().filter(col("count") > 1).first()
    if conflict is not None:
        raise AmbiguousMatchError(
            f"id {conflict.after_id} is mapped to several targets"
        )
    return id_map


def repoint(
    df: DataFrame,
    id_maps: Mapping[str, DataFrame],
    *,
    null_target: NullTarget = "write",
    scope: Column | None = None,
) -> Rewrite:
    """Remap ids using one id map per column. Null and unmapped ids are unchanged, and no rows are dropped.

    Args:
        null_target: When an id maps to null, ``write`` sets the column to null and ``keep`` leaves it unchanged.
        scope: Only update rows matching this predicate. Use it for columns that contain ids in only some rows.
    """
    validate_choice("null_target", null_target, NullTarget)
    old_values = {column: col(quoted(column)) for column in id_maps}
    join_keys = {
        column: unique_column_name(f"_id_{position}", df)
        for position, column in enumerate(id_maps)
    }
    rows = df.withColumns(
        {
            join_keys[name]: value if scope is None else when(scope, value)
            for name, value in old_values.items()
        }
    )
    is_mapped = lit(True) if null_target == "write" else isnotnull("before_id")
    lookups = {
        join_keys[column]: id_map.select("after_id", "before_id", is_mapped)
        for column, id_map in id_maps.items()
    }
    large_lookups = {
        name: id_map for name, id_map in lookups.items() if not fits_broadcast(id_map)
    }
    profiles = KeyProfiles(rows, *([name] for name in large_lookups))

    result_columns = {
        name: (
            unique_column_name(f"{name}_to", df),
            unique_column_name(f"{name}_mapped", df),
        )
        for name in lookups
    }

    def join_lookups(table: DataFrame, names: Iterable[str]) -> DataFrame:
        for name in names:
            table = lookup_join(
                table,
                lookups[name].toDF(name, *result_columns[name]),
                name,
                keys_from=profiles,
            )
        return table

    rows = join_lookups(rows, (name for name in lookups if name not in large_lookups))
    if filters := _build_id_filters(
        df,
        {
            column: id_maps[column]
            for column in id_maps
            if join_keys[column] in large_lookups
        },
    ):
        lookup_tables = {
            name: id_map.toDF(name, *result_columns[name])
            for name, id_map in large_lookups.items()
        }
        source_columns = {join_keys[column]: old_values[column] for column in filters}
        rows = look_up_ids(
            rows,
            lookup_tables,
            {join_keys[column]: filters[column] for column in filters},
            source_columns,
        )
    elif (may_change := _id_range_predicate(large_lookups, profiles)) is None:
        rows = join_lookups(rows, large_lookups)
    else:
        rows = join_lookups(rows.filter(may_change), large_lookups).unionByName(
            rows.filter(~is_true(may_change)), True
        )

    assignments = {}
    for column in id_maps:
        target, mapped = map(col, result_columns[join_keys[column]])
        assignments[column] = when(
            mapped, target.cast(df.schema[column].dataType)
        ).otherwise(old_values[column])
    return Rewrite(rows, df.columns, assignments)


def _build_id_filters(
    df: DataFrame, id_maps: Mapping[str, DataFrame]
) -> dict[str, IdBloomFilter] | None:
    """Build a Bloom filter of mapped ids per column, if all ids are integers and the table is larger than each map."""
    if (
        not id_maps
        or get_broadcast_threshold(df.sparkSession) <= 0
        or is_estimated_small(df)
    ):
        return None
    fields = (
        field
        for column, id_map in id_maps.items()
        for field in (df.schema[column], id_map.schema["after_id"])
    )
    if not all(isinstance(field.dataType, IntegralType) for field in fields):
        return None
    filters = {}
    for id_map in dict.fromkeys(id_maps.values()):
        n_ids = id_map.count()
        if estimate_size_bytes(df) < 3 * BYTES_PER_FIELD * n_ids or not (
            id_filter := IdBloomFilter.of(id_map, "after_id", n_ids)
        ):
            return None
        filters[id_map] = id_filter
    return {column: filters[id_map] for column, id_map in id_maps.items()}


def _id_range_predicate(
    id_maps: Mapping[str, DataFrame], profiles: KeyProfiles
) -> Column | None:
    """Return a predicate for rows with an id in its map's min/max range, if pruning before the shuffle pays off.

    Ids increase over time and duplicates come from a single period, so most rows in a long history are out of range.
    Only integers are guaranteed to sort the same way on both sides of the join.
    """
    if all(profiles[[column]].has_few_ids for column in id_maps):
        return None
    for column, id_map in id_maps.items():
        if profiles[[column]].id_ranges is None or not isinstance(
            id_map.schema["after_id"].dataType, IntegralType
        ):
            return None
    id_ranges = {
        column: id_map.agg(F.min("after_id"), F.max("after_id")).first()
        for column, id_map in id_maps.items()
    }
    if (
        sum(
            profiles[[column]].share_between(*bounds)
            for column, bounds in id_ranges.items()
        )
        > MAX_SPLIT_FRACTION
    ):
        return None
    return any_of(col(column).between(*bounds) for column, bounds in id_ranges.items())


def remap_references(
    df: DataFrame,
    columns: str | Sequence[str],
    id_map: DataFrame,
    null_target: NullTarget = "write",
) -> DataFrame:
    """Remap one or more id columns using the same id map."""
    return repoint(
        df, dict.fromkeys(column_names(columns), id_map), null_target=null_target
    ).result()


def remap_scoped(
    df: DataFrame, column: str, id_map: DataFrame, scope: Column
) -> DataFrame:
    """Remap a polymorphic column in the rows where ``scope`` is true."""
    return repoint(df, {column: id_map}, scope=scope).result()


def delete_duplicates(
    rewrite: Rewrite, id_map: DataFrame, id_column: str = "id"
) -> Rewrite:
    """Extend a rewrite to also delete the rows that the id map lists as duplicates."""
    is_duplicate = unique_column_name("_is_copy", rewrite.rows)
    duplicates = id_map.select("after_id", lit(True).alias(is_duplicate))
    on = {id_column: "after_id"}
    flagged = flag_possible_matches(rewrite.rows, duplicates, on, is_duplicate)
    checked = lookup_join(
        flagged.filter(is_duplicate).drop(is_duplicate), duplicates, on
    )
    rows = checked.union(
        flagged.filter(~col(is_duplicate)).withColumn(is_duplicate, lit(None))
    )
    return replace(rewrite, rows=rows).also_delete(isnotnull(is_duplicate))


def attach_existing_id(
    df: DataFrame,
    existing_df: DataFrame,
    on: On,
    output_column: str = "before_id",
    id_column: str = "id",
) -> DataFrame:
    """Add ``output_column`` with the minimum id in ``existing_df`` for the row's join key, or null if unmatched."""
    keys = all_quoted(normalize_join_keys(on).values())
    min_ids = (
        existing_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.min(quoted(id_column)).alias(output_column))
    )
    return lookup_join(df, min_ids, on)


def _find_children_of_duplicates(
    df: DataFrame, foreign_key: str, id_map: DataFrame, output_column: str
) -> DataFrame:
    """Return the rows whose parent is in the id map, with the parent's target id in ``output_column``."""
    parents = id_map.select("after_id", col("before_id").alias(output_column))
    return lookup_join(df, parents, {foreign_key: "after_id"}, "inner")


def propagate_map(
    df: DataFrame,
    foreign_key: str,
    id_map: DataFrame,
    id_column: str = "id",
    *,
    strict: bool = False,
) -> DataFrame:
    """Derive the id map of a child table with one row per parent from the parent id map.

    Returns:
        One row per child of a mapped parent: ``after_id`` (the child), ``original_parent``, and
        ``before_id`` (the original parent's child, or null if it has none). If it has several, the
        minimum id is used, or `AmbiguousMatchError` is raised when ``strict`` is set.
    """
    children = df.select(quoted(id_column), quoted(foreign_key)).toDF(
        "after_id", "_parent"
    )
    affected = _find_children_of_duplicates(
        children, "_parent", id_map, "original_parent"
    ).drop("_parent")
    if strict:
        return lookup(
            affected, children, {"original_parent": "_parent"}, "after_id", "before_id"
        )
    return attach_existing_id(
        affected, children, {"original_parent": "_parent"}, id_column="after_id"
    )


class CollisionSplit(NamedTuple):
    """Child rows of duplicate parents, each with the id of its ``original_parent``.

    If the table already has an ``original_parent`` or ``before_id`` column, the added one is suffixed with underscores.

    Attributes:
        merged: Rows whose new key already exists, with the minimum id for that key as ``before_id``.
        movable: Rows whose new key is guaranteed not to collide.
        stranded: The remaining rows, where a null in a key means a collision can't be ruled out.
    """

    merged: DataFrame
    movable: DataFrame
    stranded: DataFrame


def split_collisions(
    df: DataFrame,
    foreign_key: str,
    other_key_columns: str | Sequence[str],
    id_map: DataFrame,
    id_column: str = "id",
) -> CollisionSplit:
    """Split the child rows of duplicate parents by whether remapping would violate the table's unique key.

    The unique key consists of ``foreign_key`` and ``other_key_columns``.
    """
    parent_id, existing_id, may_collide = (
        unique_column_name(name, df)
        for name in ("original_parent", "before_id", "_in_doubt")
    )
    new_key = {parent_id: foreign_key, **normalize_join_keys(other_key_columns)}
    children = materialize(
        _find_children_of_duplicates(df, foreign_key, id_map, parent_id)
    )
    joined = materialize(
        attach_existing_id(children, df, new_key, existing_id, id_column)
    )
    unmatched = joined.filter(isnull(existing_id)).drop(existing_id)
    unmatched = flag_null_aware_match(
        unmatched, df, new_key, may_collide, through_nulls_only=True
    )
    return CollisionSplit(
        merged=joined.filter(isnotnull(existing_id)),
        movable=unmatched.filter(~col(may_collide)).drop(may_collide),
        stranded=unmatched.filter(may_collide).drop(may_collide),
    )
