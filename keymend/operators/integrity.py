"""Database-style constraint checks and duplicate row diagnostics for any table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lower, when

from keymend.arguments import column_names
from keymend.functions.conditions import all_not_null
from keymend.functions.text import checksum, collate_binary, is_mixed_case, lookup_key
from keymend.operators.joins import lookup_join
from keymend.operators.membership import keep_unmatched
from keymend.sources.scratch import materialize_if_large


def unique_violations(
    df: DataFrame, keys: str | Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Return the keys that violate a unique constraint, with ``n_rows``. Keys containing a null are exempt.

    With ``id_column``, each key's minimum and maximum id are added as ``first_id`` and ``last_id``.
    """
    keys = column_names(keys)
    aggregates = [count("*").alias("n_rows")]
    if id_column is not None:
        aggregates += [
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
        ]
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*aggregates)
        .filter(col("n_rows") > 1)
    )


def dangling_references(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    id_column: str = "id",
    scope: Column | None = None,
) -> DataFrame:
    """Return the child rows in ``scope`` whose non-null foreign key has no matching parent."""
    referencing_rows = child.filter(
        isnotnull(foreign_key) if scope is None else isnotnull(foreign_key) & scope
    )
    return keep_unmatched(referencing_rows, parent, {foreign_key: id_column})


def case_variants(
    df: DataFrame, keys: str | Sequence[str], column: str, id_column: str = "id"
) -> DataFrame:
    """Return the null-free natural keys that have both a lower-case and a mixed-case value in ``column``.

    Returns:
        The keys, ``first_id``, ``n_rows``, ``n_lower`` and ``n_mixed``. A null is neither lower-case nor mixed-case.
    """
    keys = column_names(keys)
    is_mixed = is_mixed_case(column)
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.min(id_column).alias("first_id"),
            count("*").alias("n_rows"),
            count_if(~is_mixed).alias("n_lower"),
            count_if(is_mixed).alias("n_mixed"),
        )
        .filter((col("n_lower") > 0) & (col("n_mixed") > 0))
    )


def find_key_drift(
    df: DataFrame,
    text_column: str,
    key_column: str,
    crc_column: str,
    key_length: int | None = None,
) -> DataFrame:
    """Return the rows whose stored lookup key or checksum differs from the one derived from their non-null text.

    Adds ``expected_key``, ``expected_crc``, ``key_state`` and ``crc_state``. Each state is ``ok``,
    ``missing`` or ``wrong``; a key that differs only in case has the state ``case``.
    """
    key_state = (
        when(isnull(key_column), "missing")
        .when(collate_binary(key_column) == col("expected_key"), "ok")
        .when(lower(collate_binary(key_column)) == col("expected_key"), "case")
        .otherwise("wrong")
    )
    crc_state = (
        when(isnull(crc_column), "missing")
        .when(col(crc_column) == col("expected_crc"), "ok")
        .otherwise("wrong")
    )
    return (
        df.filter(isnotnull(text_column))
        .withColumns(
            {
                "expected_key": lookup_key(text_column, key_length),
                "expected_crc": checksum(text_column),
            }
        )
        .withColumns({"key_state": key_state, "crc_state": crc_state})
        .filter((col("key_state") != "ok") | (col("crc_state") != "ok"))
    )


def split_history(
    facts: DataFrame, foreign_key: str, id_map: DataFrame, **aggregates: Column
) -> DataFrame:
    """Count the fact rows that reference each side of every pair in ``id_map``. After a repair, ``n_after`` is 0.

    Returns:
        The id map's columns, ``n_before`` and ``n_after``, and each of the extra ``aggregates`` as
        ``<name>_before`` and ``<name>_after``, which are null for a side with no fact rows.
    """
    aggregates = {"n": count("*"), **aggregates}
    stats_by_id = materialize_if_large(
        facts.groupBy(col(foreign_key).alias("_id")).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    pairs = id_map
    for side in ("before", "after"):
        side_stats = stats_by_id.withColumnsRenamed(
            {name: f"{name}_{side}" for name in aggregates}
        )
        pairs = lookup_join(pairs, side_stats, {f"{side}_id": "_id"}, keys_from=id_map)
    return pairs.fillna(0, ["n_before", "n_after"])
