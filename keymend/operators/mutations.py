"""``UPDATE``, ``MERGE`` and ``DELETE`` for immutable tables. Each returns the full resulting table.

An update never changes the row count or the column types. The source is aggregated to one row per key before
the join, so duplicate source rows can't fan out the target.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, when

from keymend.arguments import On, normalize_join_keys
from keymend.errors import AmbiguousMatchError
from keymend.functions.columns import all_quoted, quoted, unique_column_name
from keymend.functions.conditions import is_true, all_not_null
from keymend.operators.joins import lookup_join
from keymend.operators.membership import keep_in, keep_unmatched
from keymend.sources.scratch import materialize_if_large


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Update columns where ``condition`` is true; a false or null condition leaves the row unchanged.

    The condition and all assignments are evaluated against the original row. ``flag`` names an optional boolean
    output column that indicates whether the row was updated.
    """
    updates = {
        name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
            col(quoted(name))
        )
        for name, value in assignments.items()
    }
    if flag is not None:
        updates[flag] = is_true(condition)
    return df.withColumns(updates)


def lookup(
    df: DataFrame,
    other: DataFrame,
    on: On,
    value_column: str,
    output_column: str,
    *,
    strict: bool = True,
    count: str | None = None,
) -> DataFrame:
    """Add ``output_column`` with the ``value_column`` of the single matching row in ``other``, or null if unmatched.

    Multiple matches, even identical ones, raise `AmbiguousMatchError` if ``strict`` and yield null otherwise.
    ``count`` names an optional output column for the number of matches.
    """
    matches = _with_matches(
        df, other, on, {output_column: value_column}, strict, repeats_count=True
    )
    matched_value = when(matches.n_matches == 1, matches.values[output_column]).alias(
        output_column
    )
    return matches.rows.select(
        *all_quoted(df.columns),
        matched_value,
        *([matches.n_matches.alias(count)] if count else []),
    )


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: On,
    assignments: Mapping[str, str],
    *,
    where: Column | None = None,
    strict: bool = True,
    outcome: str | None = None,
) -> DataFrame:
    """Update columns from the matching source rows, whose values must be equal under null-safe comparison.

    ``assignments`` maps columns of ``df`` to columns of ``source``. ``where`` restricts the update to a subset
    of ``df``; other rows count as unmatched. Conflicting matches raise `AmbiguousMatchError` if ``strict`` and
    leave the row unchanged otherwise. ``outcome`` names an optional output column containing ``updated``,
    ``unmatched`` or ``conflict``.
    """
    matches = _with_matches(
        df, source, on, assignments, strict, repeats_count=False, where=where
    )
    return _assign_single_matches(df, matches, outcome, "conflict")


def merge_matched(
    df: DataFrame,
    source: DataFrame,
    on: On,
    assignments: Mapping[str, str],
    *,
    strict: bool = True,
    outcome: str | None = None,
) -> DataFrame:
    """``MERGE ... WHEN MATCHED THEN UPDATE``: update columns where exactly one source row matches.

    Like `update_from`, except that duplicate source rows also count as multiple matches, with the outcome
    ``ambiguous``. No rows are inserted or deleted.
    """
    matches = _with_matches(df, source, on, assignments, strict, repeats_count=True)
    return _assign_single_matches(df, matches, outcome, "ambiguous")


def update_by_lookup(
    df: DataFrame,
    source: DataFrame,
    on: On,
    target_column: str,
    value_column: str,
    *,
    strict: bool = True,
    outcome: str | None = None,
) -> DataFrame:
    """``SET target_column = (SELECT value_column ...) WHERE EXISTS (...)``: `merge_matched` for a single column."""
    return merge_matched(
        df, source, on, {target_column: value_column}, strict=strict, outcome=outcome
    )


def delete_matching(df: DataFrame, keys_df: DataFrame, on: On) -> DataFrame:
    """Delete the rows whose key is in ``keys_df``. Nulls on either side never match."""
    return keep_unmatched(df, keys_df, on)


class _Matches(NamedTuple):
    """The joined table with helper columns, each row's match count, and new values (valid only for a single match)."""

    rows: DataFrame
    n_matches: Column
    values: Mapping[str, Column]


def _with_matches(
    df: DataFrame,
    source: DataFrame,
    on: On,
    assignments: Mapping[str, str],
    strict: bool,
    repeats_count: bool,
    where: Column | None = None,
) -> _Matches:
    left_keys, right_keys = (
        all_quoted(names) for names in zip(*normalize_join_keys(on).items())
    )
    count_column = unique_column_name("_n_matches", df, source)
    value_aliases = [
        unique_column_name(f"_new_{position}", df, source)
        for position in range(len(assignments))
    ]
    source_values = source.filter(all_not_null(right_keys)).select(
        *right_keys,
        *(
            col(quoted(column)).alias(name)
            for name, column in zip(value_aliases, assignments.values())
        ),
    )
    source_by_key = materialize_if_large(
        (source_values if repeats_count else source_values.distinct())
        .groupBy(*right_keys)
        .agg(
            F.count("*").alias(count_column),
            *(first(name).alias(name) for name in value_aliases),
        )
    )
    if strict:
        target_rows = df if where is None else df.filter(where)
        ambiguous_key = keep_in(
            target_rows.select(*left_keys),
            source_by_key.filter(col(count_column) > 1),
            on,
        ).first()
        if ambiguous_key is not None:
            raise AmbiguousMatchError(
                f"several source rows match {ambiguous_key.asDict()}"
            )

    n_matches = coalesce(
        col(count_column) if where is None else when(where, col(count_column)), lit(0)
    )
    return _Matches(
        lookup_join(df, source_by_key, on),
        n_matches,
        dict(zip(assignments, map(col, value_aliases))),
    )


def _assign_single_matches(
    df: DataFrame, matches: _Matches, outcome: str | None, multi_match_status: str
) -> DataFrame:
    updated = update_where(matches.rows, matches.n_matches == 1, matches.values)
    status = (
        when(matches.n_matches == 0, "unmatched")
        .when(matches.n_matches == 1, "updated")
        .otherwise(multi_match_status)
    )
    return updated.select(
        *all_quoted(df.columns), *([status.alias(outcome)] if outcome else [])
    )
