import pytest
from pyspark.sql.functions import col

from keymend import (
    delete_matching,
    lookup,
    merge_matched,
    update_by_lookup,
    update_from,
    update_where,
)
from keymend.errors import AmbiguousMatchError
from tests.support import row_multiset

ONCE, TO_NULL, REPEATED, DISPUTED, UNKNOWN = range(1, 6)


@pytest.fixture
def rows(table):
    return table(
        "k int, v int",
        *((key, 0) for key in (ONCE, ONCE, TO_NULL, REPEATED, DISPUTED, UNKNOWN, None)),
    )


@pytest.fixture
def source(table):
    updates = [
        (ONCE, 10),
        (TO_NULL, None),
        (REPEATED, 30),
        (REPEATED, 30),
        (DISPUTED, 40),
        (DISPUTED, None),
        (None, 9),
    ]
    return table("k bigint, v bigint", *updates)


def test_update_where_uses_pre_update_values_and_skips_null_conditions(table):
    df = table("a int, b int", (2, 1), (1, 2), (None, 1))
    swapped_df = update_where(
        df, col("a") > col("b"), {"a": col("b"), "b": col("a")}, flag="updated"
    )
    assert row_multiset(swapped_df) == row_multiset(
        [(1, 2, True), (1, 2, False), (None, 1, False)]
    )


def test_lookup_counts_identical_matches(rows, source, either_join):
    result_df = lookup(rows, source, "k", "v", "found", strict=False, count="n").drop(
        "v"
    )
    single_matches = [(ONCE, 10, 1), (ONCE, 10, 1), (TO_NULL, None, 1)]
    assert row_multiset(result_df) == row_multiset(
        [
            *single_matches,
            (REPEATED, None, 2),
            (DISPUTED, None, 2),
            (UNKNOWN, None, 0),
            (None, None, 0),
        ]
    )


def test_update_from_accepts_identical_matches(rows, source):
    updated_df = update_from(
        rows, source, "k", {"v": "v"}, strict=False, outcome="outcome"
    )
    assert updated_df.drop("outcome").dtypes == rows.dtypes
    assert row_multiset(updated_df) == {
        (ONCE, 10, "updated"): 2,
        (TO_NULL, None, "updated"): 1,
        (REPEATED, 30, "updated"): 1,
        (DISPUTED, 0, "conflict"): 1,
        (UNKNOWN, 0, "unmatched"): 1,
        (None, 0, "unmatched"): 1,
    }


def test_update_by_lookup_requires_exactly_one_match(rows, source):
    updated_df = update_by_lookup(
        rows, source, "k", "v", "v", strict=False, outcome="outcome"
    )
    assert row_multiset(
        updated_df.filter("outcome = 'ambiguous'").drop("outcome")
    ) == row_multiset([(REPEATED, 0), (DISPUTED, 0)])


def test_strict_mode_raises_on_multiple_matches(rows, source):
    non_conflicting_df = rows.filter(col("k") != DISPUTED)
    with pytest.raises(AmbiguousMatchError, match=f"'k': {DISPUTED}"):
        update_from(rows, source, "k", {"v": "v"})
    with pytest.raises(AmbiguousMatchError, match=f"'k': {REPEATED}"):
        lookup(non_conflicting_df, source, "k", "v", "found")
    with pytest.raises(AmbiguousMatchError):
        update_by_lookup(non_conflicting_df, source, "k", "v", "v")


def test_multiple_matches_are_ignored_for_rows_not_being_updated(rows, source):
    assert row_multiset(
        merge_matched(rows.filter(col("k") == ONCE), source, "k", {"v": "v"})
    ) == {(ONCE, 10): 2}
    updated_df = update_from(rows, source, "k", {"v": "v"}, where=col("k") == REPEATED)
    assert row_multiset(updated_df.filter("v IS DISTINCT FROM 0")) == {
        (REPEATED, 30): 1
    }


def test_delete_matching_ignores_null_keys_and_source_duplicates(
    rows, source, either_join
):
    assert row_multiset(delete_matching(rows, source, "k")) == row_multiset(
        [(UNKNOWN, 0), (None, 0)]
    )
