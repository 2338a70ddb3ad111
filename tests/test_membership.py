from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from keymend import keep_in, keep_latest_parent, keep_not_in
from tests.row_by_row import is_definitely_absent
from tests.support import row_multiset, create_df, get_query_plan

TRIPLE_SCHEMA = "a int, b int, c int"
ALL_TRIPLES = list(product([None, 1, 2, 3], repeat=3))


def test_keep_in_preserves_duplicates_and_never_matches_null(table, either_join):
    df = table("a int, b int", (1, 1), (1, 1), (1, None), (2, 1))
    lookup_df = table("x int, y int", (1, 1), (1, 1), (1, None))
    assert row_multiset(keep_in(df, lookup_df, {"a": "x", "b": "y"})) == {(1, 1): 2}


@pytest.mark.parametrize(
    "listed, kept", [([], [1, 2, None]), ([1, 1], [2]), ([1, None], [])]
)
def test_single_column_not_in(table, listed, kept):
    df = table("k int", (1,), (2,), (None,))
    assert row_multiset(
        keep_not_in(df, table("k int", *zip(listed)), "k")
    ) == row_multiset(zip(kept))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(listed=st.lists(st.sampled_from(ALL_TRIPLES), max_size=6))
@example(listed=[(None, None, None)])
def test_multi_column_not_in_matches_pairwise_comparison(spark, listed):
    filtered_df = keep_not_in(
        create_df(spark, TRIPLE_SCHEMA, ALL_TRIPLES * 2),
        create_df(spark, TRIPLE_SCHEMA, listed),
        ["a", "b", "c"],
    )
    assert row_multiset(filtered_df) == row_multiset(
        triple for triple in ALL_TRIPLES * 2 if is_definitely_absent(triple, listed)
    )


def test_multi_column_not_in_avoids_broadcast_and_nested_loop_joins(table, shuffled):
    rows = ALL_TRIPLES + [(3, 3, 3)] * 60
    excluded_keys = [(1, 2, 3), (None, 1, 1), (2, None, None)]
    filtered_df = keep_not_in(
        table(TRIPLE_SCHEMA, *rows),
        table(TRIPLE_SCHEMA, *excluded_keys),
        ["a", "b", "c"],
    )
    assert "Broadcast" not in get_query_plan(
        filtered_df
    ) and "Cartesian" not in get_query_plan(filtered_df)
    assert row_multiset(filtered_df) == row_multiset(
        triple for triple in rows if is_definitely_absent(triple, excluded_keys)
    )


@pytest.mark.parametrize("name, kept", [("x", [(2,)]), ("unknown", [])])
def test_keep_latest_parent(table, name, kept):
    parent_df = table("id int, name string", (1, "x"), (2, "x"), (3, "y"))
    child_df = table("parent int", (1,), (2,), (3,), (None,))
    assert row_multiset(
        keep_latest_parent(child_df, "parent", parent_df, col("name") == name)
    ) == row_multiset(kept)
