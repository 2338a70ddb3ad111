"""Tests for detecting duplicates and propagating the resulting ID map to other tables."""

import pytest
from pyspark.sql.functions import col

from keymend import (
    as_id_map,
    duplicate_map,
    normalize_key,
    propagate_map,
    remap_references,
    remap_scoped,
    split_collisions,
)
from keymend.errors import AmbiguousMatchError
from tests.support import row_multiset, collect_id_map, get_query_plan

ID_MAP_DDL = "after_id bigint, before_id bigint"


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {9: 1}),
        ({"null_keys": "group"}, {9: 1, 8: 4}),
        ({"copies": "all"}, {9: 1, 5: 1}),
        ({"null_keys": "group", "copies": "all"}, {9: 1, 5: 1, 8: 4, 6: 4}),
    ],
)
def test_duplicate_map(table, options, expected):
    null_name_rows = [(4, None), (6, None), (8, None)]
    names_df = table(
        "id int, name string",
        (5, "a"),
        (1, "a"),
        (9, "a"),
        (2, "A"),
        (3, "a "),
        *null_name_rows
    )
    assert collect_id_map(duplicate_map(names_df, "name", **options)) == expected


def test_duplicate_map_maps_all_duplicates_of_skewed_key(spark, shuffled):
    df = spark.range(0, 900, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS k"
    )
    assert collect_id_map(duplicate_map(df, "k", copies="all")) == dict.fromkeys(
        range(3, 900, 3), 0
    )


def test_duplicate_map_rejects_invalid_option(table):
    with pytest.raises(ValueError, match="newest, all"):
        duplicate_map(table("id int, k int"), "k", copies="every")


def test_normalize_key_skips_excluded_and_null_strings(table):
    df = table(
        "text string, key string",
        ("Aa", "Aa"),
        ("Bb", "Bb"),
        (None, "Cc"),
        ("Dd", None),
    )
    normalized_df = normalize_key(df, "key", table("text string", ("Aa",)), "text")
    assert row_multiset(normalized_df) == row_multiset(
        [("Aa", "Aa"), ("Bb", "bb"), (None, "Cc"), ("Dd", None)]
    )


@pytest.mark.parametrize("null_target, eight_becomes", [("write", None), ("keep", 8)])
def test_remap_references(table, either_join, null_target, eight_becomes):
    df = table(
        "a int, b int, note string",
        (9, 9, "x"),
        (9, 9, "x"),
        (8, 3, None),
        (None, 9, ""),
        (99, None, "y"),
    )
    remapped_df = remap_references(
        df, ["a", "b"], table(ID_MAP_DDL, (9, 1), (8, None)), null_target
    )
    assert remapped_df.dtypes == df.dtypes
    assert row_multiset(remapped_df) == row_multiset(
        [
            (1, 1, "x"),
            (1, 1, "x"),
            (eight_becomes, 3, None),
            (None, 1, ""),
            (99, None, "y"),
        ]
    )


def test_remap_with_empty_id_map_is_noop(spark, table, shuffled):
    df = spark.range(5)
    assert row_multiset(remap_references(df, "id", table(ID_MAP_DDL))) == row_multiset(
        df
    )


def test_rows_outside_large_id_map_range_skip_join(spark, table, shuffled, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "rows"))
    remapped_df = remap_references(
        spark.read.parquet(str(tmp_path / "rows")),
        "id",
        table(ID_MAP_DDL, (70, 1), (80, 2)),
    )
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,80)" in get_query_plan(
        remapped_df
    )


def test_remap_scoped_skips_out_of_scope_rows(table, either_join):
    df = table("kind string, v int", ("id", 9), ("number", 9), (None, 9))
    remapped_df = remap_scoped(df, "v", table(ID_MAP_DDL, (9, 1)), col("kind") == "id")
    assert row_multiset(remapped_df) == row_multiset(
        [("id", 1), ("number", 9), (None, 9)]
    )


def test_as_id_map_deduplicates_and_rejects_conflicts(table):
    assert row_multiset(
        as_id_map(table("a int, b int", (9, 1), (9, 1), (None, 2)), "a", "b")
    ) == {(9, 1): 1}
    with pytest.raises(AmbiguousMatchError, match="id 9"):
        as_id_map(table("a int, b int", (9, 1), (9, None)), "a", "b")


def test_propagate_map(table):
    child_df = table(
        "id int, parent int", (10, 1), (11, 1), (90, 9), (80, 8), (70, None)
    )
    parent_map = table(ID_MAP_DDL, (9, 1), (8, 2))
    assert collect_id_map(propagate_map(child_df, "parent", parent_map)) == {
        90: 10,
        80: None,
    }
    assert collect_id_map(
        propagate_map(child_df.filter("id <> 10"), "parent", parent_map, strict=True)
    ) == {90: 11, 80: None}
    with pytest.raises(AmbiguousMatchError):
        propagate_map(child_df, "parent", parent_map, strict=True)


def test_split_collisions(table):
    existing_rows = [(1, 1, "taken"), (2, None, "doubtful")]
    rows_to_remap = [(3, 9, "taken"), (4, 9, "free"), (5, 9, "doubtful"), (6, 9, None)]
    child_df = table("id int, parent int, k string", *existing_rows, *rows_to_remap)
    split = split_collisions(child_df, "parent", "k", table(ID_MAP_DDL, (9, 1)))
    assert row_multiset(split.merged.select("id", "before_id")) == {(3, 1): 1}
    assert row_multiset(split.movable.select("id", "original_parent")) == {(4, 1): 1}
    assert row_multiset(split.stranded.select("id")) == row_multiset([(5,), (6,)])
