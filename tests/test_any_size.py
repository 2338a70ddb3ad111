"""Test that size-based planning selects an efficient query plan without changing the results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from keymend import delete_matching, keep_in, keep_not_in, remap_references, update_from
from keymend.errors import KeymendError
from keymend.operators.joins import lookup_join
from keymend.operators.skew import KeyProfiles
from keymend.queries import all_queries
from keymend.sources.scratch import materialize
from keymend.sources.sizes import fits_broadcast, is_estimated_small
from keymend.store import VALUES
from tests.stores import NOON, small_store
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    row_multiset,
    max_partition_fraction,
    get_query_plan,
    setting,
    write_store,
)


def test_hot_key_matching_respects_collation(spark, either_join):
    name_expr = "CASE id % 4 WHEN 0 THEN 'ANN' WHEN 1 THEN 'Ann' WHEN 2 THEN 'BOB' ELSE 'user' || id END"
    df = spark.range(0, 400, numPartitions=4).selectExpr(
        "id", f"collate({name_expr}, 'UTF8_LCASE') AS name", "0 AS n"
    )
    lookup_df = spark.sql(
        "SELECT collate(name, 'UTF8_LCASE') AS name, n FROM VALUES ('ann', 1), ('USER3', 2) t (name, n)"
    )
    matched = {row_id: 1 for row_id in range(400) if row_id % 4 < 2} | {3: 2}

    def collect_ids(result_df):
        return sorted(row.id for row in result_df.collect())

    assert collect_ids(keep_in(df, lookup_df, "name")) == sorted(matched)
    assert collect_ids(keep_not_in(df, lookup_df, "name")) == sorted(
        set(range(400)) - set(matched)
    )
    assert collect_ids(delete_matching(df, lookup_df, "name")) == sorted(
        set(range(400)) - set(matched)
    )
    updated_df = update_from(df, lookup_df, "name", {"n": "n"})
    assert row_multiset(updated_df.select("id", "n")) == row_multiset(
        (row_id, matched.get(row_id, 0)) for row_id in range(400)
    )


@pytest.mark.parametrize(
    "column_type, map_type",
    [("long", "string"), ("string", "long"), ("int", "decimal(20,0)")],
)
def test_remaps_ids_when_column_and_map_types_differ(
    spark, either_join, column_type, map_type
):
    ids = [*range(200), *[50] * 100]
    df = spark.range(300).select(
        when(col("id") < 200, col("id")).otherwise(50).cast(column_type).alias("ref")
    )
    id_map = spark.range(5, 120).select(
        col("id").cast(map_type), (col("id") + 1000).cast(map_type)
    )
    remapped_df = remap_references(df, "ref", id_map.toDF("after_id", "before_id"))
    assert Counter(int(row.ref) for row in remapped_df.collect()) == Counter(
        n + 1000 * (5 <= n < 120) for n in ids
    )


@pytest.mark.parametrize("first_copy, n_scans", [(950, 2), (100, 1)])
def test_rows_outside_mapped_id_range_bypass_join_only_when_in_majority(
    spark, shuffled, first_copy, n_scans
):
    id_map = materialize(
        spark.range(first_copy, 1000).selectExpr("id AS after_id", "-id AS before_id")
    )
    remapped_df = remap_references(spark.range(1000), "id", id_map)
    assert get_query_plan(remapped_df).count("Range (0, 1000") == n_scans
    assert row_multiset(remapped_df) == row_multiset(
        (-n if n >= first_copy else n,) for n in range(1000)
    )


def test_salt_count_scales_with_key_frequency(spark, shuffled):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 4000 THEN -1 WHEN id < 4100 THEN -2 ELSE id END AS k"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "100"):
        hot_keys = KeyProfiles(df, ["k"])[["k"]].hot_keys([df.schema["k"].dataType])
    salt_counts = dict(
        df.select("k", hot_keys.n_salts([col("k")], "n_salts")).collect()
    )
    assert (salt_counts.pop(-1), salt_counts.pop(-2), set(salt_counts.values())) == (
        256,
        4,
        {1},
    )


def test_highly_compressed_table_with_millions_of_rows_is_not_broadcast(spark):
    compressible_df = materialize(
        spark.range(0, 2_000_000, numPartitions=1).selectExpr(
            "id DIV 1000 AS k", "1L AS a", "2L AS b"
        )
    )
    assert is_estimated_small(compressible_df) and not fits_broadcast(compressible_df)
    assert "Broadcast" not in get_query_plan(
        lookup_join(spark.range(100_000).toDF("k"), compressible_df, "k")
    )


def test_wildcard_index_size_is_checked_after_expansion(spark):
    lookup_df = materialize(
        spark.range(0, 500, numPartitions=1).selectExpr("id AS a", "id AS b", "id AS c")
    )
    df = spark.range(8000).selectExpr(
        *(
            f"IF(id & {1 << bit} = 0, id, NULL) AS {name}"
            for bit, name in enumerate("abc")
        )
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "32k"):
        assert fits_broadcast(lookup_df)
        assert "Broadcast" not in get_query_plan(
            keep_not_in(df, lookup_df, ["a", "b", "c"])
        )


@pytest.mark.parametrize(
    "name",
    ["context_collisions", "context_content_conflicts", "audit_details_restored"],
)
def test_single_key_join_fanout_is_balanced_across_partitions_for_small_input(
    spark, tmp_path, name
):
    ids = range(10_000, 12_000)
    store = small_store(
        prop_unique_ctx=[
            row
            for n in ids
            for row in [(n, 0, 81, 86, 3, 49), (2 * n, 0, 913, 916, 879, 685)]
        ],
        prop_link=[(7, n, 2, 82) for n in ids],
        audit_entry=[(n, 2, 2, NOON, 7) for n in ids],
    )
    with setting(spark, "spark.sql.shuffle.partitions", "8"):
        pairs_df = all_queries()[name](spark, write_store(tmp_path, store))
        assert pairs_df.count() > 4_000_000 and max_partition_fraction(pairs_df) < 2 / 8


def test_missing_checkpoint_dir_raises_even_for_small_input(spark, monkeypatch):
    df = spark.range(3)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(KeymendError, match="spark.checkpoint.dir"):
        keep_in(df, df, "id")
