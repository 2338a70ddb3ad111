import pytest

from keymend.operators.joins import fan_out_join, lookup_join
from keymend.sources.scratch import materialize
from keymend.sources.sizes import get_broadcast_threshold, is_estimated_small
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    row_multiset,
    max_partition_fraction,
    get_query_plan,
    setting,
)


@pytest.fixture
def fixed_partitions(spark):
    """Use 16 shuffle partitions and disable AQE, so any skew mitigation comes from the join itself."""
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "16"
    ):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, shuffled, how, null_safe):
    key_expr = (
        "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS INT) AS k"
    )
    df = spark.range(0, 90, numPartitions=6).selectExpr("id", key_expr)
    lookup_df = spark.range(40).selectExpr("nullif(id, 0) AS wide_key", "-id AS answer")
    join_condition = (
        df.k.eqNullSafe(lookup_df.wide_key) if null_safe else df.k == lookup_df.wide_key
    )

    joined_df = lookup_join(df, lookup_df, {"k": "wide_key"}, how, null_safe=null_safe)

    assert "_salt" in get_query_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        df.join(lookup_df, join_condition, how).drop("wide_key")
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, fixed_partitions, hot_key
):
    df = spark.range(0, 64_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(64_000).selectExpr("id AS k", "-id AS answer")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        assert max_partition_fraction(df.join(lookup_df, "k", "left")) > 0.5
        assert max_partition_fraction(lookup_join(df, lookup_df, "k")) < 0.2


def test_low_cardinality_join_to_large_table_avoids_shuffle(spark):
    df = spark.range(50_000).selectExpr("id % 5 AS k")
    lookup_df = spark.range(100_000).selectExpr("id AS k", "-id AS answer")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "16k"):
        assert not is_estimated_small(lookup_df)
        joined_df = lookup_join(df, lookup_df, "k")
        assert "hashpartitioning" not in get_query_plan(joined_df)
        assert row_multiset(joined_df) == {(k, -k): 10_000 for k in range(5)}


def test_small_file_with_long_strings_is_not_broadcast(spark):
    notes_df = materialize(
        spark.range(0, 500, numPartitions=1).selectExpr(
            "id AS k", "repeat('note ', 1000) AS text"
        )
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "64k"):
        assert is_estimated_small(notes_df)
        assert "Broadcast" not in get_query_plan(
            lookup_join(spark.range(100_000).toDF("k"), notes_df, "k")
        )


def test_lookup_join_supports_self_join(table):
    employees_df = table("id int, boss int", (1, None), (2, 1), (3, 2))
    joined_df = lookup_join(
        employees_df,
        employees_df.withColumnRenamed("boss", "next_boss"),
        {"boss": "id"},
    )
    assert row_multiset(joined_df) == row_multiset(
        [(1, None, None), (2, 1, None), (3, 2, 1)]
    )


def test_fan_out_join_mitigates_skew_on_either_side(spark, shuffled, fixed_partitions):
    left_df = spark.range(600).selectExpr(
        "id AS a", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN 5 ELSE id END AS k"
    )
    right_df = spark.range(300).selectExpr(
        "id AS b", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN 8 ELSE id END AS k"
    )

    joined_df = fan_out_join(left_df, right_df, "k")

    assert row_multiset(joined_df) == row_multiset(
        left_df.join(right_df, "k").select("a", "k", "b")
    )
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize(
    "text, limit",
    [("-1", -1), ("10485760b", 10 * 2**20), ("64MB", 2**26), ("2g", 2**31)],
)
def test_get_broadcast_threshold_parses_size_units(spark, text, limit):
    with setting(spark, BROADCAST_THRESHOLD_KEY, text):
        assert get_broadcast_threshold(spark) == limit
