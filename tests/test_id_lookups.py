"""An ID map that is too large to broadcast must not cause a full-table shuffle."""

from pyspark.sql.functions import count_if

from keymend.operators.id_lookups import prefilter_by_ids
from keymend.operators.remap import remap_references, repoint
from keymend.sources.scratch import materialize
from tests.support import BROADCAST_THRESHOLD_KEY, row_multiset, setting, stage_costs


def test_remap_shuffles_only_rows_with_infrequent_mapped_ids(spark):
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id % 50 AS a", "IF(id % 7 = 0, 40, id) AS b"
    )
    id_map = materialize(
        spark.range(0, 200_000, 40, 1).selectExpr("id AS after_id", "-id AS before_id")
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "32k"), stage_costs(spark) as metrics:
        remapped_rows = row_multiset(remap_references(df, ["a", "b"], id_map))
    assert remapped_rows == row_multiset(
        df.selectExpr("IF(a % 40 = 0, -a, a)", "IF(b % 40 = 0, -b, b)")
    )
    assert 0 < metrics["shuffled_rows"] < 50_000


def test_large_id_map_handles_nulls_duplicates_and_scope(spark):
    df = spark.range(6000).selectExpr(
        "INT(nullif(id % 1500, 9)) AS a", "id % 3000 - 700 AS b", "id % 4 > 0 AS open"
    )
    id_map = materialize(
        spark.range(-900, 1800, 3, 1).selectExpr(
            "id AS after_id", "nullif(id % 5, 0) AS before_id"
        )
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "4k"):
        remapped_rows = row_multiset(
            repoint(df, {"a": id_map, "b": id_map}, scope=df["open"]).result()
        )
    expected_exprs = (
        f"IF(open AND {name} % 3 = 0 AND {name} < 1800, nullif({name} % 5, 0), {name})"
        for name in "ab"
    )
    assert remapped_rows == row_multiset(df.selectExpr(*expected_exprs, "open"))


def test_prefilter_keeps_all_matching_ids_with_few_false_positives(spark):
    filtered_df = prefilter_by_ids(
        spark.range(-50_000, 50_000), "id", spark.range(-50_000, 50_000, 10)
    )
    n_matches, n_false_positives = filtered_df.agg(
        count_if(filtered_df.id % 10 == 0), count_if(filtered_df.id % 10 != 0)
    ).first()
    assert n_matches == 10_000 and n_false_positives < 1500
