"""Row counts on large tables must match a standard groupBy aggregation while shuffling far less data."""

from pyspark.sql import functions as F

from keymend.operators import row_sums
from tests.support import row_multiset, get_query_plan


def test_block_aggregation_preserves_atomic_types_and_counts_skewed_rows(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(row_sums, "BUCKET_BYTES", 100_000)
    keys_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "IF(id % 2 = 0, 1, nullif(id % 601, 5)) AS k"
    )
    df = keys_df.selectExpr(
        "k AS `a.b`",
        "get(array('', ' ', 'é', 'É', NULL), INT(k % 5)) AS text",
        "CAST(k / 7 AS DECIMAL(30, 2)) AS amount",
        "timestamp_micros(k) AS instant",
        "CAST(timestamp_micros(k) AS TIMESTAMP_NTZ) AS time",
        "date_from_unix_date(INT(k)) AS day",
        "BINARY(STRING(k)) AS bytes",
        "k > 9 AS large",
        "1Y AS n",
    )
    summed_df = row_sums.sum_by_distinct_row(df, ["n"], 10**6)
    assert "MapInArrow" in get_query_plan(summed_df)
    assert row_multiset(summed_df) == row_multiset(
        df.groupBy("`a.b`", *df.columns[1:-1]).agg(F.sum("n"))
    )


def test_equal_values_with_different_binary_representations_are_grouped(
    spark, shuffled
):
    df = spark.sql(
        "SELECT collate(a, 'UTF8_LCASE') a, b, 1 n FROM VALUES ('x', 0D), ('X', -0D) t (a, b)"
    )
    assert [
        row.n for row in row_sums.sum_by_distinct_row(df, ["n"], 10**6).collect()
    ] == [2]
