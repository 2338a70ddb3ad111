"""Single-pass summaries of large tables that shuffle sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from keymend.arguments import column_names
from keymend.functions.conditions import or_zero
from keymend.functions.hashing import row_hash
from keymend.operators.joins import lookup_join
from keymend.sources.scratch import materialize_if_large

# Each input partition produces a sketch. Sketches are first merged into this many groups, so that no single
# task has to read them all.
MERGE_GROUPS = 256
# 2^16 registers give a standard error of 0.4%.
HLL_PRECISION = 16


def _sketch_per_merge_group(df: DataFrame, sketch: Column) -> DataFrame:
    return (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def estimate_key_cardinality(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Return one row with the exact ``n_rows`` and approximate distinct count ``n_keys``, treating nulls as equal."""
    return (
        _sketch_per_merge_group(
            df, hll_sketch_agg(row_hash(column_names(keys)), HLL_PRECISION)
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_keys"),
        )
        .select(or_zero("n_rows"), or_zero("n_keys"))
        .withColumn("n_keys", least("n_keys", "n_rows"))
    )


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return the frequent non-null values (heavy hitters) of ``column``, each with an estimated count ``n_rows``.

    Every value in at least ``min_fraction`` of the non-null rows is returned, and none below half that
    threshold. These bounds are guaranteed: the sketch's error is at most 3.5 / (values tracked) of all rows.
    """
    n_tracked = math.ceil(20 / min_fraction)
    k = math.ceil(2 / min_fraction)
    items = df.select(col(column).alias("item")).dropna()
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {k})"
    )
    return (
        _sketch_per_merge_group(
            items, expr(f"approx_top_k_accumulate(item, {n_tracked})")
        )
        # Combining zero sketches raises an error. Group by a constant so that empty input yields no rows instead.
        .groupBy(lit(True))
        .agg(F.sum("n_rows").alias("n_total"), top_k.alias("top"))
        .select("n_total", inline("top"))
        .filter(col("count") >= 0.75 * min_fraction * col("n_total"))
        .select(col("item").alias(column), col("count").alias("n_rows"))
    )


def stratified_sample(
    df: DataFrame, stratum: str, id_column: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null ``stratum``, deterministically across runs and engines.

    Rows are ranked by the CRC-32 of their id as a decimal string, then by id. Adds ``sample_rank`` and
    ``n_in_stratum``. For sample sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only
    each partition's top-ranked rows before the shuffle, so a large stratum costs no more than a small one.
    """
    window = Window.partitionBy(stratum).orderBy(
        crc32(col(id_column).cast("string")), id_column
    )
    sample = df.withColumn("sample_rank", row_number().over(window)).filter(
        col("sample_rank") <= sample_size
    )
    stratum_counts = df.groupBy(stratum).agg(count("*").alias("n_in_stratum"))
    return lookup_join(sample, materialize_if_large(stratum_counts), stratum, "inner")
