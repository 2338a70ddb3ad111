"""Fit the id range that best separates positive from negative examples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    when,
)

from keymend.functions.conditions import or_zero

# Ids are unique, so a block spanning this many bits has at most 65,536 rows, regardless of the id distribution.
BLOCK_BITS = 16
ID_BITS = 64
SIGN_BIT = -(2**63)


def fit_id_range(examples: DataFrame, id_column: str, label: Column) -> DataFrame:
    """Find the inclusive id range that minimizes errors when ``label`` is predicted true inside it and false outside.

    The result is the exact optimum. A range gains 1 for each positive example in it and loses 1 for each
    negative one, so this is the maximum subarray problem. It is solved for blocks of adjacent ids,
    which are then merged hierarchically to avoid a global sort.

    Returns:
        One row with ``first_id`` and ``last_id`` (null if there are no positive examples), ``n_examples``,
        ``n_positive`` and ``n_errors``.
    """
    id_value = col(id_column).cast("long")
    gain = when(label, 1).otherwise(-1).cast("long")
    segments = examples.select(
        # Flip the sign bit so that ids keep their order when treated as unsigned integers.
        id_value.bitwiseXOR(SIGN_BIT).alias("position"),
        lit(1).cast("long").alias("n_examples"),
        gain.alias("total"),
        *(gain.alias(name) for name in ("head_gain", "tail_gain", "best_gain")),
        *(
            id_value.alias(name)
            for name in ("head_end", "tail_start", "best_start", "best_end")
        ),
    )
    for _ in range(0, ID_BITS, BLOCK_BITS):
        segments = _merge_segments(segments, shiftrightunsigned("position", BLOCK_BITS))

    has_positive_gain = col("best_gain") > 0
    n_positive = expr("(n_examples + total) DIV 2")
    return segments.agg(
        F.max(when(has_positive_gain, col("best_start"))).alias("first_id"),
        F.max(when(has_positive_gain, col("best_end"))).alias("last_id"),
        F.sum("n_examples").alias("n_examples"),
        F.sum(n_positive).alias("n_positive"),
        F.sum(n_positive - greatest("best_gain", lit(0))).alias("n_errors"),
    ).select(
        "first_id", "last_id", *map(or_zero, ("n_examples", "n_positive", "n_errors"))
    )


def _merge_segments(segments: DataFrame, block_id: Column) -> DataFrame:
    """Merge the consecutive segments of each block into a single segment.

    A segment is represented by its ``total`` gain and three ranges: its maximum prefix
    (``head``), maximum suffix (``tail``) and maximum subarray (``best``).
    """
    block_window = Window.partitionBy("block").orderBy("position")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = (
        segments.withColumn("block", block_id)
        .withColumn("running", F.sum("total").over(cumulative_window))
        .withColumn("to_head_end", col("running") - col("total") + col("head_gain"))
        .withColumn("before_tail", col("running") - col("tail_gain"))
        .withColumn(
            "opening", F.min(struct("before_tail", "tail_start")).over(preceding_window)
        )
    )
    best_within_segment = _range_struct(col("best_gain"), "best_start", "best_end")
    best_across_segments = _range_struct(
        col("to_head_end") - col("opening.before_tail"),
        "opening.tail_start",
        "head_end",
    )
    return (
        prefix_sums.groupBy("block")
        .agg(
            F.sum("n_examples").alias("n_examples"),
            F.sum("total").alias("total"),
            F.max(struct("to_head_end", "head_end")).alias("head"),
            F.min(struct("before_tail", "tail_start")).alias("tail"),
            F.max(greatest(best_within_segment, best_across_segments)).alias("best"),
        )
        .selectExpr(
            "block AS position",
            "n_examples",
            "total",
            "head.to_head_end AS head_gain",
            "head.head_end",
            "total - tail.before_tail AS tail_gain",
            "tail.tail_start",
            "best.gain AS best_gain",
            "best.start AS best_start",
            "best.end AS best_end",
        )
    )


def _range_struct(gain: Column, start_column: str, end_column: str) -> Column:
    return struct(
        gain.alias("gain"),
        col(start_column).alias("start"),
        col(end_column).alias("end"),
    )
