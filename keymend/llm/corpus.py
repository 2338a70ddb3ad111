"""Input schema conventions and shared helpers for documents and labels.

A document table has an integer ``doc_id`` and a ``text``. Unless documented otherwise, the operators read only
these columns and return new tables, so additional columns may have any name.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    struct,
    translate,
    xxhash64,
)

from keymend.functions.text import collate_binary
from keymend.operators.joins import lookup_join
from keymend.operators.membership import keep_unmatched
from keymend.sources.scratch import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string with binary collation, replacing null with an empty string."""
    return coalesce(collate_binary(col(column).cast("string")), lit(""))


def lower_ascii(text: str | Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and keep one row per id, with the maximum text. All rows with a null id are kept."""
    docs = select_id_and_text(docs)
    dup_ids = materialize(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if dup_ids.isEmpty():
        return docs
    deduplicated = (
        lookup_join(docs, dup_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return lookup_join(docs, dup_ids, "doc_id", "anti").unionByName(deduplicated)


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out for evaluation, and false for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def sample_labels(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` for a hash-based sample, capped at ``max_rows`` so it can be broadcast.

    Null ids and labels are ignored. An id with conflicting labels gets 1.
    """
    binary = labels.select(
        col("doc_id").cast("long"),
        (col(column).cast("int") != 0).cast("int").alias("label"),
    )
    labels_by_id = binary.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    return materialize(
        labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def collect_most_frequent(df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest positive ``count_col``. Ties are kept or dropped together.

    The cutoff comes from a log-scale histogram, so the table is scanned twice but never sorted.
    """
    bucket = floor(8 * log2(count_col))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(n for _, n in histogram)
    cutoff = next(
        (value for (value, _), n in zip(histogram, cumulative_counts) if n > limit), -1
    )
    return df.filter(bucket > cutoff).toArrow()


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, **keys: Column
) -> DataFrame:
    """Anti-join ``docs`` to ``exclusions`` on ``doc_id`` and any additional ``keys``, preserving all columns."""
    join_keys = ["doc_id", *keys]
    keyed = docs.select(
        struct("*").alias("row"),
        "doc_id",
        *(key.alias(name) for name, key in keys.items())
    )
    return keep_unmatched(keyed, exclusions, join_keys, null_safe=True).select("row.*")
