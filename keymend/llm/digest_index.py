"""Exact deduplication against a persistent index of text digests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    percentile_approx,
    regexp_replace,
    sha2,
    struct,
)

from keymend.llm.corpus import text_or_empty, exclude_documents
from keymend.operators.joins import lookup_join
from keymend.sources.files import SharedPath
from keymend.sources.scratch import materialize

_LAYOUT_FILE = "_LAYOUT.json"
_INDEX_SCHEMA = "text_sha256 STRING, keep_id BIGINT"
# Matches every run of ASCII whitespace except a single space, where the replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the text's hex SHA-256 after collapsing ASCII whitespace runs to one space. Null is treated as empty."""
    return sha2(
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


class DigestIndex:
    """An index that maps the digest of every text seen so far to the id of its canonical document.

    The index is a Parquet table in a shared folder, bucketed and sorted by digest. Each incremental load is
    reduced to its distinct digests and shuffled into the same buckets; a sort-merge anti-join finds the new ones,
    which are appended. Neither the index nor the document text is ever shuffled or rewritten.

    The folder stores its own metadata, so any later session can open it without a metastore. Concurrent writers
    are not supported.

    Args:
        folder: a new or empty folder, or one that contains an existing index.
        n_buckets: the bucket count for a new index. Defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        layout_path = self._folder / _LAYOUT_FILE
        if not layout_path.exists():
            self._folder.require_empty()
            layout_path.write_json(
                {
                    "n_buckets": n_buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions"))
                }
            )
        self.n_buckets = layout_path.read_json()["n_buckets"]
        (self._folder / "digests").make_folder()

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Register the index as an external table (``text_sha256``, ``keep_id``), yield its name, then drop it."""
        name = f"keymend_digests_{uuid.uuid4().hex}"
        location = (
            (self._folder / "digests")
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def add(self, docs: DataFrame, n_batches: int = 1) -> DataFrame:
        """Deduplicate a load of documents within itself and against all earlier loads, and index its new digests.

        The canonical document for a text has the smallest id in the first load that contained it. This is
        idempotent: retrying a load, such as after a failure, appends only missing digests and returns the same rows.

        Null and empty texts are equal. A null id is kept only if no row in its load with the same text has an id.
        Duplicate rows are each returned and counted, and get the same result. Empty input produces no rows.

        Args:
            n_batches: splits a large load, such as the initial backfill, into batches of ascending id ranges.
                Each batch is joined to the digests appended so far and committed separately, so a failure
                loses at most one batch's append. Batching does not change the result.

        Returns:
            For each row: ``doc_id``, ``keep_id``, ``group_size`` (the number of input rows with this text), ``kept``
            and ``text_sha256``.
        """
        if n_batches < 1:
            raise ValueError("n_batches must be positive")
        digests = materialize(
            docs.select(col("doc_id").cast("long"), text_digest().alias("text_sha256"))
        )
        groups = self._bucketed_groups(digests)
        batches = (
            [groups]
            if n_batches == 1
            else map(self._bucketed_groups, _batch_by_id_range(digests, n_batches))
        )
        with self.as_table() as table:
            for batch in batches:
                new_digests = self.merge_join(batch, table, "anti")
                new_digests.select("text_sha256", "first_id").write.insertInto(table)
            canonical_ids = materialize(
                self.merge_join(groups, table, "inner").drop("first_id")
            )
        return lookup_join(digests, canonical_ids, "text_sha256").select(
            "doc_id",
            "keep_id",
            "group_size",
            equal_null("doc_id", "keep_id").alias("kept"),
            "text_sha256",
        )

    def new_documents(self, docs: DataFrame, n_batches: int = 1) -> DataFrame:
        """Call `add` and return the canonical rows with all their columns, keeping one copy of any duplicate rows."""
        dedup_results = (
            self.add(docs, n_batches).groupBy("doc_id", "text_sha256", "kept").count()
        )
        duplicates = materialize(dedup_results.filter("NOT kept OR count > 1"))
        unique_docs = exclude_documents(docs, duplicates, text_sha256=text_digest())
        if duplicates.filter("kept").isEmpty():
            return unique_docs
        keyed = docs.select(
            struct("*").alias("row"), "doc_id", text_digest().alias("text_sha256")
        )
        canonical_dups = lookup_join(
            keyed,
            duplicates.filter("kept"),
            ["doc_id", "text_sha256"],
            "semi",
            null_safe=True,
        )
        return unique_docs.union(
            canonical_dups.dropDuplicates(["text_sha256"]).select("row.*")
        )

    def merge_join(self, digests: DataFrame, table: str, how: str) -> DataFrame:
        """Join distinct digests to the index table from `as_table`, using a bucketed sort-merge join."""
        return digests.join(self._spark.table(table).hint("merge"), "text_sha256", how)

    def compact_into(self, folder: str, n_buckets: int | None = None) -> "DigestIndex":
        """Compact the index into a new folder with one sorted file per bucket, and return the new index.

        Every append adds a file to each bucket, so compact periodically, and increase the bucket count if the
        buckets have grown too large. The original index is unchanged.
        """
        SharedPath(self._spark, folder).require_empty()
        compacted = DigestIndex(self._spark, folder, n_buckets or self.n_buckets)
        # Read as plain files: Spark may skip the shuffle after a bucketed scan and write multiple files per bucket.
        index_df = self._spark.read.schema(_INDEX_SCHEMA).parquet(
            str(self._folder / "digests")
        )
        with compacted.as_table() as table:
            index_df.repartition(compacted.n_buckets, "text_sha256").write.insertInto(
                table
            )
        return compacted

    def _bucketed_groups(self, digests: DataFrame) -> DataFrame:
        """Return one row per digest with its ``first_id`` and ``group_size``, partitioned like the index buckets."""
        groups = digests.groupBy("text_sha256").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("group_size")
        )
        # Materialize, or Spark would push the anti-join below the aggregate and send all copies of a text to one task.
        return materialize(groups).repartition(self.n_buckets, "text_sha256")


def _batch_by_id_range(df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split the rows by id range into at most ``n_batches`` batches of similar size. Null ids go in the last batch."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    upper_bounds = df.agg(percentile_approx("doc_id", quantiles)).first()[0] or []
    remaining = df
    for upper_bound in sorted(set(upper_bounds)):
        yield remaining.filter(col("doc_id") <= upper_bound)
        remaining = df.filter((col("doc_id") > upper_bound) | isnull("doc_id"))
    yield remaining
