"""Streaming queries that apply precomputed id mappings to audit entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, timestamp_add
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keymend.errors import IncompleteDataError
from keymend.jobs.entry_maps import EntryMaps
from keymend.operators.membership import keep_in
from keymend.sources.files import SharedPath
from keymend.sources.parquet import PUBLISHED_MARKER, is_published, publish
from keymend.sources.scratch import materialize
from keymend.sources.versioned import VersionedTable
from keymend.store import ENTRIES, SCHEMAS
from keymend.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    read_stream,
    start_stream,
)

_BATCH_COLUMN = "batch_no"


def repoint_arriving_entries(
    spark: SparkSession,
    source: str,
    maps: EntryMaps,
    destination: str,
    options: StreamOptions = AVAILABLE_NOW,
    schema: StructType = SCHEMAS[ENTRIES],
) -> StreamingQuery:
    """Deduplicate incoming entries, remap their foreign keys, and append them to a Parquet folder.

    The output is partitioned by micro-batch. Pass a wider ``schema`` to include additional columns.
    """
    folder = SharedPath(spark, destination)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish(
            maps.repoint(materialize(batch_df)).result(),
            folder / f"{_BATCH_COLUMN}={batch_id}",
        )

    def is_committed(batch_id: int) -> bool:
        return is_published(folder / f"{_BATCH_COLUMN}={batch_id}")

    new_entries = deduplicate_stream(read_stream(spark, source, schema, options))
    return start_stream(new_entries, folder, append_batch, is_committed, options)


def read_repointed_entries(spark: SparkSession, destination: str) -> DataFrame:
    """Read the output of `repoint_arriving_entries`, excluding uncommitted micro-batches."""
    folder = SharedPath(spark, destination)
    batch_paths = [str(folder / name) for name in folder.folders_with(PUBLISHED_MARKER)]
    if not batch_paths:
        raise IncompleteDataError(f"{folder} has no finished micro-batch yet")
    return spark.read.parquet(*batch_paths)


def count_stale_writers(
    spark: SparkSession,
    source: str,
    maps: EntryMaps,
    destination: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly counts per app of all entries and of stale entries, which reference duplicate rows.

    Each entry is counted once, in its event-time hour, however late it arrives. Entries with a null
    ``audit_time`` are dropped.
    """
    table = _hourly_counts_table(spark, destination)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        entries = maps.repoint(materialize(batch_df))
        counts = entries.rows.groupBy(
            _truncate_to_hour("audit_time").alias("hour_start"), "audit_app_id"
        ).agg(count("*").alias("n_entries"), count_if(entries.updated).alias("n_stale"))
        if batch_id > 0:
            counts = materialize(counts)
            counts = (
                counts.unionByName(
                    keep_in(table.read(), counts, table.keys, null_safe=True)
                )
                .groupBy(*table.keys)
                .agg(
                    F.sum("n_entries").alias("n_entries"),
                    F.sum("n_stale").alias("n_stale"),
                )
            )
        table.upsert(counts)

    stream = (
        read_stream(spark, source, SCHEMAS[ENTRIES], options)
        .drop("audit_values_id")
        .dropna(subset="audit_time")
    )
    return start_stream(
        deduplicate_stream(stream),
        table.folder,
        upsert_counts,
        table.has_version,
        options,
    )


def read_stale_writers(spark: SparkSession, destination: str) -> DataFrame:
    """Read the `count_stale_writers` output for the hours and apps with at least one stale entry."""
    return _hourly_counts_table(spark, destination).read().filter(col("n_stale") > 0)


def _hourly_counts_table(spark: SparkSession, destination: str) -> VersionedTable:
    return VersionedTable(
        spark, destination, ["hour_start", "audit_app_id"], prune=True
    )


def _truncate_to_hour(timestamp_column: str) -> Column:
    """Truncate a timestamp to the hour.

    Avoids ``date_trunc``, which uses the session time zone and would shift timestamps in a daylight saving gap.
    """
    return timestamp_add(
        "HOUR",
        hour(timestamp_column),
        col(timestamp_column).cast("date").cast("timestamp_ntz"),
    )
