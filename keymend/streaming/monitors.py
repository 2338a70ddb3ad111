"""Streaming queries that maintain one output row per key, regardless of arrival order.

Each micro-batch commits one table version, so version numbers match batch ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, first, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from keymend.functions.text import is_mixed_case
from keymend.plans.redirects import get_latest_redirects
from keymend.sources.versioned import VersionedTable
from keymend.store import REDIRECT_SCHEMA, SCHEMAS, STRING_KEY, STRINGS
from keymend.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_stream,
    start_stream,
)


def string_copies_table(spark: SparkSession, destination: str) -> VersionedTable:
    """Return the output table of `monitor_string_copies`."""
    return VersionedTable(spark, destination, STRING_KEY, prune=True)


def monitor_string_copies(
    spark: SparkSession,
    source: str,
    destination: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of duplicate strings, to detect a recurrence of the duplication bug.

    Each group has its minimum and maximum id, ``n_rows``, and ``n_mixed`` (rows with a mixed-case lookup key).

    The state holds each string's SHA-256 digest instead of its text, so state size is independent of string length.
    A group is updated only when one of its rows arrives, and that row supplies the text.
    """
    strings = read_stream(spark, source, SCHEMAS[STRINGS], options)
    strings = strings.withColumn("digest", unhex(sha2("string_value", 256)))
    keys = ["digest", "string_crc"]
    metrics = {
        "before_id": F.min("id"),
        "after_id": F.max("id"),
        "n_rows": count("*"),
        "n_mixed": count_if(is_mixed_case("string_end_lower")),
    }
    groups = (
        strings.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .filter("n_rows > 1")
    )
    groups_and_texts = groups.unionByName(
        strings.select(*keys, "string_value"), allowMissingColumns=True
    )
    table = string_copies_table(spark, destination)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        first_non_null = (
            first(name, ignorenulls=True).alias(name)
            for name in ("string_value", *metrics)
        )
        table.upsert(
            batch_df.groupBy(*keys)
            .agg(*first_non_null)
            .dropna(subset="n_rows")
            .select(*STRING_KEY, *metrics)
        )

    return start_stream(
        groups_and_texts, table.folder, upsert_batch, table.has_version, options
    )


def id_map_table(spark: SparkSession, destination: str) -> VersionedTable:
    """Return the output table of `maintain_id_map`."""
    return VersionedTable(spark, destination, "from_id", prune=True)


def maintain_id_map(
    spark: SparkSession,
    source: str,
    destination: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the latest redirect per ``from_id``. A late-arriving older record never overwrites a newer one."""
    redirects = get_latest_redirects(
        read_stream(spark, source, REDIRECT_SCHEMA, options)
    )
    table = id_map_table(spark, destination)
    return start_stream(
        redirects,
        table.folder,
        lambda batch_df, _: table.upsert(batch_df),
        table.has_version,
        options,
    )
