"""Queries that run a stream over all available input and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keymend.jobs.entry_maps import EntryMaps
from keymend.queries.folder import get_table_path, plan_repair, create_scratch_output
from keymend.store import ENTRIES, REDIRECTS, STRINGS
from keymend.streaming import entries, monitors
from keymend.streaming.runner import StreamOptions

INPUT_BYTES_PER_STATE_PARTITION = 64 * 2**20


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table: str, start: Callable[..., StreamingQuery]
) -> str:
    """Stream an entire table and return the output folder. The state partition count scales with the known input size."""
    source = get_table_path(spark, data_dir, table)
    destination = create_scratch_output(spark)
    size_based_partitions = (
        source.fingerprint()["bytes"] // INPUT_BYTES_PER_STATE_PARTITION
    )
    options = StreamOptions(
        state_partitions=max(
            spark.sparkContext.defaultParallelism, size_based_partitions
        )
    )
    start(
        spark, str(source), destination=destination, options=options
    ).awaitTermination()
    return destination


def _build_entry_maps(spark: SparkSession, data_dir: str) -> EntryMaps:
    plan = plan_repair(spark, data_dir)
    return EntryMaps(plan.app_map, plan.value_map)


def stream_repoint_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap incoming audit entries and append each exactly once."""
    start = partial(
        entries.repoint_arriving_entries, maps=_build_entry_maps(spark, data_dir)
    )
    return entries.read_repointed_entries(
        spark, _run_stream_to_completion(spark, data_dir, ENTRIES, start)
    )


def stream_stale_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming audit entries that still reference duplicates, grouped by hour and app."""
    start = partial(
        entries.count_stale_writers, maps=_build_entry_maps(spark, data_dir)
    )
    return entries.read_stale_writers(
        spark, _run_stream_to_completion(spark, data_dir, ENTRIES, start)
    )


def stream_copy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming strings and maintain a table of duplicates."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, STRINGS, monitors.monitor_string_copies
    )
    return monitors.string_copies_table(spark, output_dir).read()


def stream_id_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest redirects into a table, handling late, duplicate and superseded records."""
    return monitors.id_map_table(
        spark,
        _run_stream_to_completion(spark, data_dir, REDIRECTS, monitors.maintain_id_map),
    ).read()
