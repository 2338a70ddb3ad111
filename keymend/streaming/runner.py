"""Read a table as a stream and write each micro-batch exactly once.

Duplicates and redeliveries can arrive arbitrarily late, so these streams have no watermark and their state
grows with the number of keys. State is stored in RocksDB, on the executors' disks rather than their heaps.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keymend.errors import DestinationInUseError
from keymend.sources.files import SharedPath
from keymend.sources.scratch import scratch_scope

# The checkpoint lives inside the output folder, so that neither is moved or reset without the other.
CHECKPOINT = "_checkpoint"

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a stream.

    Attributes:
        every: The trigger interval, such as ``"1 minute"``. If unset, the stream processes all available
            data and stops.
        max_files: The maximum number of files per micro-batch.
        state_partitions: The number of state store partitions. It cannot change after the first start, so size
            it for the expected state growth. Defaults to ``spark.sql.shuffle.partitions``.
    """

    every: str | None = None
    max_files: int = 10_000
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_stream(
    spark: SparkSession, source: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Read ``source``, a folder of Parquet files or a single file, as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", options.max_files
    )
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{source[:-1]}[{source[-1]}]"
        if SharedPath(spark, source).is_file()
        else source
    )


def deduplicate_stream(stream: DataFrame, id_column: str = "id") -> DataFrame:
    """Deduplicate a stream by id, emitting each row in the first micro-batch that contains its id.

    Rows with the same id must be identical. Only ids are kept in state. ``dropDuplicates`` sends all duplicates of
    an id to one task, so each Arrow batch is deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def start_stream(
    updates: DataFrame,
    output: SharedPath,
    write_batch: Callable[[DataFrame, int], None],
    is_committed: Callable[[int], bool],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream in update mode, passing each micro-batch and its id to ``write_batch`` exactly once.

    ``write_batch`` must commit atomically, and ``is_committed`` must report whether a batch id was committed.
    Every action on a micro-batch reruns its stateful operators, so materialize it before reading it twice.
    """
    if not (output / CHECKPOINT).exists():
        output.require_empty()

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id + 1) or (
            batch_id > 0 and not is_committed(batch_id - 1)
        ):
            raise DestinationInUseError(
                f"{output} doesn't match its checkpoint, which is at batch {batch_id}"
            )
        if is_committed(batch_id):
            # The stream stopped between the sink's commit and Spark's. The replay only needs to rebuild the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                write_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if options.every is None
        else {"processingTime": options.every}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch_once)
        .trigger(**trigger)
    )
    with _override_state_settings(updates.sparkSession, options):
        return writer.option("checkpointLocation", str(output / CHECKPOINT)).start()


@contextmanager
def _override_state_settings(
    spark: SparkSession, options: StreamOptions
) -> Iterator[None]:
    """Temporarily override the state store settings. A stream copies the session configuration at startup."""
    overrides = {
        name: spark.conf.get(name, None) or default
        for name, default in _STATE_DEFAULTS.items()
    }
    if options.state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
