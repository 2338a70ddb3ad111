"""Sum counts per distinct row in high-cardinality data, where partial aggregation barely reduces the row count.

A standard aggregate holds a task's entire input in a hash table, then shuffles it row by row at several times its
size on disk. This module shuffles rows as compressed columnar blocks and aggregates them one bucket at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from keymend.functions.columns import all_quoted
from keymend.functions.hashing import row_hash
from keymend.sources.sizes import get_broadcast_threshold

# Bytes of row data that a task buffers at a time, on either side of the shuffle.
BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 16
# With more buckets than this, a block has too few rows to compress well.
MAX_BUCKETS = 16_384
# Parquet encodings for random, increasing and frequently repeated numbers. Each is tried on TRIAL_ROWS rows per column.
NUMBER_ENCODINGS = ("BYTE_STREAM_SPLIT", "DELTA_BINARY_PACKED", "RLE_DICTIONARY")
TRIAL_ROWS = 65_536

_BYTE_COMPARABLE_TYPES = (
    IntegralType,
    DecimalType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def is_byte_comparable(df: DataFrame) -> bool:
    """Return whether value equality matches byte equality in every column. Floats and collated strings fail this."""
    return all(
        isinstance(field.dataType, _BYTE_COMPARABLE_TYPES)
        or field.dataType == StringType()
        for field in df.schema
    )


def sum_by_distinct_row(
    df: DataFrame,
    count_columns: Sequence[str],
    n_bytes: int,
    *,
    many_repeats: bool = False,
) -> DataFrame:
    """Sum the integer ``count_columns``, grouped by all other columns with nulls treated as equal. Sums come last.

    Args:
        n_bytes: Approximate size of ``df``, as given by `measure_size_bytes`. Affects the plan, never the result.
        many_repeats: Whether to pre-aggregate all rows before the shuffle, rather than only very frequent ones.
    """
    output_names = [
        *(name for name in df.columns if name not in count_columns),
        *count_columns,
    ]
    rows = df.select(*all_quoted(output_names)).toDF(
        *(f"c{position}" for position in range(len(output_names)))
    )
    keys = rows.columns[: -len(count_columns)]
    sum_columns = rows.columns[-len(count_columns) :]
    summed = rows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in sum_columns)
    )
    n_buckets = max(MIN_BUCKETS, n_bytes // BUCKET_BYTES + 1)
    if (
        n_bytes > get_broadcast_threshold(df.sparkSession)
        and n_buckets <= MAX_BUCKETS
        and is_byte_comparable(rows)
    ):
        summed = _sum_in_blocks(
            rows, keys, sum_columns, summed.schema, n_buckets, many_repeats
        )
    return summed.toDF(*output_names)


def _sum_in_blocks(
    rows: DataFrame,
    keys: list[str],
    sum_columns: list[str],
    schema: StructType,
    n_buckets: int,
    many_repeats: bool,
) -> DataFrame:
    """Shuffle rows as Parquet blocks and sum each bucket. UDFs are nested so executors don't need this library."""
    max_buffer_bytes = BUCKET_BYTES
    wide_types = (IntegerType, LongType, TimestampType, TimestampNTZType)
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, wide_types)
    ]
    write_options = {
        "compression": "zstd",
        "write_statistics": False,
        "store_schema": False,
    }

    def encode(block: pa.Table, encodings: dict[str, str]) -> bytes:
        dictionary_columns = [
            name for name, encoding in encodings.items() if encoding == "RLE_DICTIONARY"
        ]
        other_encodings = {
            name: encoding
            for name, encoding in encodings.items()
            if name not in dictionary_columns
        }
        sink = pa.BufferOutputStream()
        pq.write_table(
            block,
            sink,
            use_dictionary=dictionary_columns,
            column_encoding=other_encodings,
            **write_options,
        )
        return sink.getvalue().to_pybytes()

    def choose_encoding(block: pa.Table, name: str) -> str:
        sample = block.select([name]).slice(0, TRIAL_ROWS)
        return min(
            NUMBER_ENCODINGS, key=lambda encoding: len(encode(sample, {name: encoding}))
        )

    def sum_by_key(table: pa.Table) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(column, "sum") for column in sum_columns]
        )
        return sums.select(
            [*keys, *(f"{column}_sum" for column in sum_columns)]
        ).rename_columns([*keys, *sum_columns])

    def flush_buffer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        batches.clear()
        buckets = table["bucket"].to_numpy()
        table = table.drop_columns("bucket")
        blocks = {}
        encodings = {}
        n_trial_rows = 0
        for bucket, indices in enumerate(
            np.split(np.argsort(buckets, kind="stable"), np.bincount(buckets).cumsum())
        ):
            if len(indices):
                block = table.take(indices)
                if many_repeats or len(indices) > 2 * len(buckets) / n_buckets:
                    block = sum_by_key(block)
                if len(block) > 2 * n_trial_rows:
                    encodings = {
                        name: choose_encoding(block, name) for name in numeric_columns
                    }
                    n_trial_rows = len(block)
                blocks[bucket] = encode(block, encodings)
        return pa.record_batch(
            [pa.array(list(blocks), pa.int32()), pa.array(blocks.values())],
            ["bucket", "block"],
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= max_buffer_bytes:
                yield flush_buffer(buffer)
                n_bytes = 0
        if buffer:
            yield flush_buffer(buffer)

    def sum_bucket(blocks: pa.Table) -> pa.Table:
        tables = [
            pq.ParquetFile(block.as_buffer()).read(use_threads=False)
            for block in blocks["block"]
        ]
        return sum_by_key(pa.concat_tables(tables, promote_options="permissive"))

    bucket = pmod(row_hash(keys), lit(n_buckets)).cast("short")
    blocks = rows.withColumn("bucket", bucket).mapInArrow(
        encode_batches, "bucket int, block binary"
    )
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return (
        blocks.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(sum_bucket, nullable_schema)
    )
