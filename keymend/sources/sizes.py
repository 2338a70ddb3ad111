"""Determine whether a DataFrame is small enough to broadcast."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from keymend.functions.columns import quoted

# In-memory size of one field in a row, excluding any variable-width data.
BYTES_PER_FIELD = 8

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_UNITS = ("", "k", "m", "g", "t", "p")
_MAX_CACHE_ENTRIES = 1000
_size_cache: dict[tuple[int, int], int] = {}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold, without running a job.

    Spark starts from file sizes and assumes that filters keep every row and joins are Cartesian products, so it
    tends to overestimate. It does not account for compression or exploded rows: see `fits_broadcast`.
    """
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the estimated and measured sizes of ``df`` are within the broadcast threshold.

    Millions of sequential ids, or repeats of one long string, compress to a small file, so the estimate alone is
    not enough. Measurements are cached, so the same plan over the same files is measured once.
    """
    estimated_size = estimate_size_bytes(df)
    threshold = get_broadcast_threshold(df.sparkSession)
    if estimated_size > threshold:
        return False
    cache_key = df.semanticHash(), estimated_size
    if (measured_size := _size_cache.get(cache_key)) is None:
        if len(_size_cache) >= _MAX_CACHE_ENTRIES:
            _size_cache.clear()
        measured_size = _size_cache[cache_key] = measure_size_bytes(df.coalesce(1))
    return measured_size <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes. See `is_estimated_small` for caveats."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` in bytes, with one pass over its variable-width columns."""
    varlen = (
        col(quoted(field.name))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    size_exprs = (F.sum(octet_length(column.cast("string"))) for column in varlen)
    n_rows, *column_sizes = df.agg(count("*"), *size_exprs).collect()[0]
    return n_rows * BYTES_PER_FIELD * len(df.columns) + sum(
        size or 0 for size in column_sizes
    )
