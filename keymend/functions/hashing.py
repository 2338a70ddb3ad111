"""Row hashing expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null indicators are included because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *(isnull(column) for column in columns))
