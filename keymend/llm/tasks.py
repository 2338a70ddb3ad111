"""Helpers for running NumPy code inside Spark tasks on blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keymend.llm.arrays import lengths_to_offsets, run_offsets
from keymend.sources.files import OwnedFolder
from keymend.sources.scratch import get_scratch_root

# Equal-length arrays keyed by column name.
Columns = Mapping[str, Any]

BLOCK_BYTES = 1 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors once per session, so they don't need it installed."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        # The package was imported from an archive, which spark-submit already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = OwnedFolder(get_scratch_root(spark), "keymend-code").remove_at_exit()
    path = folder / f"{Path(str(folder)).name}.zip"
    path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path.qualified())


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split rows into slices of at most ``block_bytes`` of text plus one more row. Texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = run_offsets(starts // block_bytes).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying `block_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings, which are cast to ``schema``."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from _to_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``function`` to each block of ``df`` produced by `iter_text_blocks`."""
    return map_partitions(
        df,
        lambda batches: map(function, iter_text_blocks(batches, block_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to each group. The caller is responsible for bounding the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _to_table(function(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([columns[name] for name in schema.names], schema=schema)
