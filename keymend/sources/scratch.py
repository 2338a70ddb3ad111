"""Materialize intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage, and gives Spark accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keymend.concurrency import map_concurrently
from keymend.errors import KeymendError
from keymend.sources.files import OwnedFolder, SharedPath
from keymend.sources.sizes import is_estimated_small

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "folders_of_scope", default=None
)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode.

    Operators call this regardless of input size, so that a missing setting is caught on small data too.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise KeymendError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def get_scratch_root(spark: SparkSession) -> SharedPath:
    return SharedPath(spark, require_checkpoint_dir(spark))


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    folder = OwnedFolder(get_scratch_root(spark), f"keymend-{purpose}").remove_at_exit()
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block, including any materialized data."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def get_compact_codec(spark: SparkSession) -> str:
    """Return the session's configured Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_and_read(
    df: DataFrame, path: SharedPath, *, compact: bool = False
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. If ``compact``, compress with `get_compact_codec`."""
    df.write.parquet(
        str(path), compression=get_compact_codec(df.sparkSession) if compact else None
    )
    return path.spark.read.schema(df.schema).parquet(str(path))


def materialize(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. See `create_scratch_folder` for the result's lifetime."""
    return write_and_read(
        df, create_scratch_folder(df.sparkSession, "frozen") / "rows", compact=compact
    )


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize one or more tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, tables, lambda name: materialize(tables[name], compact=True)
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to give Spark accurate size statistics, unless it is already estimated to be small."""
    require_checkpoint_dir(df.sparkSession)
    return df if is_estimated_small(df) else materialize(df)
