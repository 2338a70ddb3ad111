"""Work tables: the named intermediate results of a job."""

import threading
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from keymend.sources.files import OwnedFolder, RunFolder
from keymend.sources.parquet import is_published, publish
from keymend.sources.scratch import (
    require_checkpoint_dir,
    create_scratch_folder,
    write_and_read,
)

TableBuilder = Callable[[], DataFrame]


class WorkTables:
    """Tables that are materialized once in scratch storage, accessed by name and dropped on request.

    When used as a context manager, drops its tables on exit. Instances can be shared between threads.
    """

    def __init__(self, spark: SparkSession):
        require_checkpoint_dir(spark)
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}
        self._folders: dict[str, OwnedFolder] = {}
        self._locks: dict[str, threading.Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def names(self) -> list[str]:
        return list(self._tables)

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` under an unused name and return the table."""
        if name in self._tables:
            raise ValueError(f"work table {name!r} exists; release it first")
        return self.get_or_build(name, lambda: df)

    def get_or_build(self, name: str, build: TableBuilder) -> DataFrame:
        """Return the named table, building and materializing it on first access."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._tables:
                self._tables[name] = self._freeze(name, build)
            return self._tables[name]

    def _freeze(self, name: str, build: TableBuilder) -> DataFrame:
        df = build()
        self._folders[name] = create_scratch_folder(self.spark, "work")
        return write_and_read(df, self._folders[name] / "rows", compact=True)

    def release(self, *names: str) -> None:
        """Drop the named tables, or all tables if none are given. DataFrames that read them become invalid."""
        for name in names or {*self._tables, *self._folders}:
            self._tables.pop(name, None)
            if name in self._folders:
                self._folders.pop(name).remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


class DurableWorkTables(WorkTables):
    """Work tables that persist in ``folder`` after the application exits, so a restarted run can reuse them.

    Each table is committed atomically.
    """

    def __init__(self, folder: RunFolder):
        super().__init__(folder.spark)
        self.folder = folder

    def drop(self) -> None:
        """Release all tables and delete the folder."""
        self.release()
        self.folder.remove()

    def _freeze(self, name: str, build: TableBuilder) -> DataFrame:
        if not is_published(self.folder / name):
            publish(build(), self.folder / name)
        return self.spark.read.parquet(str(self.folder / name))
