"""Read and write folders of Parquet tables. Table ``name`` is stored as the file or folder ``name.parquet``."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keymend.concurrency import map_concurrently
from keymend.errors import DestinationInUseError, IncompleteDataError
from keymend.sources.files import OwnedFolder, SharedPath
from keymend.sources.schemas import Schemas, open_validated_tables, validate_schemas
from keymend.sources.scratch import get_compact_codec, write_and_read

# Multi-table writes aren't atomic, so a job writes this file last as a commit marker for all tables.
MANIFEST_FILE = "_COMPLETE.json"
# Commit marker for the files of a single table.
PUBLISHED_MARKER = "_PUBLISHED"


def table_path(folder: SharedPath, name: str) -> SharedPath:
    return folder / f"{name}.parquet"


def open_table(folder: SharedPath, name: str) -> DataFrame | None:
    """Read a table without schema validation, or return ``None`` if it is missing."""
    path = table_path(folder, name)
    return folder.spark.read.parquet(str(path)) if path.exists() else None


def read_tables(
    spark: SparkSession, folder: str, schemas: Schemas
) -> dict[str, DataFrame]:
    """Read the declared tables from a folder and validate their schemas, keeping any extra columns."""
    return ParquetFolder(spark, folder).snapshot(schemas)


@dataclass(frozen=True)
class ParquetFolder:
    """A storage location backed by a folder of Parquet tables, with an optional table name prefix."""

    spark: SparkSession
    path: str
    table_prefix: str = ""

    @property
    def folder(self) -> SharedPath:
        return SharedPath(self.spark, self.path)

    def snapshot(self, schemas: Schemas) -> dict[str, DataFrame]:
        return open_validated_tables(
            self.spark,
            schemas,
            lambda name: open_table(self.folder, self.table_prefix + name),
        )

    def require_free(self, names: Iterable[str]) -> None:
        """Raise if the folder is not empty, since the manifest will mark its entire contents as complete."""
        self.folder.require_empty()

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        write_tables(
            {self.table_prefix + name: df for name, df in tables.items()}, self.folder
        )

    def commit(self, tables: Mapping[str, DataFrame]) -> None:
        write_with_manifest(
            {self.table_prefix + name: df for name, df in tables.items()}, self.folder
        )


class TableFolder(Mapping[str, DataFrame]):
    """A lazy mapping of a folder's declared tables, each read and validated on first access."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Schemas):
        self._folder = SharedPath(spark, folder)
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            expected_schema = self._schemas[name]
            df = open_table(self._folder, name)
            validate_schemas({name: df}, {name: expected_schema})
            self._opened[name] = df
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)


def write_tables(
    tables: Mapping[str, DataFrame], folder: SharedPath
) -> dict[str, DataFrame]:
    """Write the tables concurrently and read them back. The tables must not already exist."""
    return map_concurrently(
        folder.spark,
        tables,
        lambda name: write_and_read(
            tables[name], table_path(folder, name), compact=True
        ),
    )


def write_with_manifest(
    tables: Mapping[str, DataFrame], folder: SharedPath
) -> dict[str, DataFrame]:
    """Write the tables to a new folder with `write_tables`, then mark it complete."""
    written_tables = write_tables(tables, folder.require_empty())
    mark_complete(folder, {"tables": list(written_tables)})
    return written_tables


def publish(
    df: DataFrame, path: SharedPath, staging_root: SharedPath | None = None
) -> OwnedFolder:
    """Write a table so that, after a crash at any point, it is either fully published or safe to retry.

    The data is staged in a hidden folder under ``staging_root`` (default: the parent of ``path``) and then renamed.
    The commit marker is written last because object stores rename file by file. Uncommitted output from an
    earlier attempt is moved aside, not deleted.
    """
    if is_published(path):
        raise DestinationInUseError(f"{path} has been published already")
    folder = OwnedFolder(staging_root or path.parent(), "_staging")
    try:
        df.write.mode("append").parquet(
            str(folder), compression=get_compact_codec(df.sparkSession)
        )
    except Exception:
        folder.remove()
        raise
    if path.exists():
        path.move_to(OwnedFolder(path.parent(), "_unfinished") / "rows")
    folder.move_to(path)
    (path / PUBLISHED_MARKER).write_json({})
    return folder


def is_published(path: SharedPath) -> bool:
    return (path / PUBLISHED_MARKER).exists()


def mark_complete(folder: SharedPath, manifest: Mapping[str, Any]) -> None:
    (folder / MANIFEST_FILE).write_json(manifest)


def is_complete(folder: SharedPath) -> bool:
    return (folder / MANIFEST_FILE).exists()


def read_manifest(folder: SharedPath) -> dict[str, Any]:
    if not is_complete(folder):
        raise IncompleteDataError(
            f"{folder} has no {MANIFEST_FILE}, so the job that wrote it did not finish"
        )
    return (folder / MANIFEST_FILE).read_json()
