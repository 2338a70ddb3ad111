"""Paths on the cluster's shared storage, accessed through the Hadoop FileSystem API.

This module never deletes arbitrary paths. Only an `OwnedFolder` or a `RunFolder` can be removed, and each has a
random name generated by the run that removes it.
"""

import json
import uuid
from typing import Any, Self

from pyspark.sql import SparkSession

from keymend.errors import DestinationInUseError

_STAGING_SUFFIX = ".keymend-draft"


class SharedPath:
    """A file or folder accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def folders_with(self, file_name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain ``file_name``."""
        matches = self._files.globStatus((self / "*" / file_name)._path) or []
        return sorted(status.getPath().getParent().getName() for status in matches)

    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the absolute path including its scheme, for use in path comparisons."""
        return self._files.makeQualified(self._path).toString()

    def overlaps(self, other: "SharedPath") -> bool:
        """Return whether the paths are equal or one contains the other."""
        shorter, longer = sorted(
            (f"{self.qualified()}/", f"{other.qualified()}/"), key=len
        )
        return longer.startswith(shorter)

    def fingerprint(self) -> dict[str, int]:
        """Return the file count, total size and modification time, for change detection."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return {
            "files": summary.getFileCount(),
            "bytes": summary.getLength(),
            "modified": modified_at,
        }

    def require_empty(self) -> Self:
        """Check that this path is missing or an empty folder, ignoring staging files, and return it."""
        if any(not name.endswith(_STAGING_SUFFIX) for name in self.names()):
            raise DestinationInUseError(
                f"{self} already holds data; choose a new folder"
            )
        return self

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent folder must."""
        if target.exists():
            raise DestinationInUseError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON file. See `write_bytes`."""
        self.write_bytes(json.dumps(content, indent=2, default=str).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically, so it can serve as a commit marker."""
        staging_path = SharedPath(
            self.spark, f"{self}.{uuid.uuid4().hex}{_STAGING_SUFFIX}"
        )
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_path.move_to(self)


class OwnedFolder(SharedPath):
    """A uniquely named folder that this process creates and can therefore safely delete."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def move_to(self, target: SharedPath) -> None:
        """Rename the folder and point this object at the new path."""
        super().move_to(target)
        self._path = target._path

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> Self:
        """Register the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
        return self

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


class RunFolder(SharedPath):
    """The work folder of a resumable run, named after the id generated when the run first started."""

    def __init__(self, parent: SharedPath, run_id: uuid.UUID):
        super().__init__(parent.spark, f"{parent}/_work-{run_id.hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
