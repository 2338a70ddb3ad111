"""A versioned Parquet table with atomic updates, for clusters without a transactional table format."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, lit, max_by, struct

from keymend.arguments import column_names
from keymend.errors import IncompleteDataError
from keymend.operators.stacking import union_all
from keymend.sources.files import OwnedFolder, SharedPath
from keymend.sources.parquet import PUBLISHED_MARKER, publish
from keymend.sources.scratch import materialize, scratch_scope

_VERSION_PATTERN = re.compile(r"(\d{10})-(snapshot|upserts)")


class VersionedTable:
    """A folder of numbered versions, each either a full snapshot or the rows upserted since the previous version.

    Versions are immutable and committed atomically, so a failed write leaves the table unchanged.
    An upsert writes only the incoming rows; after ``max_upserts`` upserts, the next one compacts the table
    into a new snapshot. Concurrent writers are not supported.

    With ``prune``, an instance deletes the versions it wrote once two newer snapshots exist, which gives
    readers time to finish. All other old versions are retained: see `superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str | Sequence[str],
        max_upserts: int = 32,
        prune: bool = False,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.keys = column_names(keys)
        self._max_upserts = max_upserts
        self._prune = prune
        self._own_versions: dict[str, OwnedFolder] = {}

    def last_version(self) -> int:
        """Return the latest version number (zero-based), or -1 before the first write."""
        return max((int(name[:10]) for name in self._versions()), default=-1)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` was committed, even if it has since been deleted."""
        return version <= self.last_version()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        paths = [str(self.folder / name) for name in self._current_versions()]
        if not paths:
            raise IncompleteDataError(f"nothing has been written to {self.folder} yet")
        snapshot = self.spark.read.parquet(paths[0])
        return self._apply(
            snapshot,
            *(
                self.spark.read.schema(snapshot.schema).parquet(path)
                for path in paths[1:]
            ),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from `read`."""
        self._commit(rows, "snapshot")

    def upsert(self, rows: DataFrame) -> None:
        """Replace rows with matching keys and insert the rest. Keys must be unique in ``rows``; nulls compare equal."""
        n_current_versions = len(self._current_versions())
        if n_current_versions == 0:
            self.replace(rows)
        elif n_current_versions > self._max_upserts:
            with scratch_scope():
                self.replace(self._apply(self.read(), materialize(rows)))
        else:
            self._commit(rows, "upserts")

    def superseded(self) -> list[str]:
        """Return the version paths `read` no longer needs, for a retention policy to delete once readers finish."""
        current_versions = self._current_versions()
        return [
            str(self.folder / name)
            for name in self._versions()
            if name not in current_versions
        ]

    def _versions(self) -> list[str]:
        return [
            name
            for name in self.folder.folders_with(PUBLISHED_MARKER)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _current_versions(self) -> list[str]:
        versions = self._versions()
        snapshot_indices = [
            index for index, name in enumerate(versions) if name.endswith("snapshot")
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _commit(self, rows: DataFrame, kind: str) -> None:
        previous_snapshot = min(self._current_versions(), default="")
        name = f"{self.last_version() + 1:010d}-{kind}"
        self._own_versions[name] = publish(rows, self.folder / name)
        if self._prune and kind == "snapshot":
            for expired_version in [
                version for version in self._own_versions if version < previous_snapshot
            ]:
                self._own_versions.pop(expired_version).remove()

    def _apply(self, snapshot: DataFrame, *upserts: DataFrame) -> DataFrame:
        if not upserts:
            return snapshot
        latest_rows = (
            union_all(
                rows.withColumn("_order", lit(order))
                for order, rows in enumerate(upserts)
            )
            .groupBy(*self.keys)
            .agg(max_by(struct(*snapshot.columns), "_order").alias("_row"))
            .select("_row.*")
        )
        upserted_keys = union_all(rows.select(*self.keys) for rows in upserts).alias(
            "new"
        )
        join_condition = [equal_null(f"old.{key}", f"new.{key}") for key in self.keys]
        return (
            snapshot.alias("old")
            .join(upserted_keys, join_condition, "anti")
            .unionByName(latest_rows)
        )
