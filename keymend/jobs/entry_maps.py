"""Repair the audit log separately from the rest of the store, using precomputed, persisted id maps.

The log is large and append-only. Most of it can be repaired while the application is running, leaving only
the latest export to process during downtime.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keymend.operators.rewrite import Rewrite
from keymend.plans.repair import RepairPlan, repoint_entries
from keymend.sources.files import SharedPath
from keymend.sources.parquet import read_manifest, read_tables, write_with_manifest
from keymend.sources.scratch import materialize_if_large, scratch_scope
from keymend.sources.versioned import VersionedTable
from keymend.store import ID_MAP_SCHEMA


@dataclass(frozen=True)
class EntryMaps:
    """The app and value id maps used to remap foreign keys in audit entries."""

    app_map: DataFrame
    value_map: DataFrame

    @classmethod
    def save(cls, plan: RepairPlan, destination: str) -> Self:
        """Write the plan's id maps to a new folder and return the saved maps."""
        maps = {"app_map": plan.app_map, "value_map": plan.value_map}
        return cls(**write_with_manifest(maps, SharedPath(plan.spark, destination)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the id maps written by `save`."""
        read_manifest(SharedPath(spark, folder))
        return cls(
            **read_tables(
                spark, folder, {"app_map": ID_MAP_SCHEMA, "value_map": ID_MAP_SCHEMA}
            )
        )

    def repoint(self, entries: DataFrame) -> Rewrite:
        return repoint_entries(entries, self.app_map, self.value_map)


def merge_export(
    export: DataFrame, export_no: int, maps: EntryMaps, destination: str
) -> VersionedTable:
    """Remap the foreign keys in an audit log export and upsert it by id into the table at ``destination``.

    Exports may overlap and contain duplicates. Each row records the ``export_no`` that last wrote it.
    Merging an export is idempotent.
    """
    table = VersionedTable(export.sparkSession, destination, "id")
    with scratch_scope():
        entries = materialize_if_large(export.dropDuplicates(["id"]))
        table.upsert(maps.repoint(entries).result(export_no=lit(export_no)))
    return table
