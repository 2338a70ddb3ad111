"""Schema-agnostic deduplication and merge jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from keymend.arguments import On, column_names
from keymend.errors import IntegrityError
from keymend.operators.duplicates import duplicate_map
from keymend.operators.membership import keep_in
from keymend.operators.mutations import delete_matching, merge_matched
from keymend.operators.remap import remap_references
from keymend.sources.files import SharedPath
from keymend.sources.parquet import mark_complete, write_tables
from keymend.sources.scratch import scratch_scope
from keymend.sources.versioned import VersionedTable

ID_MAP = "id_map"


def merge_copies(
    tables: Mapping[str, DataFrame],
    parent: str,
    id_column: str,
    natural_key: str | Sequence[str],
    references: Mapping[str, str | Sequence[str]],
    destination: str,
) -> dict[str, DataFrame]:
    """Deduplicate the parent table by natural key, keeping the oldest row and remapping foreign keys to it.

    Args:
        tables: The parent and referencing tables, keyed by name.
        parent: The name of the table to deduplicate. Rows with a null in ``natural_key`` are never duplicates.
        references: Foreign key columns for each referencing table, which may include the parent itself.
        destination: A new output folder. It is marked complete after verifying that the written tables have no
            references to deleted rows; otherwise `IntegrityError` is raised.

    Returns:
        The written tables with all their columns, plus the applied id map under the `ID_MAP` key.
    """
    folder = SharedPath(tables[parent].sparkSession, destination).require_empty()
    with scratch_scope():
        duplicates = duplicate_map(tables[parent], natural_key, id_column, copies="all")
        id_map = write_tables(
            {ID_MAP: duplicates.select("after_id", "before_id")}, folder
        )[ID_MAP]
        merged = {
            parent: delete_matching(tables[parent], id_map, {id_column: "after_id"})
        }
        for name, columns in references.items():
            merged[name] = remap_references(
                merged.get(name, tables[name]), columns, id_map
            )
        written = write_tables(merged, folder)

        for name, columns in references.items():
            referenced_ids = written[name].select(
                explode(array(*column_names(columns))).alias("id")
            )
            if (
                dangling := keep_in(id_map, referenced_ids, {"after_id": "id"}).first()
            ) is not None:
                raise IntegrityError(
                    f"{name} still points at {dangling.after_id}, which was deleted from {parent}"
                )
    mark_complete(folder, {"tables": [*written, ID_MAP]})
    return {**written, ID_MAP: id_map}


def merge_into(
    table: VersionedTable, source: DataFrame, on: On, assignments: Mapping[str, str]
) -> None:
    """Update matched rows from ``source`` using `merge_matched` and commit the result as a new table version.

    Fails if multiple source rows match one target row. Any failure leaves the table unchanged for readers.
    """
    with scratch_scope():
        table.replace(merge_matched(table.read(), source, on, assignments))
