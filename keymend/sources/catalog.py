"""Read and write tables in a schema of the session catalog."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keymend.concurrency import map_concurrently
from keymend.errors import DestinationInUseError
from keymend.functions.columns import quoted
from keymend.sources.schemas import Schemas, open_validated_tables
from keymend.sources.scratch import get_compact_codec

# A catalog commits one table at a time, so this schema property is set last as a commit marker for all tables.
COMPLETE_PROPERTY = "keymend.complete"


@dataclass(frozen=True)
class CatalogSchema:
    """A schema, optionally catalog-qualified, with an optional table name prefix."""

    spark: SparkSession
    name: str
    table_prefix: str = ""

    @property
    def _schema(self) -> str:
        return ".".join(map(quoted, self.name.split(".")))

    def _table(self, name: str) -> str:
        return f"{self._schema}.{quoted(self.table_prefix + name)}"

    def _save(self, df: DataFrame, table_name: str) -> None:
        """Save a table. Parquet uses `get_compact_codec`; other formats use their default compression."""
        is_parquet = (
            self.spark.conf.get("spark.sql.sources.default").lower() == "parquet"
        )
        options = {"compression": get_compact_codec(self.spark)} if is_parquet else {}
        df.write.saveAsTable(table_name, **options)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def read(self, schemas: Schemas) -> dict[str, DataFrame]:
        """Read the declared tables by qualified name and validate their schemas."""
        return open_validated_tables(
            self.spark,
            schemas,
            lambda name: (
                self.spark.table(self._table(name)) if self.has_table(name) else None
            ),
        )

    def snapshot(self, schemas: Schemas) -> dict[str, DataFrame]:
        """Delegate to `read`, since catalog tables are cheap to rescan."""
        return self.read(schemas)

    def is_complete(self) -> bool:
        """Return whether a `commit` to this schema has completed."""
        if not self.spark.catalog.databaseExists(self._schema):
            return False
        description = self.spark.sql(
            f"DESCRIBE SCHEMA EXTENDED {self._schema}"
        ).collect()
        return any(
            f"({COMPLETE_PROPERTY},true)" in value
            for key, value in description
            if key == "Properties"
        )

    def require_free(self, names: Iterable[str]) -> None:
        """Raise if any of the tables already exist or the schema is marked complete."""
        if existing_tables := [name for name in names if self.has_table(name)]:
            raise DestinationInUseError(
                f"schema {self.name} already has {', '.join(existing_tables)}"
            )
        if self.is_complete():
            raise DestinationInUseError(
                f"schema {self.name} already holds a committed result"
            )

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write new tables independently, creating the schema if needed, without marking it complete."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        map_concurrently(
            self.spark, tables, lambda name: self._save(tables[name], self._table(name))
        )

    def commit(self, tables: Mapping[str, DataFrame]) -> None:
        """Commit the tables as a unit, creating the schema if needed.

        Tables are written under staging names and renamed only after all writes succeed. On failure, the
        tables created by this call are dropped. If the process is killed mid-commit, `is_complete` stays false.
        """
        self.require_free(tables)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        attempt_id = uuid.uuid4().hex[:12]
        created_tables = {
            name: self._table(f"{name}_staging_{attempt_id}") for name in tables
        }
        try:
            map_concurrently(
                self.spark,
                tables,
                lambda name: self._save(tables[name], created_tables[name]),
            )
            for name in tables:
                self.spark.sql(
                    f"ALTER TABLE {created_tables[name]} RENAME TO {quoted(self.table_prefix + name)}"
                )
                created_tables[name] = self._table(name)
            self.spark.sql(
                f"ALTER SCHEMA {self._schema} SET PROPERTIES ('{COMPLETE_PROPERTY}' = 'true')"
            )
        except Exception:
            for table_name in created_tables.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            raise
