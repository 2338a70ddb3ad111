"""Validate tables against their declared schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keymend.concurrency import map_concurrently
from keymend.errors import SchemaError

Schemas = Mapping[str, StructType]


def find_schema_errors(
    name: str, df: DataFrame | None, expected_schema: StructType
) -> list[str]:
    """Return a table's schema error messages. Pass ``None`` for a missing table. Extra columns are allowed."""
    if df is None:
        return [f"table {name} is missing"]
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {name}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {name}.{field.name} is {actual}, not {expected}")
    return errors


def validate_schemas(tables: Mapping[str, DataFrame | None], schemas: Schemas) -> None:
    """Raise a single `SchemaError` listing any missing tables, missing columns and type mismatches."""
    errors = [
        error
        for name, expected_schema in schemas.items()
        for error in find_schema_errors(name, tables.get(name), expected_schema)
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def open_validated_tables(
    spark: SparkSession, schemas: Schemas, open_table: Callable[[str], DataFrame | None]
) -> dict[str, DataFrame]:
    """Open and validate every declared table. ``open_table`` must return ``None`` for a missing table."""
    tables = map_concurrently(spark, schemas, open_table)
    validate_schemas(tables, schemas)
    return tables
