"""Helpers for quoting column names and avoiding name collisions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats its dots and backticks as literal characters."""
    return "`" + name.replace("`", "``") + "`"


def all_quoted(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
