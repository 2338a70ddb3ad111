"""Pending updates and deletes for a single table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from keymend.functions.columns import quoted
from keymend.functions.conditions import any_of, is_distinct_from


@dataclass(frozen=True, eq=False)
class Rewrite:
    """A table's rows and the updates and deletes to apply to them.

    Old and new values are available on the same row, so counting or listing the changes takes a single
    pass and no join back to the input. This also works for tables without a key.

    Attributes:
        rows: The input rows, each exactly once, with any helper columns that the expressions need.
        columns: The table's columns in order, excluding helper columns.
        assignments: The new value of each column that may change.
        deleted: Predicate matching the rows to delete. Never null.
        names: Output names for ``columns``, if they differ from the names used in ``rows``.
    """

    rows: DataFrame
    columns: Sequence[str]
    assignments: Mapping[str, Column] = field(default_factory=dict)
    deleted: Column = field(default_factory=lambda: lit(False))
    names: Sequence[str] | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "Rewrite":
        """Create a no-op rewrite of ``df``."""
        return cls(df, df.columns)

    @property
    def outward_names(self) -> Sequence[str]:
        return self.names or self.columns

    def old(self, column: str) -> Column:
        return col(quoted(column))

    def new(self, column: str) -> Column:
        """Return the column's value after the rewrite."""
        return (
            self.assignments[column] if column in self.assignments else self.old(column)
        )

    def changed(self, column: str) -> Column:
        """Return a null-safe predicate for rows where the column changes, including deleted rows."""
        return is_distinct_from(self.new(column), self.old(column))

    @property
    def updated(self) -> Column:
        """Predicate matching the rows that change and are not deleted."""
        return ~self.deleted & any_of(
            self.changed(column) for column in self.assignments
        )

    def result(self, **extra_columns: Column) -> DataFrame:
        """Return the rewritten table in its original schema, with any extra columns appended."""
        return self._new_form(self.rows.filter(~self.deleted), extra_columns)

    def dropped(self) -> DataFrame:
        """Return the deleted rows with the assignments applied."""
        return self._new_form(self.rows.filter(self.deleted), {})

    def original(self) -> DataFrame:
        """Return the table before the rewrite."""
        return self.rows.select(*map(self.old, self.columns)).toDF(*self.outward_names)

    def touched(self) -> "Rewrite":
        """Return this rewrite filtered to the rows it updates or deletes."""
        return replace(self, rows=self.rows.filter(self.deleted | self.updated))

    def also_delete(self, condition: Column) -> "Rewrite":
        return replace(self, deleted=self.deleted | condition)

    def counts(self) -> DataFrame:
        """Return a single row with ``n_in``, ``n_updated`` and ``n_deleted``."""
        return self.rows.agg(*self._count_columns())

    def observed(self, observation: Observation) -> "Rewrite":
        """Return a copy of this rewrite that reports its `counts` to ``observation`` as the result is written."""
        return replace(
            self, rows=self.rows.observe(observation, *self._count_columns())
        )

    def _count_columns(self) -> list[Column]:
        return [
            count("*").alias("n_in"),
            count_if(self.updated).alias("n_updated"),
            count_if(self.deleted).alias("n_deleted"),
        ]

    def _new_form(
        self, rows: DataFrame, extra_columns: Mapping[str, Column]
    ) -> DataFrame:
        table_columns = (
            self.new(column).alias(name)
            for column, name in zip(self.columns, self.outward_names)
        )
        return rows.select(
            *table_columns,
            *(column.alias(name) for name, column in extra_columns.items())
        )
