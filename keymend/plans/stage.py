"""What the stages of a repair have in common."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from keymend.operators.rewrite import Rewrite
from keymend.plans.options import RepairOptions
from keymend.sources.work_tables import WorkTables
from keymend.store import SCHEMAS, Tables


class _AliasedTables(Mapping[str, DataFrame]):
    """A store in which every column beyond the declared ones is called ``extra_<position>``."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        declared = SCHEMAS[name].names
        names = [
            column if column in declared else f"extra_{position}"
            for position, column in enumerate(table.columns)
        ]
        return table if names == table.columns else table.toDF(*names)

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


class Stage:
    """A part of the repair: it reads the input ``tables`` and keeps its intermediate results in ``work``.

    Inside a stage, a table's further columns have neutral names, so that none can clash with a helper column.
    """

    def __init__(self, tables: Tables, options: RepairOptions, work: WorkTables):
        self._given = tables
        self.tables: Tables = _AliasedTables(tables)
        self.options = options
        self.work = work

    def _with_given_names(self, name: str, rewrite: Rewrite) -> Rewrite:
        return replace(rewrite, names=self._given[name].columns)


def work_table(build: Callable[[Any], DataFrame]) -> property:
    """Turn a method of a `Stage` into a property: the work table of the same name, built on first use."""

    @wraps(build)
    def get(stage: Stage) -> DataFrame:
        return stage.work.get_or_build(build.__name__, lambda: build(stage))

    return property(get)
