"""Reference SQL, in the DuckDB dialect, that defines the expected result of each query for the tests.

Each file defines one result. A ``-- uses: a, b`` line declares the other files that it reads as tables.
"""

from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses:"


def load_definitions(folders: Iterable[Path] = (SQL_FOLDER,)) -> dict[str, str]:
    """Return one self-contained SQL statement per file, keyed by name, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.glob("*.sql")
    }
    return {
        name: _inline_dependencies(name, sql_by_name) for name in sorted(sql_by_name)
    }


def _parse_dependencies(sql: str) -> list[str]:
    dependency_lists = (
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    )
    return [name.strip() for names in dependency_lists for name in names.split(",")]


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _parse_dependencies(sql_by_name[current])
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
