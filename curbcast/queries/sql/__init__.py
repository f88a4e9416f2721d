"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements favor clarity over performance, and the tests compare the Spark queries against them. A file
`<name>.sql` may declare dependencies on its first line, such as

    -- uses: trip_csv_ingest as trips, area_history

to include other files as CTEs. With `as`, the CTE takes the alias and shadows that name in all subsequent SQL.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _collect_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Recursively add a file's dependencies to `ctes`, followed by its own SQL."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        first_line, _, sql = sql.partition("\n")
        for entry in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            dependency, _, alias = entry.strip().partition(" as ")
            if alias:
                ctes[alias] = build_statement(dependency)
            elif dependency not in ctes:
                _collect_with_dependencies(dependency, ctes)
    ctes[name] = sql


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_with_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"
