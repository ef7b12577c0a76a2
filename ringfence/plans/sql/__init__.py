"""Brute-force DuckDB reference queries over the input tables. The tests compare job results against them.

Each file holds one SELECT and is named after its job. CTEs shared by several jobs live in ``steps``.
A first line such as ``-- with: sound_chunks AS corpus, visible`` declares the file's dependencies.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_HEADER = "-- with: "


def names() -> list[str]:
    """Return the names of the jobs that have an exact SQL reference query."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the full SQL statement for a job or step, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add(name, "result", ctes)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{query})" for alias, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def _add(name: str, alias: str, ctes: dict[str, str]) -> None:
    path = f"{name}.sql" if name in names() else f"steps/{name}.sql"
    query = resources.files(__name__).joinpath(path).read_text(encoding="utf-8")
    if query.startswith(_DEPENDENCY_HEADER):
        for dependency in (
            query.splitlines()[0].removeprefix(_DEPENDENCY_HEADER).split(", ")
        ):
            dependency_name, _, dependency_alias = dependency.partition(" AS ")
            _add(dependency_name, dependency_alias or dependency_name, ctes)
    ctes.setdefault(alias, query)
