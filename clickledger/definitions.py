"""Reference SQL definitions of the queries, for documentation and testing.

Each package keeps them in its ``sql`` folder, one file per relation, in DuckDB's dialect. They use
the simplest formulation, including range joins and unbounded per-user windows, so they are
independent of the Spark implementations and only suitable for small data.

A file declares its dependencies in a line like ``-- uses: a, b``. The entry ``a as t`` substitutes
``a`` for the table or relation ``t`` in everything listed after it.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


def names() -> set[str]:
    """Return the names of all relations with a SQL definition."""
    return set(_files())


def build_sql(name: str) -> str:
    """Build a self-contained query for the relation, inlining its dependencies as CTEs."""
    steps: dict[str, str] = {}
    _add_dependencies(name, steps)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in steps.items())
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_files()[name]})\n"
        if steps
        else _files()[name]
    )


def _add_dependencies(name: str, steps: dict[str, str]) -> None:
    for entry in _uses(name):
        dependency, _, alias = entry.partition(" as ")
        if alias or any(" as " in nested_entry for nested_entry in _uses(dependency)):
            # Use a self-contained query so the substitution doesn't leak into other relations.
            steps[alias or dependency] = build_sql(dependency)
        elif dependency not in steps:
            _add_dependencies(dependency, steps)
            steps[dependency] = _files()[dependency]


def _uses(name: str) -> list[str]:
    lines = (
        line for line in _files()[name].splitlines() if line.startswith(_USES_PREFIX)
    )
    return [
        entry for line in lines for entry in line.removeprefix(_USES_PREFIX).split(", ")
    ]


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
