"""Reference SQL definitions that the tests use to verify query results.

Each package keeps them in its ``sql`` folder, one file per query, in DuckDB's dialect. A line
``-- uses: a, b`` declares dependencies on other statements, which the file reads as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs so it reads only source tables."""
    ctes = [
        f"{name} AS (\n{statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+", "".join(re.findall(r"^-- uses:(.*)", statement, re.MULTILINE))
    )
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(statements()[dep]), dep)
    ]
