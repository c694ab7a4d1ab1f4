"""Load the SQL specifications that define each job's expected output.

Each package stores its specifications in its ``sql`` directory, one file per relation; they are not
installed with the package. They are DuckDB queries written for clarity rather than scale, and the tests
compare the Spark jobs against them. A file declares its dependencies in a ``-- uses:`` line. An
``-- include:`` line inlines another relation's full query, which reads tables from the enclosing scope.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

import tellerlake


def specified_names() -> set[str]:
    """Return the names of the relations that have a specification."""
    return set(_spec_files())


def specification(name: str) -> str:
    """Build a self-contained query for a relation that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{_read_spec_sql(relation)})"
        for relation in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _spec_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(tellerlake.__file__).parent.glob("*/sql/*.sql")
    }


def _read_spec_sql(name: str) -> str:
    return re.sub(
        r"-- include: (\w+)",
        lambda match: specification(match[1]),
        _spec_files()[name].read_text("utf-8"),
    )


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = re.findall(
        r"\w+",
        " ".join(
            re.findall(
                r"^-- uses:(.*)$", _spec_files()[name].read_text("utf-8"), re.MULTILINE
            )
        ),
    )
    return list(
        dict.fromkeys(
            [
                *(
                    relation
                    for dependency in dependencies
                    for relation in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
