"""DuckDB reference SQL for independently validating the results of the Spark jobs.

Statements live in the ``sql`` directory next to each query's code and use brute force, not the grid.
A ``-- uses: a, b`` line declares dependencies on other files, which become CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def exists(name: str) -> bool:
    """Return whether a reference statement with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the statement with its dependencies as CTEs, ready to run on views of the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)$", _load_sql_files()[name], re.MULTILINE)),
    )
    return [
        *(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency)
        ),
        name,
    ]
