"""Independent DuckDB reference SQL that computes each query's exact result from the input tables.

These statements favour clarity over scalability: windows over whole stations, all-pairs joins,
recursion. A ``-- uses: a, b`` line declares the other files that a statement reads as tables.
"""

import re
from importlib import resources


def exists(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
