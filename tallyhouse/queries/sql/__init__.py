"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over speed and are designed independently of the Spark code, so they
can be used to cross-check it. They read the raw feeds as views named after their tables, and may
reference each other by file name.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """List the names of the available SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the named statement as a self-contained query."""
    return expand(f"SELECT * FROM {name}")


def expand(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    known_names, ctes = set(names()), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in known_names and name not in ctes:
                body = (
                    files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
                )
                collect_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}"
