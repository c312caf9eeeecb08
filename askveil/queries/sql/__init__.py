"""DuckDB reference SQL for the queries, written independently of the Spark code.

``<query>.sql`` holds a query's statement, and ``shared/<name>.sql`` defines a shared subquery. A
statement can select from either by name, which includes it as a common table expression (CTE).

DuckDB's JSON parser is more lenient than the library's and reformats numbers. The statements do not
compensate for this; affected payloads are tested against Python's parser instead.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_statements(*subfolder: str) -> dict[str, str]:
    entries = files(__name__).joinpath(*subfolder).iterdir()
    scripts = (entry for entry in entries if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8").strip()
        for entry in scripts
    }


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    sources = (
        s for s in re.findall(r"(?:FROM|JOIN)\s+(\w+)", queries[name]) if s in queries
    )
    return list(
        dict.fromkeys(
            cte for s in sources for cte in (*_resolve_dependencies(s, queries), s)
        )
    )


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_load_sql_statements())


def statement(name: str) -> str:
    """Build a query's self-contained SQL statement over views named after the input tables."""
    queries = _load_sql_statements() | _load_sql_statements("shared")
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]}\n)"
        for cte in (*_resolve_dependencies(name, queries), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
