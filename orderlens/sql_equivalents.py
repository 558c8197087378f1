"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

The statements are stored in a `sql` directory next to each package's queries and read views named after the tables.
They can use the CTEs in `shared_steps.sql` and include one another with `$name`.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming", "models")


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (files(f"orderlens.{package}") / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def _expand_includes(name: str) -> str:
    return re.sub(
        r"\$(\w+)", lambda match: _expand_includes(match[1]), _load_statements()[name]
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make the statement self-contained."""
    return f"{_expand_includes('shared_steps')}SELECT * FROM (\n{statement})"


def has_sql_equivalent(query_name: str) -> bool:
    """Return whether the query has a SQL equivalent. Estimates, samples and most models do not."""
    return query_name in _load_statements()


def sql_equivalent(query_name: str) -> str:
    """Return a self-contained SQL statement that produces the same rows as the query."""
    return with_shared_ctes(_expand_includes(query_name))
