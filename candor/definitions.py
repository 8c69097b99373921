"""Reference DuckDB queries over the input tables, used to validate job results.

Each job's query is stored in ``sql/<job>.sql`` next to its code. It may reference the shared views in
``operators/sql``, which ``sql`` prepends as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent


@cache
def _load_sql_files(*packages: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for package in packages
        for path in (_ROOT / package).glob("sql/*.sql")
    }


def job_names() -> list[str]:
    """Return the names of the jobs that have an exact SQL equivalent."""
    return sorted(_load_sql_files("plans", "streaming"))


def sql(job_name: str) -> str:
    return with_views(_load_sql_files("plans", "streaming")[job_name])


def with_views(query: str) -> str:
    """Return ``query`` as a single statement, with the shared views it depends on prepended as CTEs."""
    views, ctes = _load_sql_files("operators"), {}

    def add_dependencies(sql_text: str) -> None:
        for name in re.findall(r"\w+", sql_text):
            if name in views and name not in ctes:
                add_dependencies(views[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{views[name]})"

    add_dependencies(query)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )
