"""Predefined queries: functions of ``(spark, data_dir)`` that run one job on a snapshot.

The snapshot is read-only. Jobs that write use a fresh store in scratch space. Where a query can be
expressed in plain SQL, ``sql/<query>.sql`` holds a reference implementation in DuckDB's dialect,
and the tests compare the query's result against it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

# Fixed as-of timestamp, so that query results are reproducible.
RUN_TIME = datetime(2025, 1, 20)


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` with its dependencies inlined."""
    return inline_sql_dependencies(
        files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def inline_sql_dependencies(sql: str) -> str:
    """Inline the SQL files listed in a ``-- uses:`` directive as CTEs."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_sql(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = (
        import_module(f"{__name__}.{entry.name}") for entry in iter_modules(__path__)
    )
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
