"""Look up the built-in queries and their reference SQL.

The SQL in ``sql/`` targets DuckDB and favors clarity over scalability. It follows the same interpretation of
the rules as the Spark code, so comparing the two catches implementation bugs but not misinterpreted rules.
Each file defines one relation, and may select from the standard tables and from the dependencies listed on a
``-- uses:`` line. ``{{name}}`` expands to a relation's full statement so that it can run against substitute
tables. Helper relations that are not queries themselves are in ``sql/shared/``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from hearthline.queries import (
    audits,
    estimates,
    ingest,
    modelling,
    scenarios,
    streams,
    units,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files("hearthline.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (units, ingest, scenarios, estimates, audits, streams, modelling)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Queries with fitted, sampled or approximate results do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Return a self-contained SQL statement for the relation ``name``."""
    return prepend_ctes(_load_sql(name))


def prepend_ctes(statement: str) -> str:
    """Prepend a CTE for each direct and transitive dependency of ``statement``."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                add_dependencies(_load_sql(name))
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_sql(name)})"

    add_dependencies(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _load_sql(name: str) -> str:
    folder = _SQL_FOLDER if has_sql(name) else _SQL_FOLDER / "shared"
    return _INCLUDE_PATTERN.sub(
        lambda match: get_sql(match[1]),
        (folder / f"{name}.sql").read_text(encoding="utf-8"),
    )
