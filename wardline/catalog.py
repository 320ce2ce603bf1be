"""Registry of named queries and their reference SQL. Each query takes a SparkSession and a raw table directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("wardline.plans", "wardline.jobs")
_SHARED_CTES_PATH = Path(__file__).parent / "plans" / "sql" / "shared_terms.sql"
_query_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function under its name so that `wardline query <name>` can run it."""
    _query_registry[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))


def get_reference_sql(function: Query) -> str | None:
    """Return the query's DuckDB reference SQL from `sql/<name>.sql` next to its module, or None if there is none."""
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs (`facts`, `facilities`, `history`, etc.) to a SELECT statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select_sql}\n)"
