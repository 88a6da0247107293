"""Query discovery and reference SQL lookup.

Each feature package has a ``queries`` module whose public functions take a session and a data
directory. Where a result can be specified exactly, ``sql/<name>.sql`` next to that module holds a
reference implementation in plain DuckDB SQL, not tuned for scale. Tests compare each query against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "ingest",
    "quality",
    "warehouse",
    "reports",
    "plans",
    "streaming",
    "models",
)

# Common table expressions available to every reference statement.
_SHARED_DEFINITIONS = ("marketloom.warehouse", "shared_definitions")


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    modules = [import_module(f"marketloom.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the query's self-contained DuckDB reference SQL over the input tables, or None if it has none."""
    statement = _read_sql(query.__module__.rpartition(".")[0], query.__name__)
    return statement and with_shared_definitions(statement)


def with_shared_definitions(statement: str) -> str:
    return f"WITH {_read_sql(*_SHARED_DEFINITIONS)}SELECT * FROM (\n{statement})"


def _read_sql(package: str, name: str) -> str | None:
    file = resources.files(package) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
