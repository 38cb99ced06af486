"""Query registry and reference SQL for the queries with exact results.

A query is a public function ``(spark, data_dir)`` in a package's ``queries`` module. Its optional SQL definition
is the file of the same name in that package's ``sql`` directory, written in the DuckDB dialect.
"""

import inspect
import re
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "reporting",
    "market",
    "quality",
    "lifecycle",
    "search",
    "employers",
    "models",
    "streaming",
)

Query = Callable[..., DataFrame]


def all_queries(packages: Sequence[str] = PACKAGES) -> dict[str, Query]:
    """Return all queries in the given packages, keyed by name."""
    modules = [import_module(f"postingmill.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's equivalent self-contained SQL over the input tables, or None if it has none."""
    sql_file = (
        resources.files(query.__module__.removesuffix(".queries"))
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    return _expand(sql_file.read_text(encoding="utf-8"))


def _expand(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the shared CTEs in ``sql/name.sql``."""
    cte_dir = resources.files("postingmill") / "sql"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda m: _expand((cte_dir / f"{m[1]}.sql").read_text(encoding="utf-8")),
        sql,
    )
