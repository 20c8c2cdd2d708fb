"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changewatch.queries import (
    alerts,
    changes,
    checks,
    fetches,
    history,
    models,
    monitor,
    pages,
    snapshots,
    steps,
    streams,
    watchlist,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    monitor,
    watchlist,
    pages,
    fetches,
    checks,
    changes,
    history,
    snapshots,
    alerts,
    streams,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions, keyed by name and in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if its module defines none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
