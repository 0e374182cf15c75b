"""Registry of queries and the SQL for their expected results."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgeloom.queries import (
    analytics,
    audits,
    collection,
    curation,
    documents,
    estimates,
    ingest,
    loads,
    models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    loads,
    documents,
    collection,
    curation,
    audits,
    streams,
    analytics,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for the query's expected result, or ``None`` if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )
