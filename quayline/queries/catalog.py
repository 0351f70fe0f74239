"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from quayline.queries import (
    extracts,
    loads,
    models,
    quality,
    raw_csv,
    reports,
    steps,
    streams,
    upkeep,
)

QUERY_MODULES = (
    extracts,
    loads,
    upkeep,
    raw_csv,
    quality,
    reports,
    models,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return each query's reference SQL, if defined in ``<module>_sql`` by its uppercase name."""
    statements = {}
    for name, function in all_queries().items():
        sql_module = f"{function.__module__}_sql"
        if find_spec(sql_module) and (
            statement := getattr(import_module(sql_module), name.upper(), None)
        ):
            statements[name] = statement
    return statements
