"""Query discovery for the CLI, which looks up predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from offblock import plans

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` that are annotated to return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries: dict[str, Query] = {}
    for module in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}."):
        queries |= get_module_queries(import_module(module.name))
    return queries


def format_query_list() -> str:
    """Format one line per query, with its name and the first line of its docstring."""
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in get_all_queries().items()
    }
    width = max(map(len, summaries))
    return "\n".join(
        f"{name:{width}}  {summary}" for name, summary in summaries.items()
    )
