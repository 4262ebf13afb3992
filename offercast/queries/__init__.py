"""Named queries over a loan book, using the default settings.

Each query takes a SparkSession and the folder containing the book's tables, and returns a
DataFrame. Queries that run a job write its outputs to a scratch folder; call the job directly to
keep them. `sql/` contains DuckDB reference implementations that the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog(short: bool = False) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name, discovered from the public functions of this package's modules.

    If `short` is true, queries that fit models are replaced by those in `offercast.short_runs`.
    """
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                n: f for n, f in members if f.__module__ == module.name and n[0] != "_"
            }
    if short:
        short_runs = importlib.import_module("offercast.short_runs")
        queries = {
            name: getattr(short_runs, name, query) for name, query in queries.items()
        }
    return queries
