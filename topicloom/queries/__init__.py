"""Named queries over a folder of tables.

Every public function in ``MODULES`` takes a session and the folder path, and returns a DataFrame.
Queries write any outputs to the application's scratch folder; to keep them, run the underlying
job with your own output paths.

The ``*_sql`` modules hold reference implementations of the queries with exact results, written in
DuckDB SQL over views named after the tables. The tests compare the two implementations.
"""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "loading",
    "archive",
    "preparation",
    "terms",
    "tags",
    "training",
    "scoring",
    "streams",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return discover_queries(
        *[importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
