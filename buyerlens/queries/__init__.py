"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables described by
:class:`buyerlens.sources.folder.DataFolder`, and returns a DataFrame. Queries that run a job write
its outputs to the application's scratch directory; call :mod:`buyerlens.plans` or
:mod:`buyerlens.streaming` directly to set the output paths.

The ``*_sql`` modules provide equivalent DuckDB SQL queries that the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Query modules, in pipeline order.
TOPICS = (
    "extracts",
    "transactions",
    "cleaning",
    "customers",
    "features",
    "modelling",
    "scoring",
    "segments",
    "workflows",
    "deliveries",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
