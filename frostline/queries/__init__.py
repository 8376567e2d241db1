"""Predefined queries over a data folder, each a function of ``(spark, data_dir)`` returning a DataFrame.

A data folder contains the Parquet tables in :data:`frostline.schemas.TABLE_SCHEMAS`. Queries that run a job
use a new folder under ``spark.checkpoint.dir``; call the job directly to choose the folder.
Each module has a companion ``_sql`` module with an independent reference implementation in DuckDB SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "downloads",
    "files",
    "monthly",
    "quality",
    "weather",
    "climate",
    "spatial",
    "estimates",
    "streams",
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``TOPICS`` modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
