"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditmart.queries import (
    bronze,
    labels,
    maintenance,
    models,
    monthly,
    portfolio,
    profiling,
    silver,
    stores,
)

MODULES = (
    bronze,
    silver,
    labels,
    stores,
    monthly,
    maintenance,
    profiling,
    portfolio,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `MODULES` that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
