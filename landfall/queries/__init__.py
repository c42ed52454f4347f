"""Predefined queries that run every job and report on a dataset folder, each a function of ``(spark, folder)``.

The queries use fixed specs and dates for one week of a shop's topics, write to scratch tables, and return the rows
read back. Where a result can be expressed in SQL, a ``..._SQL`` constant next to the function holds the equivalent
DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.queries import (
    corrections,
    landing,
    monitoring,
    profiling,
    recovery,
    steps,
    streams,
    upkeep,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by name."""
    return {
        name: query
        for module in (
            steps,
            landing,
            recovery,
            corrections,
            upkeep,
            monitoring,
            profiling,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
