"""Predefined queries over a snapshot. Each takes a SparkSession and the snapshot folder.

A query that wraps a job restores the required zones into a working folder, runs the job
there and returns the output as read back from storage.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dropmill.queries import (
    archives,
    conversions,
    extracted,
    landing,
    population,
    published,
    registry,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries keyed by name, for use by the CLI."""
    modules = (
        conversions,
        landing,
        archives,
        registry,
        extracted,
        published,
        population,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
