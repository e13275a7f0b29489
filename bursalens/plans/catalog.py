"""Catalog of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bursalens.plans import companies, filings, news, prices, streams


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (prices, filings, news, companies, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
