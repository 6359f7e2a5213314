"""Registry of built-in queries for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.queries import (
    cleaning,
    deliveries,
    dense,
    exploration,
    features,
    forecasts,
    incremental,
    quality,
    steps,
    streams,
)

_MODULES = (
    cleaning,
    quality,
    features,
    dense,
    exploration,
    deliveries,
    incremental,
    streams,
    forecasts,
    steps,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public ``(spark, data_dir)`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
