"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staywatch.queries import (
    drift,
    evaluation,
    ingestion,
    preparation,
    scoring,
    streams,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            preparation,
            training,
            scoring,
            evaluation,
            drift,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
