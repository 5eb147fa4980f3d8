"""Registry of predefined queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.queries import (
    baseline,
    content,
    factors,
    lists,
    pairs,
    ratings,
    similarity,
    splits,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ratings,
            similarity,
            pairs,
            splits,
            baseline,
            lists,
            content,
            factors,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
