"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmate.plans import (
    end_to_end,
    evaluations,
    graphs,
    insights,
    learning,
    preparation,
    recommendations,
    similarities,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    end_to_end,
    preparation,
    similarities,
    recommendations,
    evaluations,
    insights,
    graphs,
    learning,
    updates,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
