"""Discovery of named queries, each of which takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.analysis import queries as analysis
from riskloom.monitoring import queries as monitoring
from riskloom.plans import queries as plans
from riskloom.serving import queries as serving
from riskloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (analysis, serving, monitoring, plans, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
