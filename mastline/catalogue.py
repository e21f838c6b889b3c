"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mastline.analytics import queries as analytics
from mastline.audits import queries as audits
from mastline.history import queries as history
from mastline.learning import queries as learning
from mastline.plans import queries as plans
from mastline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module. Each takes a session and a data directory."""
    return {
        name: function
        for module in (plans, audits, history, analytics, streaming, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
