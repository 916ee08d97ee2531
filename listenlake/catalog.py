"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from listenlake.learning import queries as learning
from listenlake.plans import queries as plans
from listenlake.recommend import queries as recommend
from listenlake.reports import queries as reports
from listenlake.sources import queries as sources


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``queries`` functions by name. Each takes a session and a data directory."""
    return {
        name: query_fn
        for module in (reports, recommend, learning, sources, plans)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
