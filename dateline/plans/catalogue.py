"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dateline.plans import (
    articles,
    corpus,
    dashboards,
    events,
    feed,
    ingest,
    messages,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: function
        for module in (
            feed,
            events,
            ingest,
            messages,
            corpus,
            models,
            articles,
            dashboards,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
