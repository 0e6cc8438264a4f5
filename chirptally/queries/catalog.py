"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chirptally.queries import (
    audience,
    feed,
    feed_streams,
    graphs,
    hashtags,
    maintenance,
    mentions,
    models,
    series,
    text,
    tweet_streams,
)

Query = Callable[..., DataFrame]

_MODULES = (
    feed_streams,
    feed,
    text,
    hashtags,
    mentions,
    series,
    audience,
    maintenance,
    tweet_streams,
    graphs,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def accepts_output_dir(query: Query) -> bool:
    """Return whether a query accepts an ``output_dir`` for persisting its job's tables."""
    return "output_dir" in inspect.signature(query).parameters
