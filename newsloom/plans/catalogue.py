"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans import crawl, scoring, store, streams, terms, training, words

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name, in source order."""
    return {
        name: value
        for module in (crawl, store, terms, training, scoring, words, streams)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }
