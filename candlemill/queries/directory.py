"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    audits,
    dashboard,
    feeds,
    loads,
    market,
    marts,
    models,
    stocks,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loads,
        feeds,
        marts,
        dashboard,
        audits,
        stocks,
        market,
        streams,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
