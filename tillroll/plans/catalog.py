"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    arrivals,
    baskets,
    customers,
    feed,
    forecasts,
    graph,
    ingestion,
    summaries,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        ingestion,
        summaries,
        customers,
        baskets,
        graph,
        arrivals,
        forecasts,
        feed,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}


def writes_output(name: str) -> bool:
    """Return whether a query writes tables, as indicated by an `output_dir` parameter."""
    return "output_dir" in inspect.signature(QUERIES[name]).parameters


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
