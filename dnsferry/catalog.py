"""All queries by name. A query takes a session and a folder of tables, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dnsferry.graphs import queries as graph_queries
from dnsferry.learning import queries as model_queries
from dnsferry.operators import queries as step_queries
from dnsferry.plans import delivery_queries, upkeep_queries
from dnsferry.reports import queries as report_queries
from dnsferry.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    delivery_queries,
    step_queries,
    upkeep_queries,
    report_queries,
    stream_queries,
    graph_queries,
    model_queries,
)


def all_queries() -> dict[str, Query]:
    """The public functions of the query modules."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
