"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockpot.plans import (
    cleaning,
    evaluation,
    experiments,
    features,
    ingest,
    scoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (ingest, cleaning, features, experiments, scoring, evaluation, streams)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
