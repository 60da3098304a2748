"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltledger.plans import (
    anomalies,
    deliveries,
    forecasts,
    histories,
    loading,
    overview,
    rankings,
    readings,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_LOAD_MODULES = (loading, readings, deliveries, stored, streams)
_ANALYSIS_MODULES = (overview, rankings, anomalies, histories, forecasts)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_LOAD_MODULES, *_ANALYSIS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
