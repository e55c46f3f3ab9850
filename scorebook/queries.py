"""Query discovery, for callers that look up a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs import queries as jobs
from scorebook.models import queries as models
from scorebook.plans import queries as plans
from scorebook.quality import queries as quality
from scorebook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir)`` functions defined in the ``queries`` modules, by name."""
    return {
        name: function
        for module in (jobs, plans, quality, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
