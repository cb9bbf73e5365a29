"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazemill.queries import (
    analysis,
    enrichment,
    incremental,
    jobs,
    models,
    quality,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            summaries,
            enrichment,
            quality,
            analysis,
            models,
            jobs,
            incremental,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
