"""Named queries over a data directory containing the five input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from boughline.plans import (
    clicks,
    enrichment,
    hierarchy,
    models,
    products,
    streams,
    topics,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (topics, hierarchy, enrichment, products, clicks, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
