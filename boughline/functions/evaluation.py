"""Prevent expensive expressions, such as parsing, from being evaluated more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however many times ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream operators.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not inline the output of a generator such as ``explode``.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
