"""Shared helpers for joins, deduplication, ranking and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns with the same names, allowing for heavily skewed keys in ``left``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A plain equi-join does not qualify when
    it directly precedes or follows a group-by on the same key. A null-safe join uses a different
    partitioning, so it qualifies unless it feeds another such join on the same key; in that case,
    materialize between the two.

    Null keys match each other. Spark still broadcasts a side that is small enough.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, joining on all columns of ``keys_df``."""
    return skew_safe_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, joining on all columns of ``keys_df``."""
    return skew_safe_join(df, keys_df.distinct(), keys_df.columns, "left_anti")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must be unique within a key.

    Each partition is partially aggregated before the shuffle. Columns are aggregated separately so
    that Spark can prune those the caller does not use.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    latest_values = (
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``place``.

    Spark applies the limit within each partition before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
