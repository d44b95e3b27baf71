"""Skew-safe running aggregates over ordered rows, splitting hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

_SMALL_ROW_COUNT = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value``, with a function that merges an earlier and a later partial result."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later)
    )


def count_before() -> RunningAggregate:
    """Return an aggregate for the number of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the maximum over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def last_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last non-null value in preceding rows."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the strictly preceding rows with the same key.

    Equivalent to a window from unbounded preceding to the previous row, but scales to a key of any
    size, or to the whole table if ``keys`` is empty. A regular window is used only after checking
    that there is no hot key larger than an average shuffle partition. ``order_by`` must be unique
    within a key. ``df`` is read up to three times.
    """
    if not keys:
        return _aggregate_with_range_partitions(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, aggs
        ).drop("_all")
    if _has_hot_key(df, keys):
        return _aggregate_with_range_partitions(df, keys, order_by, aggs)
    windowed = _aggregate_with_window(df, keys, order_by, aggs)
    return windowed.withColumns(
        {name: agg.merge(F.lit(None), name) for name, agg in aggs.items()}
    )


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    max_key_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return total_rows is not None and max_key_rows > max(
        _SMALL_ROW_COUNT, total_rows / num_partitions
    )


def _aggregate_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )


def _aggregate_with_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate within similarly sized range partitions, then merge in the results of earlier partitions.

    Only a partition's first key can start in an earlier partition, so one prefix row per partition is enough.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partials = materialize(
        _aggregate_with_window(partitioned, ["_slice", *keys], order_by, aggs)
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    prefixes = F.broadcast(_compute_partition_prefixes(partials, keys, order_by, aggs))
    joined = skew_safe_join(partials, prefixes, ["_slice", *keys], "left")
    return joined.select(
        *df.columns,
        *(
            agg.merge(f"_carried_{name}", name).alias(name)
            for name, agg in aggs.items()
        ),
    )


def _compute_partition_prefixes(
    partials: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For the first key of each partition, combine that key's partial aggregates from earlier partitions."""
    sort_key = F.struct(*keys, *order_by)
    inclusive_aggs = F.struct(
        *(agg.merge(name, agg.value).alias(name) for name, agg in aggs.items())
    )
    summaries = partials.groupBy("_slice").agg(
        F.array(F.min(sort_key), F.max(sort_key)).alias("ends"),
        F.max_by(inclusive_aggs, sort_key).alias("closing"),
    )
    boundaries = summaries.select(
        "_slice", "closing", F.posexplode("ends").alias("is_last", "position")
    ).selectExpr(
        "_slice",
        "is_last",
        "if(is_last = 1, closing, NULL) AS closing",
        *(f"position.{key}" for key in keys),
    )
    window = Window.partitionBy(*keys).orderBy("_slice", "is_last")
    prefix_columns = {
        f"_carried_{name}": agg.aggregate(f"closing.{name}").over(window)
        for name, agg in aggs.items()
    }
    return (
        boundaries.withColumns(prefix_columns)
        .filter("is_last = 0")
        .select("_slice", *keys, *prefix_columns)
    )
