"""Hierarchy traversal by pointer jumping, in O(log depth) passes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.operators.relational import union_all
from boughline.scratch import materialize_measuring

Fold = Callable[[Column, Column], Column]
"""Combines the values of two adjacent path segments, the one nearer the root first. Must be associative."""

JOINS_PER_PASS = 4


def topmost(upper: Column, _lower: Column) -> Column:
    """Return the ancestor's value, so that folding propagates the root's value to all descendants."""
    return upper


def fold_to_root(
    df: DataFrame,
    key: str,
    parent: str,
    folds: Mapping[str, Fold],
    abandon: Column | None = None,
) -> DataFrame:
    """Aggregate the ``folds`` columns along the path from each row to its root.

    ``key`` must be unique, and a null ``parent`` marks a root. The result has ``key``, ``depth`` and
    the folded columns of each row that reaches a root; rows that lead to a missing parent or a cycle
    are excluded. Unfinished paths matching the ``abandon`` predicate are pruned early, so that values
    do not keep growing around a cycle. In that predicate, ``parent`` is the next ancestor to visit.

    Each pass joins the unfinished paths to the paths of the previous pass, making them five times
    as long. Finished paths are materialized only once.
    """
    folds = {"depth": lambda upper, lower: upper + lower + 1, **folds}
    paths = unfinished = df.withColumn("depth", F.lit(0)).select(key, parent, *folds)
    finished: list[DataFrame] = []
    max_path_length = 1
    while True:
        max_path_length *= JOINS_PER_PASS + 1
        extended = _extend_walks(unfinished, paths, key, parent, folds)
        if abandon is not None:
            extended = extended.filter(F.isnull(parent) | ~abandon)
        extended, metrics = materialize_measuring(
            extended,
            unfinished=F.count(parent),
            deepest=F.expr(f"max(if({parent} IS NULL, depth, -1))"),
        )
        finished.append(extended.filter(F.isnull(parent)))
        # Depths are contiguous: if no finished path has the maximum length, no longer path can reach a root.
        if not metrics["unfinished"] or metrics["deepest"] < max_path_length - 1:
            return union_all(finished).drop(parent)
        unfinished = extended.filter(F.isnotnull(parent))
        paths = union_all([*finished[:-1], extended])


def find_cycle_members(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Return ``key`` and ``cycle_id`` (the smallest key in the cycle) for every row that is part of a cycle.

    Paths are extended as in :func:`fold_to_root`, and each pass keeps only the rows that some path
    now points to. This prunes all rows outside cycles while propagating each cycle's smallest key.
    """
    paths = df.filter(F.isnotnull(parent)).select(
        key, parent, F.col(key).alias("cycle_id")
    )
    previous_count = None
    while True:
        with_previous_id = paths.withColumn("_earlier_id", F.col("cycle_id"))
        extended, metrics = materialize_measuring(
            _extend_walks(with_previous_id, paths, key, parent, {"cycle_id": F.least}),
            count=F.count(key),
            relabelled=F.expr("count_if(cycle_id <> _earlier_id)"),
        )
        if metrics["count"] in (0, previous_count) and not metrics["relabelled"]:
            return extended.select(key, "cycle_id")
        previous_count = metrics["count"]
        referenced_keys = extended.select(F.col(parent).alias(key)).distinct()
        paths = extended.drop("_earlier_id").join(referenced_keys, key, "left_semi")


def _extend_walks(
    unfinished: DataFrame,
    paths: DataFrame,
    key: str,
    parent: str,
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Extend unfinished paths by repeatedly joining to ``paths``, dropping those whose next ancestor is missing.

    A path that reaches its root mid-pass uses its own key in the remaining joins, which avoids
    skew from a null join key.
    """
    upper = paths.selectExpr(
        *(f"{name} AS _upper_{name}" for name in (key, parent, *folds))
    )
    join_condition = F.expr(f"coalesce({parent}, {key}) <=> _upper_{key}")
    folded = {
        name: fold(F.col(f"_upper_{name}"), F.col(name))
        for name, fold in {parent: topmost, **folds}.items()
    }
    columns = [
        (
            F.nvl2(parent, folded[name], name).alias(name)
            if name in folded
            else F.col(name)
        )
        for name in unfinished.columns
    ]
    for _ in range(JOINS_PER_PASS):
        unfinished = unfinished.join(upper, join_condition).select(*columns)
    return unfinished
