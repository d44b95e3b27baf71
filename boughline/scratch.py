"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative algorithms and plans that reuse a result truncate their lineage by writing Parquet there.
These tables survive executor loss, support column pruning, and give the optimizer accurate size
statistics, so Spark broadcasts them only when they really are small.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from boughline.sources.folders import Folder

# Writer options for tables of JSON text, which zstd compresses much better than Spark's default codec.
COMPACT = {"compression": "zstd"}

_scope_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_of_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="boughline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path under the checkpoint root."""
    path = f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    scratch_paths = _scope_folders.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in scratch_paths:
            Folder(spark, path).remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table with the given writer ``options`` and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregates of the written table."""
    df = materialize(rows)
    return (
        df,
        df.agg(*(agg_expr.alias(name) for name, agg_expr in measures.items()))
        .first()
        .asDict(),
    )


def materialize_with_range(rows: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """Like :func:`materialize`, but also return a predicate bounding ``column`` by its min and max in ``rows``.

    The bounds are literals, so the predicate can be pushed down to skip files when scanning a larger table.
    """
    # Collect timestamps as epoch microseconds, since Python's local time is ambiguous when DST ends.
    is_timestamp = rows.schema[column].dataType == TimestampType()
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    rows, stats = materialize_measuring(rows, low=F.min(value), high=F.max(value))
    bounds = [F.lit(stats[bound]) for bound in ("low", "high")]
    return rows, F.col(column).between(
        *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
    )
