"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the legacy INT96 default, this type has min/max statistics, which let scans skip old windows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch runs the same few hundred generated classes; the default of 100 recompiles them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Collect a small batch's keys in one job instead of scanning a single partition first.
    "spark.sql.limit.initialNumPartitions": "32",
    # Recording a Python call site for every column expression dominates the runtime of short loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    Query results do not depend on these defaults, so any other session also works. If ``master`` is
    omitted, the value passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("boughline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
