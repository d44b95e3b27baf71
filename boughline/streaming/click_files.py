"""Count clicks in processing-time windows from text files whose lines have no timestamp."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.clicks.parse import (
    DEFAULT_COUNTRY,
    FIELDS,
    format_click_line,
    filter_invalid_lines,
    filter_valid_clicks,
)
from boughline.clicks.windows import WINDOW_SECONDS
from boughline.concurrency import run_concurrently
from boughline.jobs.screening import validate_lines
from boughline.scratch import new_scratch_path, scratch_scope
from boughline.sources.batch_tables import BatchLog
from boughline.sources.tables import empty_table
from boughline.sources.text import (
    read_tuples,
    stream_lines,
    format_tuple_line,
    write_lines,
)

BYTES_PER_CORE_AND_BATCH = 128 << 20


def count_click_files(
    spark: SparkSession,
    files_path: str,
    output: str,
    country: str = DEFAULT_COUNTRY,
    window_seconds: int = WINDOW_SECONDS,
    strict: bool = False,
    bytes_per_batch: int | None = None,
    clock: Callable[[], float] = time.time,
) -> DataFrame:
    """Stream all log files in a directory and return a per-website reconciliation of the two text outputs.

    Writes clicks from ``country`` to ``output/clicks``, one ``(website,count)`` line per window to
    ``output/counts``, and invalid lines to ``output/quarantine``, overwriting any previous run. With
    ``strict``, an invalid line fails the job. Lines are assigned to windows by batch start time. The
    batch size is one task's input per core unless ``bytes_per_batch`` is given. A window is flushed by
    the first batch after it closes, and the last window at the end of input. To recover from a failure, rerun the job.
    """
    with scratch_scope(spark):
        window_buffer = _WindowCountBuffer(spark, f"{output}/counts")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            mode = "append" if batch_id else "overwrite"
            window_buffer.move_to(int(clock() // window_seconds))
            with scratch_scope(spark):
                validated = validate_lines(batch_df, country, strict)
                run_concurrently(
                    spark,
                    lambda: filter_invalid_lines(validated)
                    .write.mode(mode)
                    .parquet(f"{output}/quarantine"),
                    lambda: write_lines(
                        filter_valid_clicks(validated),
                        format_click_line(),
                        f"{output}/clicks",
                        mode,
                    ),
                    lambda: window_buffer.add(filter_valid_clicks(validated), batch_id),
                )

        max_bytes = (
            bytes_per_batch
            or BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
        )
        lines = stream_lines(spark, files_path, max_bytes).withColumn(
            "logged_at", F.current_timestamp()
        )
        writer = lines.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", new_scratch_path(spark, "progress")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        if window_buffer.number is None:
            # An empty directory triggers no batch, but the previous run's output must still be overwritten.
            process_batch(empty_table(spark, lines.schema.toDDL()), 0)
        window_buffer.move_to(None)
    return reconcile_outputs(spark, output)


class _WindowCountBuffer:
    """Buffers the current window's per-batch counts in scratch tables and flushes their sum when it closes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._scratch = new_scratch_path(spark, "windows")
        self._mode = "overwrite"
        self.number: int | None = None

    def move_to(self, window_number: int | None) -> None:
        if self.number not in (None, window_number):
            counts = (
                self._batches()
                .read()
                .groupBy("website")
                .agg(F.expr("sum(count) AS count"))
            )
            write_lines(
                counts, format_tuple_line("website", "count"), self._path, self._mode
            )
            self._mode = "append"
        self.number = window_number

    def add(self, clicks: DataFrame, batch_id: int) -> None:
        self._batches().append(clicks.groupBy("website").count(), batch_id)

    def _batches(self) -> BatchLog:
        return BatchLog(
            self._spark,
            f"{self._scratch}/{self.number}",
            "website string, count bigint",
        )


def reconcile_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Compare the text outputs per website: the sum of its counts must equal its number of click lines."""
    counts = read_tuples(spark, f"{output}/counts", "website", "count").groupBy(
        "website"
    )
    clicks = read_tuples(spark, f"{output}/clicks", *FIELDS).groupBy("website")
    return (
        counts.agg(
            F.expr("sum(bigint(count)) AS clicks"), F.expr("count(*) AS count_lines")
        )
        .join(clicks.agg(F.expr("count(*) AS us_lines")), "website", "full")
        .select("website", "clicks", "us_lines", "count_lines")
        .fillna(0)
    )
