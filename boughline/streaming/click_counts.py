"""Streaming click counts per website and window, with four strategies for windowing and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boughline.clicks.parse import (
    DEFAULT_COUNTRY,
    format_click_line,
    filter_invalid_lines,
    parse_clicks,
    filter_valid_clicks,
)
from boughline.clicks.windows import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    count_clicks_per_window,
    count_clicks_per_sliding_window,
)
from boughline.concurrency import run_concurrently
from boughline.functions.times import MICROS_PER_SECOND, MINUTE
from boughline.jobs.screening import validate_lines
from boughline.scratch import materialize
from boughline.sources.batch_tables import BatchLog, MergeTable, SummaryTable
from boughline.sources.folders import Folder
from boughline.sources.tables import CLICK_LINE_SCHEMA, stream_folder
from boughline.streaming.job import MicroBatchJob, StreamJob

COUNT_SCHEMA = "window_start timestamp, website string, clicks bigint"

_MIN_EPOCH_SECONDS = -(2**40)
_MAX_EPOCH_SECONDS = 2**42


def count_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the summary table of click counts per window and website."""
    return SummaryTable(spark, path, COUNT_SCHEMA, WINDOW_KEY, clicks="sum(clicks)")


class ClickCountJob(MicroBatchJob):
    """Maintains ``output/counts`` in tumbling windows of ``logged_at``; late clicks update their event-time window.

    Clicks from ``country`` are appended to ``output/clicks`` as text, and invalid lines to
    ``output/quarantine``. With ``strict``, an invalid line fails the job instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        country: str = DEFAULT_COUNTRY,
        window_seconds: int = WINDOW_SECONDS,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._country = country
        self._window_seconds = window_seconds
        self._strict = strict
        self.quarantine = BatchLog(
            spark, f"{output}/quarantine", f"{CLICK_LINE_SCHEMA}, reason string"
        )
        self.clicks = BatchLog(
            spark, f"{output}/clicks", "value string", file_format="text"
        )
        self._counts = count_table(spark, f"{output}/counts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch_df, self._country, self._strict)
        clicks = filter_valid_clicks(validated)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(filter_invalid_lines(validated), batch_id),
            lambda: self.clicks.append(
                clicks.select(format_click_line().alias("value")), batch_id
            ),
            lambda: self._counts.add(
                count_clicks_per_window(clicks, self._window_seconds), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class SlidingCountJob(MicroBatchJob):
    """Maintains ``output/counts`` in sliding windows of ``logged_at``, without dropping late clicks."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        country: str = DEFAULT_COUNTRY,
        window_seconds: int = MINUTE,
        slide_seconds: int = WINDOW_SECONDS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._country = country
        self._window_seconds = window_seconds
        self._slide_seconds = slide_seconds
        self._counts = count_table(spark, f"{output}/counts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        clicks = parse_clicks(batch_df, self._country)
        self._counts.add(
            count_clicks_per_sliding_window(
                clicks, self._window_seconds, self._slide_seconds
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class ProcessingTimeCountJob(MicroBatchJob):
    """Maintains ``output/counts`` in tumbling processing-time windows, for lines without a timestamp.

    The open window's count is upserted on every update, so nothing is lost when the input is idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        country: str = DEFAULT_COUNTRY,
        window_seconds: int = WINDOW_SECONDS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._country = country
        self._window_seconds = window_seconds
        self._counts = MergeTable(spark, f"{output}/counts", COUNT_SCHEMA, WINDOW_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        clicks = parse_clicks(stream, self._country).withColumn(
            "logged_at", F.current_timestamp()
        )
        return (
            super()
            .writer(_watermarked_counts(clicks, self._window_seconds, 0))
            .outputMode("update")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state only if the batch is consumed. Materialize it, as a retried merge skips it.
        self._counts.merge(materialize(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class WatermarkedCountJob(StreamJob):
    """Appends each window's counts to ``output/counts`` once, when event time is ``lateness_seconds`` past its end.

    Closed windows are evicted to keep state bounded, and clicks that arrive for them afterwards are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        country: str = DEFAULT_COUNTRY,
        window_seconds: int = WINDOW_SECONDS,
        lateness_seconds: int = 2 * MINUTE,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._country = country
        self._window_seconds = window_seconds
        self._lateness_seconds = lateness_seconds
        self._counts_path = f"{output}/counts"
        self._end_signal_path = f"{checkpoint}/end_of_input"

    def prepare(self) -> None:
        Folder(self.spark, self._end_signal_path).create()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        end_signal = stream_folder(
            self.spark, self._end_signal_path, "logged_at timestamp"
        )
        clicks = parse_clicks(stream, self._country).unionByName(
            end_signal, allowMissingColumns=True
        )
        counts = _watermarked_counts(
            clicks, self._window_seconds, self._lateness_seconds
        )
        return counts.writeStream.format("parquet").option("path", self._counts_path)

    def finish(self, stream: DataFrame) -> None:
        """Process the rest of a completed log, then permanently close all open windows.

        The watermark only advances on new input, so this writes a sentinel timestamp later than any click.
        """
        self.drain(stream)
        sentinel = self.spark.sql(
            f"SELECT timestamp_seconds({_MAX_EPOCH_SECONDS}) AS logged_at"
        )
        sentinel.write.mode("append").parquet(self._end_signal_path)
        self.drain(stream)

    def result(self) -> DataFrame:
        return self.spark.read.schema(COUNT_SCHEMA).parquet(self._counts_path)


def _watermarked_counts(
    clicks: DataFrame, window_seconds: int, lateness_seconds: int
) -> DataFrame:
    """Count clicks per window and website with a watermark.

    Spark's watermark starts at the Unix epoch. To keep earlier clicks, timestamps are shifted forward
    by a whole number of windows and shifted back after aggregation.
    """
    shift = -_MIN_EPOCH_SECONDS // window_seconds * window_seconds * MICROS_PER_SECOND
    return (
        clicks.selectExpr(
            f"timestamp_micros(unix_micros(logged_at) + {shift}) AS shifted_at",
            "website",
        )
        .withWatermark("shifted_at", f"{lateness_seconds} seconds")
        .groupBy(F.window("shifted_at", f"{window_seconds} seconds"), "website")
        .count()
        .selectExpr(
            f"timestamp_micros(unix_micros(window.start) - {shift}) window_start",
            "website",
            "count clicks",
        )
    )
