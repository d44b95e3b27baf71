"""Base classes for streaming jobs: output and checkpoint locations, trigger modes, and access to results."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boughline.scratch import scratch_scope
from boughline.sources.folders import Folder


class StreamJob(ABC):
    """A job that writes its results under ``output`` and its recovery state under ``checkpoint``."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint

    def start(self, stream: DataFrame, every: str = "1 second") -> StreamingQuery:
        """Start a long-running query with ``every`` as its processing-time trigger interval."""
        return self._configured(stream).trigger(processingTime=every).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all currently available input and stop. Suitable for scheduled runs."""
        self._configured(stream).trigger(availableNow=True).start().awaitTermination()

    def prepare(self) -> None:
        """Run any setup required before the first batch. Called on every start."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the query and its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output of all runs so far."""

    def _configured(self, stream: DataFrame) -> DataStreamWriter:
        is_first_run = not Folder(self.spark, self.checkpoint).contains("progress")
        if is_first_run and Folder(self.spark, self.output).find(
            "*/{batch=[0-9]*,_spark_metadata}"
        ):
            raise FileExistsError(
                f"{self.output} holds batches of which {self.checkpoint} knows nothing."
                " Resume with their checkpoint, or choose a new output."
            )
        self.prepare()
        return self.writer(stream).option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )


class MicroBatchJob(StreamJob):
    """A job that processes micro-batches with ``foreachBatch`` and stores its state in tables.

    This suits state that spans keys or never expires: it supports skew-aware joins and is stored
    in files instead of executor memory.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._process_in_scope)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since a failed batch is retried with the same arguments."""

    def state_path(self, name: str) -> str:
        """Return the path of one of the job's internal state tables."""
        return f"{self.checkpoint}/tables/{name}"

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
