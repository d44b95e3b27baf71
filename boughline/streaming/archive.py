"""Archive the raw topics beyond the broker's retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from boughline.sources.tables import MESSAGE_SCHEMA
from boughline.streaming.job import StreamJob


class ArchiveJob(StreamJob):
    """Writes every message, valid or not, exactly once to ``output/messages``, partitioned by topic."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            stream.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", f"{self.output}/messages")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"{MESSAGE_SCHEMA}, topic string").parquet(
            f"{self.output}/messages"
        )
