"""Message brokers: Apache Kafka, and a file-based substitute with the same schema for development."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.operators.ordered import (
    count_before,
    with_running_aggregates,
    max_before,
)
from boughline.scratch import COMPACT, materialize
from boughline.sources.tables import stream_folder

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

TopicOffsets = Mapping[str, Mapping[int, int]]
"""The offset of the next record to read, by topic and partition, as committed by a consumer group."""


class Broker(Protocol):
    """The message broker interface used by live streaming jobs."""

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], positions: TopicOffsets
    ) -> DataFrame:
        """Stream the topics with ``RECORD_SCHEMA``, starting at ``positions`` or else the earliest offsets."""

    def publish(self, values: DataFrame, topic: str) -> None:
        """Publish the binary ``value`` column as unkeyed messages."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. Requires ``spark-sql-kafka-0-10``; ``options`` are passed to its source and sink."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, topics: Sequence[str], positions: TopicOffsets
    ) -> dict[str, str]:
        """Return the Kafka source options. ``positions`` applies to the first run; restarts use the checkpoint."""
        starting_offsets = json.dumps(positions) if positions else "earliest"
        return {
            **self._connection(),
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
        }

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], positions: TopicOffsets
    ) -> DataFrame:
        return (
            spark.readStream.format("kafka")
            .options(**self.source_options(topics, positions))
            .load()
        )

    def publish(self, values: DataFrame, topic: str) -> None:
        values.select("value").write.format("kafka").options(
            **self._connection(), topic=topic
        ).save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


@dataclass(frozen=True)
class FolderBroker:
    """Reads records from Parquet files under ``inbox`` and appends published values to ``outbox/<topic>``."""

    inbox: str
    outbox: str

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], positions: TopicOffsets
    ) -> DataFrame:
        offset_map = F.from_json(
            F.lit(json.dumps(positions)), "map<string, map<string, bigint>>"
        )
        start_offset = F.try_element_at(
            F.try_element_at(offset_map, F.col("topic")),
            F.col("partition").cast("string"),
        )
        records = stream_folder(spark, self.inbox, RECORD_SCHEMA)
        return records.filter(
            F.col("topic").isin(*topics)
            & (F.col("offset") >= F.coalesce(start_offset, "offset"))
        )

    def publish(self, values: DataFrame, topic: str) -> None:
        values.select("value").write.options(**COMPACT).mode("append").parquet(
            f"{self.outbox}/{topic}"
        )


def assign_sequence_numbers(records: DataFrame, first_seq: int) -> DataFrame:
    """Convert a batch of broker records to messages with consecutive ``seq`` values starting at ``first_seq``.

    Brokers only guarantee order within a partition. Partitions are interleaved by timestamp, using
    each partition's running maximum so that offset order is always preserved.
    Only record metadata is sorted. ``records`` is read twice, and its payloads are shuffled once.
    """
    partition_cols = ["topic", "partition"]
    offsets = materialize(
        records.select(*partition_cols, "offset", "timestamp"), **COMPACT
    )
    sort_keys = with_running_aggregates(
        offsets, partition_cols, ["offset"], latest=max_before("timestamp")
    ).selectExpr("greatest(timestamp, latest) AS time", *partition_cols, "offset")
    numbered = with_running_aggregates(
        sort_keys, [], sort_keys.columns, earlier=count_before()
    )
    return records.join(numbered, [*partition_cols, "offset"]).selectExpr(
        "topic",
        f"{first_seq}L + earlier AS seq",
        "partition AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )
