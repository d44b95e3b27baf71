"""Run the enrichment job with message broker topics as its source and sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.sources.brokers import Broker, TopicOffsets, assign_sequence_numbers
from boughline.sources.topics import NODES, PRODUCTS
from boughline.streaming.enrich import EnrichJob
from boughline.streaming.high_water import HighWaterMark


@dataclass(frozen=True)
class TopicNames:
    """Broker topic names for the two inputs and the output."""

    nodes: str = "hierarchies"
    products: str = "products"
    published: str = "product-hierarchies"


class LiveEnrichJob(EnrichJob):
    """Assigns sequence numbers to incoming broker records, enriches them, and publishes to the output topic.

    Writes to ``output/published`` are exactly-once. Delivery to the broker is at-least-once, since a
    batch that fails while publishing is resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        broker: Broker,
        topics: TopicNames | None = None,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, output, checkpoint, strict)
        self._broker = broker
        self._topics = topics or TopicNames()
        self._last_seq = HighWaterMark(spark, self.state_path("last_seq"))

    def subscribe(self, offsets: TopicOffsets | None = None) -> DataFrame:
        """Return the input stream, starting from a consumer group's ``offsets`` or from the earliest offsets."""
        records = self._broker.subscribe(
            self.spark, [self._topics.nodes, self._topics.products], offsets or {}
        )
        return records.withColumn(
            "topic",
            F.when(F.col("topic") == self._topics.nodes, NODES).otherwise(PRODUCTS),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        last_seq = self._last_seq.before(batch_id) or 0
        self._last_seq.advance_to(last_seq + batch_df.count(), batch_id)
        published = self.publish(
            assign_sequence_numbers(batch_df, first_seq=last_seq + 1), batch_id
        )
        self._broker.publish(
            published.selectExpr("msg_value AS value"), self._topics.published
        )
