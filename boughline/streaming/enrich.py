"""Incremental left join of the product topic to the node topic, with no time bound.

Spark's stream-stream outer join requires a watermark and would evict unmatched links. Instead, each batch
joins its new links to all resolved records, and all earlier links to its newly resolved records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from boughline.catalog.enrich import (
    select_parent_columns,
    filter_inserts,
    build_incremental_changelog,
    open_documents,
    with_enriched_message,
)
from boughline.catalog.records import (
    decode_messages,
    get_invalid_messages,
    node_records,
    explode_product_links,
    product_records,
    clear_payloads,
)
from boughline.concurrency import run_concurrently
from boughline.jobs.screening import validate_messages
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize
from boughline.sources.batch_tables import BatchLog, CompactingLog, LookupKeys
from boughline.sources.topics import decode_published, encode_messages
from boughline.streaming.high_water import SeqOrderValidator
from boughline.streaming.job import MicroBatchJob
from boughline.streaming.resolve import DetailLevel, NodeResolver

_LINK_SCHEMA = "product_seq bigint, pos int, product_id string, parent_id string"
_PAYLOAD_SCHEMA = "product_seq bigint, opened string"
_PAIR_SCHEMA = (
    "product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string"
)
_QUARANTINE_SCHEMA = (
    "topic string, seq bigint, topic_partition int, topic_offset bigint, reason string, value_bytes int,"
    " msg_value binary"
)


class JoinBatchResult(NamedTuple):
    """The newly resolved node records and the join changelog for one batch."""

    released: DataFrame
    changes: DataFrame


class LinkJoin:
    """Stateful join that stores both sides under ``path``. With ``documents``, changes include message payloads.

    Links are stored without payloads, keyed by parent id. Each product's payload is stored once, keyed by seq.
    """

    def __init__(self, spark: SparkSession, path: str, documents: bool) -> None:
        self._spark, self._documents = spark, documents
        self._order = SeqOrderValidator(spark, f"{path}/order")
        self._nodes = NodeResolver(
            spark,
            f"{path}/nodes",
            DetailLevel.DOCUMENTS if documents else DetailLevel.TIMES,
        )
        self._links = CompactingLog(
            spark, f"{path}/links", _LINK_SCHEMA, key="parent_id"
        )
        self._payloads = CompactingLog(
            spark, f"{path}/payloads", _PAYLOAD_SCHEMA, key="product_seq"
        )

    def advance(self, decoded: DataFrame, batch_id: int) -> JoinBatchResult:
        """Process a batch of decoded messages, looking up only the ids it references on each side of the join."""
        self._order.admit(decoded, batch_id)
        products = product_records(decoded)
        newly_resolved, new_links, _ = run_concurrently(
            self._spark,
            lambda: self._nodes.advance(node_records(decoded), batch_id),
            lambda: self._links.append(explode_product_links(products), batch_id),
            lambda: self._documents
            and self._payloads.append(open_documents(products), batch_id),
        )
        resolved_ids = newly_resolved.selectExpr("node_id AS parent_id")
        existing_links, parents = run_concurrently(
            self._spark,
            lambda: self._earlier_links(resolved_ids, batch_id),
            lambda: self._parents(
                new_links.select("parent_id").union(resolved_ids), batch_id
            ),
        )
        if self._documents:
            new_links = explode_product_links(open_documents(products))
        links = new_links.selectExpr(*existing_links.columns, "true AS link_is_new")
        return JoinBatchResult(
            newly_resolved,
            build_incremental_changelog(
                links.union(existing_links.selectExpr("*", "false")), parents
            ),
        )

    def _earlier_links(self, parent_ids: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored links for ``parent_ids``. False positives have no new parent, so produce no changes."""
        keys = LookupKeys(parent_ids)
        links = self._links.read_sieved(batch_id, keys)
        if not self._documents:
            return links
        links = materialize(links) if keys.hashes is None else links
        return skew_safe_join(
            links,
            self._payloads.read_sieved(
                batch_id, LookupKeys(links.select("product_seq"))
            ),
            "product_seq",
        )

    def _parents(self, parent_ids: DataFrame, batch_id: int) -> DataFrame:
        versions = self._nodes.resolved.read_sieved(
            batch_id + 1, LookupKeys(parent_ids.toDF("node_id"))
        )
        extra_cols = ["path", "nested_doc"] if self._documents else []
        return select_parent_columns(
            versions, f"batch_id = {batch_id} AS parent_is_new", *extra_cols
        )


class ChangelogJob(MicroBatchJob):
    """Appends the join's inserts and retractions to ``output/changes``."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self._join = LinkJoin(spark, self.state_path("join"), documents=False)
        self._changes = BatchLog(
            spark,
            f"{output}/changes",
            f"change_kind string, {_PAIR_SCHEMA}, at_seq bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = materialize(clear_payloads(decode_messages(batch_df)))
        self._changes.append(self._join.advance(decoded, batch_id).changes, batch_id)

    def result(self) -> DataFrame:
        return self._changes.read()


class EnrichJob(MicroBatchJob):
    """The main job: publishes each product once per parent, and again whenever a record of that parent resolves.

    Under ``output``, messages are written to ``published``, resolved nodes with their ancestors to ``resolved``,
    and invalid input to ``quarantine``. With ``strict``, invalid input fails the job instead.
    """

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, strict: bool = False
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._strict = strict
        self._join = LinkJoin(spark, self.state_path("join"), documents=True)
        self.quarantine = BatchLog(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)
        self.resolved = BatchLog(
            spark, f"{output}/resolved", DetailLevel.DOCUMENTS.value
        )
        self.published = BatchLog(
            spark,
            f"{output}/published",
            f"{_PAIR_SCHEMA}, lineage string, msg_key binary, msg_value binary",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.publish(batch_df, batch_id)

    def publish(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Process one batch of input messages and return the published messages."""
        decoded = validate_messages(messages, self._strict)
        join_result = self._join.advance(decoded, batch_id)
        published, *_ = run_concurrently(
            self.spark,
            lambda: self.published.append(
                encode_messages(
                    with_enriched_message(filter_inserts(join_result.changes))
                ),
                batch_id,
            ),
            lambda: self.resolved.append(join_result.released, batch_id),
            lambda: self.quarantine.append(get_invalid_messages(decoded), batch_id),
        )
        return published

    def result(self) -> DataFrame:
        return decode_published(self.published.read())
