"""Streaming jobs that maintain the latest state of each node id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.catalog.forest import prepend_ancestor_paths, lineage, resolve_forest
from boughline.catalog.merges import get_latest_parents, filter_newer_rows
from boughline.catalog.records import decode_messages, node_records
from boughline.functions.times import DAY, MICROS_PER_SECOND
from boughline.operators.relational import (
    semi_join,
    anti_join,
    latest_per_key,
    union_all,
)
from boughline.scratch import materialize
from boughline.sources.batch_tables import BatchLog, MergeTable
from boughline.streaming.descendants import child_keys, find_descendants_by_level
from boughline.streaming.high_water import HighWaterMark, SeqOrderValidator
from boughline.streaming.job import MicroBatchJob
from boughline.streaming.resolve import parse_ordered_node_records

_NODE_COLUMNS = ("node_id", "parent_id", "last_seq")


class ExpiringLatestJob(MicroBatchJob):
    """Appends every node record to ``output/records`` and stores the latest record per id with a TTL.

    The TTL starts at a record's ``sent_at``, and the maximum ``sent_at`` seen so far is the current time. A
    watermark would not work here: it drops late records, which must be emitted and may still update the state.
    Batches must arrive in seq order and do not look up existing entries. Expired entries are filtered out on
    read and evicted from the state at the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lifetime_seconds: int = DAY,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._lifetime_seconds = lifetime_seconds
        schema = "node_id string, seq bigint, parent_id string, doc string"
        self._clock, self._order = HighWaterMark(
            spark, self.state_path("clock")
        ), SeqOrderValidator(spark, self.state_path("order"))
        self._entries = MergeTable(
            spark,
            self.state_path("entries"),
            f"{schema}, expires_at timestamp",
            ["node_id"],
        )
        self.records = BatchLog(
            spark, f"{output}/records", f"{schema}, sent_at timestamp"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = self.records.append(
            parse_ordered_node_records(batch, batch_id, self._order, documents=True),
            batch_id,
        )
        sent_at_micros = F.unix_micros("sent_at")
        self._clock.advance(records, sent_at_micros, batch_id)
        expires_at = F.timestamp_micros(
            sent_at_micros + self._lifetime_seconds * MICROS_PER_SECOND
        )
        latest_records = latest_per_key(
            records.withColumn("expires_at", expires_at).drop("sent_at"),
            ["node_id"],
            ["seq"],
        )
        self._entries.merge(
            latest_records, batch_id, expired=self._expired_before(batch_id + 1)
        )

    def result(self) -> DataFrame:
        """Return the entries that have not expired."""
        return self._entries.read().filter(
            ~self._expired_before(self._entries.next_batch())
        )

    def _expired_before(self, batch_id: int) -> Column:
        return F.col("expires_at") <= F.timestamp_micros(
            F.lit(self._clock.before(batch_id))
        )


class CurrentTreeJob(MicroBatchJob):
    """Maintains each node's current parent and path in ``output/tree``, updating paths when an ancestor is reparented.

    The first run seeds the table from ``stored_nodes``. Batches may arrive in any order, and each one resolves
    and writes only the affected subtrees.
    """

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, stored_nodes: DataFrame
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._stored_nodes = stored_nodes
        schema = "node_id string, parent_id string, last_seq bigint, path array<string>"
        self._tree = MergeTable(spark, f"{output}/tree", schema, ["node_id"])
        edge_schema = "node_id string, parent_id string"
        self._children = MergeTable(
            spark, self.state_path("children"), edge_schema, ["parent_id", "node_id"]
        )

    def prepare(self) -> None:
        self._children.seed(self._stored_nodes)
        if not self._tree.is_seeded():
            paths = resolve_forest(self._stored_nodes).select("node_id", "path")
            nodes = self._stored_nodes.selectExpr("*", "bigint(NULL) AS last_seq")
            self._tree.seed(nodes.join(paths, "node_id", "left"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(get_latest_parents(node_records(decode_messages(batch))))
        stored = self._tree.read(batch_id, matching=incoming.select("node_id"))
        updates = materialize(filter_newer_rows(incoming, stored, "node_id"))
        moved_nodes = updates.filter(
            "stored IS NULL OR NOT stored.parent_id <=> parent_id"
        )
        self._children.merge(
            moved_nodes,
            batch_id,
            delete=moved_nodes.filter("stored IS NOT NULL").select("stored.*"),
        )
        descendants = anti_join(
            self._below(moved_nodes, batch_id), updates.select("node_id")
        )
        affected = materialize(
            descendants.union(updates.selectExpr(*_NODE_COLUMNS, "true"))
        )

        unaffected_parent_ids = anti_join(
            affected.selectExpr("parent_id AS node_id"), affected.select("node_id")
        )
        anchors = self._tree.read(batch_id, matching=unaffected_parent_ids).selectExpr(
            "node_id", "NULL", "path"
        )
        initial_paths = affected.selectExpr(
            "node_id", "parent_id", "array(node_id) AS path"
        ).union(anchors)
        refreshed = affected.join(
            prepend_ancestor_paths(materialize(initial_paths)), "node_id", "left"
        )
        self._tree.merge(refreshed.filter("is_outdated OR path IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        tree = self._tree.read().withColumn("lineage", lineage())
        return tree.selectExpr(
            "node_id",
            "parent_id",
            "path[0] AS root_id",
            "array_size(path) - 1 AS depth",
            "lineage",
        )

    def _below(self, moved_nodes: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored descendants of ``moved_nodes``, flagged as outdated.

        If there are too many for key lookups, fall back to a full scan that finds resolved descendants by path.
        The scan also returns all unresolved nodes, since any of them may now be resolvable.
        """
        levels = find_descendants_by_level(
            self._children, child_keys(moved_nodes), batch_id
        )
        if levels is not None:
            descendant_ids = union_all(
                df.select("node_id") for df in [moved_nodes.limit(0), *levels]
            )
            return self._tree.read(batch_id, matching=descendant_ids).selectExpr(
                *_NODE_COLUMNS, "true AS is_outdated"
            )
        tree = self._tree.read(batch_id)
        ancestry = tree.selectExpr(*_NODE_COLUMNS, "explode(path) AS ancestor_id")
        descendants = semi_join(
            ancestry, moved_nodes.selectExpr("node_id AS ancestor_id")
        )
        outdated = descendants.selectExpr(
            *_NODE_COLUMNS, "true AS is_outdated"
        ).distinct()
        return outdated.union(
            tree.filter("path IS NULL").selectExpr(*_NODE_COLUMNS, "false")
        )
