"""Resolve the node topic incrementally, buffering records with no timeout until they have a path to a root."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.catalog.forest import lineage
from boughline.catalog.records import (
    PARENT,
    decode_messages,
    node_records,
    clear_payloads,
)
from boughline.catalog.versions import (
    TIME_TYPE,
    bind_parents,
    resolve_chains,
    nest_versions,
    compute_resolve_times,
    resolve_versions,
    filter_resolved_records,
)
from boughline.functions import json_text
from boughline.operators.relational import (
    semi_join,
    latest_per_key,
    skew_safe_join,
    union_all,
)
from boughline.scratch import materialize
from boughline.sources.batch_tables import (
    BatchLog,
    CompactingLog,
    LookupKeys,
    MergeTable,
)
from boughline.sources.topics import NODES
from boughline.streaming.descendants import child_keys, find_descendants_by_level
from boughline.streaming.high_water import SeqOrderValidator
from boughline.streaming.job import MicroBatchJob

RECORD_SCHEMA = "seq bigint, node_id string, parent_id string"


class DetailLevel(Enum):
    """The level of detail a resolver computes per record. Each value is the corresponding output schema."""

    TIMES = f"{RECORD_SCHEMA}, resolved_seq bigint"
    PATHS = f"{TIMES}, parent_seq bigint, path array<string>"
    DOCUMENTS = f"{PATHS}, nested_doc string"


class NodeResolver:
    """Resolves node records incrementally, storing its state under ``path``.

    Resolved records are keyed by node id and pending records by parent id. Batches must arrive in seq order,
    but batch boundaries do not affect the result. Each batch retries only the pending descendants of its own
    node ids, and writes only the records that enter or leave the pending state.
    """

    def __init__(self, spark: SparkSession, path: str, detail: DetailLevel) -> None:
        self._detail = detail
        doc_field = ", doc string" if detail is DetailLevel.DOCUMENTS else ""
        self._waiting = MergeTable(
            spark, f"{path}/waiting", RECORD_SCHEMA + doc_field, ["parent_id", "seq"]
        )
        schema = f"{detail.value}, time {TIME_TYPE}, batch_id bigint"
        self.resolved = CompactingLog(spark, f"{path}/resolved", schema, key="node_id")

    def advance(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Process a batch of node records and return the new and previously pending records it resolves."""
        node_keys = child_keys(records)
        parent_keys = LookupKeys(records.selectExpr("parent_id AS node_id"))
        if node_keys.hashes == {}:
            return self.resolved.read(before=0)
        levels = find_descendants_by_level(self._waiting, node_keys, batch_id)
        if levels is None:
            pending = self._waiting.read(batch_id)
        else:
            pending = union_all([self._waiting.read(before=0), *levels]).distinct()
        unresolved = records.selectExpr(*pending.columns, "true AS is_new").union(
            pending.selectExpr("*", "false")
        )
        working_set = materialize(
            unresolved.unionByName(
                self._anchors(parent_keys, batch_id), allowMissingColumns=True
            )
        )
        are_independent = levels == [] and node_keys.hashes.keys().isdisjoint(
            parent_keys.hashes
        )
        resolved = (
            self._attach(working_set)
            if are_independent
            else self._resolve(working_set, is_small=levels is not None)
        )
        appended = self.resolved.append(
            resolved.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

        to_delete = (
            None
            if levels == []
            else working_set.filter("NOT is_new").join(appended, "seq", "left_semi")
        )
        self._waiting.merge(
            working_set.filter("is_new").join(appended, "seq", "left_anti"),
            batch_id,
            delete=to_delete,
        )
        return appended

    def _anchors(self, parent_keys: LookupKeys, batch_id: int) -> DataFrame:
        """Return the latest resolved record of each parent id as an anchor, which is treated as a root.

        Anchors include their resolved path and nested document, so no ancestor chain is traversed twice.
        The lookup may return extra anchors that no record references; these do not affect the result.
        """
        parents = self.resolved.read_sieved(batch_id, parent_keys)
        aliases = {"path": "anchor_path", "nested_doc": "doc"}
        alias_exprs = (
            f"{name} AS {alias}"
            for name, alias in aliases.items()
            if name in parents.columns
        )
        return latest_per_key(parents, ["node_id"], ["time", "seq"]).selectExpr(
            "seq", "node_id", *alias_exprs
        )

    def _resolve(self, working_set: DataFrame, is_small: bool) -> DataFrame:
        """Resolve the working set with the batch algorithm, then drop the anchors and prepend their paths.

        For a large working set, traverse only the chains of records bound as parents, then derive each
        record's path with a single join.
        """
        anchors = working_set.filter("is_new IS NULL")
        if self._detail is DetailLevel.TIMES:
            return filter_resolved_records(working_set).join(
                anchors, "seq", "left_anti"
            )
        anchor_paths = anchors.selectExpr("seq AS top", "anchor_path")
        path_expr = "coalesce(concat(anchor_path, slice(path, 2, depth)), path)"
        if is_small:
            versions = skew_safe_join(
                resolve_versions(working_set).selectExpr("*", "chain[0] AS top"),
                anchor_paths,
                "top",
                "left",
            )
            versions = versions.filter("anchor_path IS NULL OR depth > 0").withColumn(
                "path", F.expr(path_expr)
            )
            return (
                nest_versions(versions, working_set)
                if self._detail is DetailLevel.DOCUMENTS
                else versions
            )
        bound_records = materialize(bind_parents(compute_resolve_times(working_set)))
        chains = resolve_chains(
            semi_join(bound_records, bound_records.selectExpr("parent_seq AS seq"))
        )
        parents = skew_safe_join(
            chains.selectExpr("*", "chain[0] AS top"), anchor_paths, "top", "left"
        )
        parent_fields = f"{path_expr} AS anchor_path"
        if self._detail is DetailLevel.DOCUMENTS:
            parents = nest_versions(parents, working_set)
            parent_fields = f"{parent_fields}, nested_doc AS doc"
            records = bound_records.join(
                working_set.filter("is_new IS NOT NULL").select("seq", "doc"), "seq"
            )
        else:
            records = bound_records.join(anchors, "seq", "left_anti")
        parents = parents.selectExpr(
            "seq AS parent_seq", f"struct({parent_fields}) AS parent"
        )
        return self._below_parent(
            skew_safe_join(records, parents, "parent_seq", "left")
        )

    def _attach(self, working_set: DataFrame) -> DataFrame:
        """Resolve records with a single join when none is the parent of another, as in most small batches."""
        records = working_set.filter("is_new")
        anchors = working_set.filter("is_new IS NULL")
        parents = anchors.selectExpr("node_id AS parent_id", "struct(*) AS parent")
        resolved = skew_safe_join(records, parents, "parent_id", "left").filter(
            "parent_id IS NULL OR parent IS NOT NULL"
        )
        columns = {
            "time": F.col("seq").cast(TIME_TYPE),
            "parent_seq": F.col("parent.seq"),
        }
        return self._below_parent(resolved.withColumns(columns))

    def _below_parent(self, records: DataFrame) -> DataFrame:
        """Derive ``resolved_seq`` from ``time`` and, if needed, the path and nested document from ``parent``."""
        columns = {"resolved_seq": F.expr("bigint(floor(time))")}
        if self._detail is not DetailLevel.TIMES:
            columns["path"] = F.expr(
                "array_append(coalesce(parent.anchor_path, array()), node_id)"
            )
        if self._detail is DetailLevel.DOCUMENTS:
            columns["nested_doc"] = F.nvl2(
                "parent_id", json_text.set_key("doc", PARENT, "parent.doc"), "doc"
            )
        return records.withColumns(columns)


def parse_ordered_node_records(
    batch: DataFrame,
    batch_id: int,
    validator: SeqOrderValidator,
    documents: bool = False,
) -> DataFrame:
    """Parse a batch's node messages once, validate seq order against earlier batches, and return the valid records."""
    decoded = decode_messages(batch.filter(F.col("topic") == NODES))
    decoded = materialize(decoded if documents else clear_payloads(decoded))
    validator.admit(decoded, batch_id)
    return node_records(decoded)


class ResolveJob(MicroBatchJob):
    """Appends each node record to ``output/resolved`` once, in the batch that resolves its path to a root."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self._order = SeqOrderValidator(spark, self.state_path("order"))
        self._resolver = NodeResolver(
            spark, self.state_path("nodes"), DetailLevel.PATHS
        )
        schema = "seq bigint, node_id string, resolved_seq bigint, parent_seq bigint, lineage string"
        self._resolved = BatchLog(spark, f"{output}/resolved", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = parse_ordered_node_records(batch, batch_id, self._order)
        self._resolved.append(
            self._resolver.advance(records, batch_id).withColumn("lineage", lineage()),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._resolved.read()
