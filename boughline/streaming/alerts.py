"""Alerts for node records whose path to a root stays unresolved for too long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.catalog.versions import compute_resolve_times
from boughline.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from boughline.operators.ordered import with_running_aggregates, max_before
from boughline.operators.relational import skew_safe_join, union_all
from boughline.scratch import materialize
from boughline.sources.batch_tables import CompactingLog, MergeTable
from boughline.streaming.descendants import child_keys, find_descendants_by_level
from boughline.streaming.high_water import HighWaterMark, SeqOrderValidator
from boughline.streaming.job import MicroBatchJob
from boughline.streaming.resolve import RECORD_SCHEMA, parse_ordered_node_records


class PendingAlertJob(MicroBatchJob):
    """Maintains ``output/alerts``: inserts a row when a pending record becomes overdue and updates it on resolution.

    Wait time is measured in event time (the running maximum of ``sent_at``), so a replay raises the
    same alerts. Batches must arrive in seq order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        limit_seconds: int = HOUR,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._limit_seconds = limit_seconds
        schema = f"{RECORD_SCHEMA}, waiting_since timestamp"
        self._clock = HighWaterMark(spark, self.state_path("clock"))
        self._order = SeqOrderValidator(spark, self.state_path("order"))
        self._resolved = CompactingLog(
            spark,
            self.state_path("resolved"),
            "node_id string, seq bigint",
            key="node_id",
        )
        # Include waiting_since in the key so that filters on it can be pushed down to the scan.
        self._waiting = MergeTable(
            spark,
            self.state_path("waiting"),
            schema,
            ["parent_id", "seq", "waiting_since"],
        )
        self.alerts = MergeTable(
            spark, f"{output}/alerts", f"{schema}, resolved_seq bigint", ["seq"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records = parse_ordered_node_records(batch_df, batch_id, self._order)
        self._clock.advance(records, F.unix_micros("sent_at"), batch_id)
        prev_time, current_time = (
            F.timestamp_micros(F.lit(self._clock.before(n)))
            for n in (batch_id, batch_id + 1)
        )
        with_max_time = with_running_aggregates(
            records, [], ["seq"], latest=max_before("sent_at")
        )
        incoming = with_max_time.withColumn(
            "waiting_since", F.greatest(prev_time, "latest", "sent_at")
        )
        pending = self._affected(records, prev_time, current_time, batch_id)
        parents = self._resolved.read(
            batch_id, matching=records.selectExpr("parent_id AS node_id")
        )
        unresolved = incoming.selectExpr(*pending.columns, "true AS is_new").union(
            pending.selectExpr("*", "false")
        )
        resolution = materialize(_resolve(unresolved, parents))

        is_overdue = self._overdue_at(F.coalesce("resolved_at", current_time))
        status_changed = F.isnotnull("resolved_seq") | ~self._overdue_at(
            F.coalesce(prev_time, "waiting_since")
        )
        self.alerts.merge(resolution.filter(is_overdue & status_changed), batch_id)
        self._resolved.append(resolution.filter("resolved_seq IS NOT NULL"), batch_id)
        no_longer_pending = resolution.filter("NOT is_new AND resolved_seq IS NOT NULL")
        self._waiting.merge(
            resolution.filter("is_new AND resolved_seq IS NULL"),
            batch_id,
            delete=no_longer_pending,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _affected(
        self, records: DataFrame, prev_time: Column, current_time: Column, batch_id: int
    ) -> DataFrame:
        """Return the pending records that may resolve or become overdue in this batch."""
        levels = find_descendants_by_level(self._waiting, child_keys(records), batch_id)
        pending = self._waiting.read(batch_id)
        if levels is None:
            return pending
        limit_micros = self._limit_seconds * MICROS_PER_SECOND
        bounds = (
            F.timestamp_micros(F.unix_micros(ts) - limit_micros)
            for ts in (prev_time, current_time)
        )
        return union_all(
            [*levels, pending.filter(F.col("waiting_since").between(*bounds))]
        ).distinct()

    def _overdue_at(self, timestamp: Column) -> Column:
        return (
            micros_between("waiting_since", timestamp)
            > self._limit_seconds * MICROS_PER_SECOND
        )


def _resolve(unresolved: DataFrame, resolved_parents: DataFrame) -> DataFrame:
    """Add ``resolved_seq`` and its event time ``resolved_at`` to new and pending records; null if unresolved."""
    roots = resolved_parents.groupBy("node_id").agg(F.expr("min(seq) AS seq"))
    nodes = materialize(unresolved.unionByName(roots, allowMissingColumns=True))
    resolved_seqs = compute_resolve_times(nodes).selectExpr(
        "seq", "bigint(floor(time)) AS resolved_seq"
    )
    event_times = nodes.selectExpr(
        "seq AS resolved_seq", "waiting_since AS resolved_at"
    )
    return skew_safe_join(
        nodes.filter("waiting_since IS NOT NULL").join(resolved_seqs, "seq"),
        event_times,
        "resolved_seq",
        "left",
    )
