"""Upsert records from the node topic into a persisted copy of the stored node table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from boughline.catalog.merges import get_latest_nodes, filter_newer_rows
from boughline.catalog.records import decode_messages, node_records
from boughline.sources.batch_tables import MergeTable
from boughline.sources.tables import STORED_NODE_SCHEMA


def merge_nodes(
    stored_nodes: DataFrame, messages: DataFrame, table_path: str
) -> DataFrame:
    """Upsert the latest record for each node id into the table at ``table_path``, and return the table.

    The first run seeds the table from ``stored_nodes``. ``action`` records whether a row was kept, updated
    or inserted relative to that snapshot. Replaying the same or older messages is a no-op.
    """
    schema = f"{STORED_NODE_SCHEMA}, last_seq bigint, action string"
    table = MergeTable(messages.sparkSession, table_path, schema, ["node_id"])
    if not table.is_seeded():
        table.seed(
            stored_nodes.selectExpr("*", "bigint(NULL) AS last_seq", "'kept' AS action")
        )
    upserts = filter_newer_rows(
        get_latest_nodes(node_records(decode_messages(messages))),
        table.read(),
        "node_id",
    )
    action_expr = (
        "if(stored.action IN ('kept', 'updated'), 'updated', 'inserted') AS action"
    )
    table.merge(upserts.selectExpr("*", action_expr), table.next_batch())
    return table.read()
