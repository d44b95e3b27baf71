"""Look up the descendants of a small set of ids without a full table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from boughline.sources.batch_tables import LookupKeys, MergeTable

MAX_LOOKUP_DEPTH = 5


def find_descendants_by_level(
    table: MergeTable, parent_keys: LookupKeys, batch_id: int
) -> list[DataFrame] | None:
    """Return the descendants of ``parent_keys`` in a table keyed by ``parent_id``, one DataFrame per level.

    Runs one lookup per level, and a row may appear in several levels. Returns None if the subtree is
    so deep or wide that a full table scan is cheaper.
    """
    levels: list[DataFrame] = []
    while parent_keys.hashes:
        if len(levels) == MAX_LOOKUP_DEPTH:
            return None
        levels.append(table.read(batch_id, matching=parent_keys))
        parent_keys = child_keys(levels[-1])
    return None if parent_keys.hashes is None else levels[:-1]


def child_keys(nodes: DataFrame) -> LookupKeys:
    """Return the lookup keys for the children of ``nodes``."""
    return LookupKeys(nodes.selectExpr("node_id AS parent_id"))
