"""Prepare upserts from the topics into the stored catalog and report the resulting changes.

For each id, the record with the highest seq replaces the entire stored row. Rows are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import lineage, resolve_forest
from boughline.catalog.records import distinct_parent_ids
from boughline.operators.relational import latest_per_key, skew_safe_join
from boughline.scratch import materialize


def get_latest_nodes(records: DataFrame) -> DataFrame:
    """Return the latest record for each node in the stored table's schema, with its seq in ``last_seq``."""
    nodes = records.selectExpr(
        "node_id", "parent_id", "doc", "sent_at AS written_at", "seq AS last_seq"
    )
    return latest_per_key(nodes, ["node_id"], ["last_seq"])


def get_latest_parents(records: DataFrame) -> DataFrame:
    """Like :func:`get_latest_nodes`, without the payload."""
    return latest_per_key(
        records.selectExpr("node_id", "parent_id", "seq AS last_seq"),
        ["node_id"],
        ["last_seq"],
    )


def get_latest_products(records: DataFrame) -> DataFrame:
    """Return the latest record for each product in the stored table's schema, with its seq in ``last_seq``."""
    products = records.selectExpr(
        "product_id",
        "parent_ids",
        "doc",
        "sent_at AS written_at",
        "product_seq AS last_seq",
    )
    return latest_per_key(products, ["product_id"], ["last_seq"])


def get_latest_parent_sets(records: DataFrame) -> DataFrame:
    """Return the distinct ``parents`` and the ``last_seq`` of each product's latest record."""
    parent_sets = records.select(
        "product_id",
        distinct_parent_ids().alias("parents"),
        F.expr("product_seq AS last_seq"),
    )
    return latest_per_key(parent_sets, ["product_id"], ["last_seq"])


def filter_newer_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keep incoming rows that are new or newer than the stored row, which is added as the nullable struct ``stored``.

    Comparing ``last_seq`` makes the merge idempotent: replaying the same or older records is a no-op.
    """
    joined = incoming.join(
        stored.select(key, F.struct("*").alias("stored")), key, "left"
    )
    return joined.filter("stored.last_seq IS NULL OR last_seq > stored.last_seq")


def find_ancestry_changes(
    stored_nodes: DataFrame, node_records: DataFrame
) -> DataFrame:
    """Return the nodes whose path the merge changes; ``inherited`` flags those whose direct parent is unchanged."""
    return (
        _resolve_old_and_new_paths(stored_nodes, node_records)
        .filter("NOT old_path <=> new_path")
        .select(
            "node_id",
            F.expr(
                "if(old_path IS NULL, 'attached', if(new_path IS NULL, 'detached', 'moved')) AS action"
            ),
            lineage("old_path").alias("old_lineage"),
            lineage("new_path").alias("new_lineage"),
            "inherited",
        )
    )


def find_placement_changes(
    stored_nodes: DataFrame,
    stored_products: DataFrame,
    node_records: DataFrame,
    product_records: DataFrame,
) -> DataFrame:
    """Return the (product, parent) pairs that the merge adds or removes, or whose path it changes."""
    stored_parents = stored_products.select(
        "product_id", distinct_parent_ids().alias("stored")
    )
    parent_sets = stored_parents.join(
        get_latest_parent_sets(product_records), "product_id", "full"
    ).selectExpr(
        "product_id",
        "coalesce(stored, array()) AS old",
        "coalesce(parents, stored) AS new",
    )
    pairs = parent_sets.selectExpr(
        "product_id",
        "stack(3, 'added', array_except(new, old), 'removed', array_except(old, new),"
        " 'changed', array_intersect(old, new)) AS (action, parents)",
    ).selectExpr("product_id", "explode(parents) AS parent_id", "action")
    paths = _resolve_old_and_new_paths(stored_nodes, node_records).withColumnRenamed(
        "node_id", "parent_id"
    )
    return (
        skew_safe_join(pairs, paths, "parent_id", "left")
        .filter("action <> 'changed' OR NOT old_path <=> new_path")
        .select(
            *pairs.columns,
            F.when(F.col("action") != "added", lineage("old_path")).alias(
                "old_lineage"
            ),
            F.when(F.col("action") != "removed", lineage("new_path")).alias(
                "new_lineage"
            ),
        )
    )


def _resolve_old_and_new_paths(
    stored_nodes: DataFrame, node_records: DataFrame
) -> DataFrame:
    """Return each node's ``old_path`` and ``new_path`` (null if unresolved) and its ``inherited`` flag."""
    stored_parents = stored_nodes.selectExpr(
        "node_id", "parent_id AS stored_parent", "true AS was_stored"
    )
    merged = materialize(
        stored_parents.join(
            get_latest_parents(node_records), "node_id", "full"
        ).selectExpr(
            "node_id",
            "if(last_seq IS NULL, stored_parent, parent_id) AS parent_id",
            "was_stored IS NOT NULL AND (last_seq IS NULL OR stored_parent <=> parent_id) AS inherited",
        )
    )
    old_paths = resolve_forest(stored_nodes).selectExpr("node_id", "path AS old_path")
    new_paths = resolve_forest(merged).selectExpr("node_id", "path AS new_path")
    return (
        merged.drop("parent_id")
        .join(old_paths, "node_id", "left")
        .join(new_paths, "node_id", "left")
    )
