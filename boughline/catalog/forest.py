"""Resolve a table with one row per node into roots, paths and nested documents.

A node is *resolved* if following ``parent_id`` reaches a root, a node whose ``parent_id`` is null.
Orphans, nodes in a cycle and the descendants of either are unresolved. There is no depth limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.catalog.records import PARENT
from boughline.functions import json_text
from boughline.operators.pointers import Fold, fold_to_root, topmost
from boughline.operators.relational import skew_safe_join

LINEAGE_SEPARATOR = " > "


def lineage(path: Column | str = "path") -> Column:
    """Format a path's ids as a readable string, root first."""
    return F.array_join(path, LINEAGE_SEPARATOR)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``node_id``, ``depth`` and ``root_id`` of each resolved node, in constant space per node."""
    return fold_to_root(
        nodes.withColumn("root_id", F.col("node_id")),
        "node_id",
        "parent_id",
        {"root_id": topmost},
    )


def prepend_ancestor_paths(nodes: DataFrame, **folds: Fold) -> DataFrame:
    """Prepend ancestor paths to each resolved node's ``path``, stopping a traversal as soon as it detects a cycle."""
    has_cycle = F.expr("array_contains(path, parent_id)")
    return fold_to_root(
        nodes, "node_id", "parent_id", {"path": F.concat, **folds}, abandon=has_cycle
    )


def resolve_forest(nodes: DataFrame, **folds: Fold) -> DataFrame:
    """Return ``node_id``, ``parent_id``, ``root_id``, ``depth`` and ``path`` of each resolved node.

    ``path`` lists the ids from the root to the node. Columns named in ``folds`` are aggregated along the path.
    """
    paths = prepend_ancestor_paths(
        nodes.withColumn("path", F.array("node_id")), **folds
    )
    return paths.selectExpr(
        "*", "get(path, depth - 1) AS parent_id", "path[0] AS root_id"
    )


def explode_ancestors(df: DataFrame) -> DataFrame:
    """Explode ``path`` into one row per ancestor, including the node itself, and drop ``path`` and ``depth``."""
    ancestors = df.selectExpr("*", "posexplode(path) AS (ancestor_depth, ancestor_id)")
    return ancestors.selectExpr("*", "depth - ancestor_depth AS distance").drop(
        "path", "depth"
    )


def nest_documents(chains: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and ``nested_doc``: each node's JSON with its parent's nested JSON under ``parent``.

    ``chains`` maps each key to its ``chain`` of keys from the root, and ``nodes`` provides its ``parent_id``
    and valid ``doc``. Root documents are unchanged. Each document is prepared once and each nested
    document is assembled once, so the shuffle size is roughly the size of the output.
    """
    json_fragment = F.nvl2("parent_id", json_text.open_at_key("doc", PARENT), "doc")
    ancestors = chains.selectExpr(
        f"{key} AS owner", f"posexplode(reverse(chain)) AS (hop, {key})"
    )
    return (
        skew_safe_join(ancestors, nodes.select(key, json_fragment.alias("piece")), key)
        .groupBy("owner")
        .agg(F.expr("sort_array(collect_list(struct(hop, piece))).piece AS pieces"))
        .selectExpr(
            f"owner AS {key}",
            "concat(array_join(pieces, ''), repeat('}', size(pieces) - 1)) AS nested_doc",
        )
    )


def nest_forest(nodes: DataFrame, **folds: Fold) -> DataFrame:
    """Like :func:`resolve_forest`, plus ``nested_doc``. Every ``doc`` must be a JSON object."""
    forest = resolve_forest(nodes, **folds)
    return nest_documents(
        forest.selectExpr("node_id", "path AS chain"), nodes, "node_id"
    ).join(forest, "node_id")
