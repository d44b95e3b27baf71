"""Reporting tables built from the resolved nodes of a stored forest."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import nest_forest, resolve_forest, explode_ancestors
from boughline.catalog.records import with_name, with_payload
from boughline.functions import json_text
from boughline.operators.ordered import with_running_aggregates, sum_before
from boughline.operators.pointers import fold_to_root
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize


def build_nested_nodes(nodes: DataFrame) -> DataFrame:
    """Return each resolved node's parent name, root name and a nested JSON document with all its ancestors."""
    named_nodes = materialize(
        with_name(nodes).selectExpr(
            "node_id", "parent_id", "doc", "array(name) AS names"
        )
    )
    return nest_forest(named_nodes, names=F.concat).selectExpr(
        "node_id",
        "depth",
        "get(names, depth - 1) AS parent_name",
        "names[0] AS root_name",
        "nested_doc",
    )


def build_closure_table(forest: DataFrame) -> DataFrame:
    """Build a closure table for subtree filters, pairing each resolved node with itself and each of its ancestors."""
    return explode_ancestors(forest).select(
        "ancestor_id", "node_id", "distance", "ancestor_depth"
    )


def compute_subtree_sizes(forest: DataFrame) -> DataFrame:
    """Compute the child, descendant and leaf counts and the height of each resolved node."""
    return (
        explode_ancestors(_with_is_leaf(forest))
        .groupBy(F.expr("ancestor_id AS node_id"))
        .agg(
            F.expr("count_if(distance = 1) AS children"),
            F.expr("count_if(distance > 0) AS descendants"),
            F.expr("count_if(is_leaf) AS leaves"),
            F.expr("max(distance) AS height"),
        )
    )


def build_level_table(nodes: DataFrame, levels: int = 5) -> DataFrame:
    """Flatten the top ``levels`` of the forest into columns, with a breadcrumb of names that falls back to ids."""
    labelled_nodes = with_name(nodes).selectExpr(
        "node_id", "parent_id", "array(coalesce(name, node_id)) AS labels"
    )
    return _with_is_leaf(
        resolve_forest(materialize(labelled_nodes), labels=F.concat)
    ).selectExpr(
        "node_id",
        "depth",
        *(f"get(path, {level}) AS level_{level}" for level in range(levels)),
        "is_leaf",
        "array_join(labels, ' / ') AS breadcrumb",
    )


def resolve_inherited_values(nodes: DataFrame) -> DataFrame:
    """Propagate settings to descendants: the nearest ``taxCode`` applies, and ``"active": false`` hides a subtree."""
    tax_code = json_text.as_string(F.col("payload.taxCode"))
    settings = with_payload(nodes, "taxCode", "active").select(
        "node_id",
        "parent_id",
        tax_code.alias("tax_code"),
        F.when(tax_code.isNotNull(), F.col("node_id")).alias("tax_from_id"),
        F.coalesce(json_text.as_boolean(F.col("payload.active")), F.lit(True)).alias(
            "visible"
        ),
    )
    folds = {
        "tax_code": _nearest_non_null,
        "tax_from_id": _nearest_non_null,
        "visible": operator.and_,
    }
    return fold_to_root(materialize(settings), "node_id", "parent_id", folds).drop(
        "depth"
    )


def compute_preorder_ranges(forest: DataFrame) -> DataFrame:
    """Number each tree in preorder, with siblings sorted by id, so that every subtree is a contiguous range.

    No traversal is needed. A node's offset from its parent is one plus the subtree sizes of its
    preceding siblings, and its preorder number is the sum of the offsets along its path.
    """
    path_nodes = forest.selectExpr("path", "posexplode(path) AS (level, node_id)")
    subtree_sizes = materialize(
        path_nodes.groupBy(
            "node_id", F.expr("get(path, level - 1) AS parent_id")
        ).count()
    )
    offsets = with_running_aggregates(
        subtree_sizes, ["parent_id"], ["node_id"], skipped=sum_before("count")
    ).selectExpr(
        "node_id AS ancestor_id",
        "count AS size",
        "if(parent_id IS NULL, 1, skipped + 1) AS step",
    )
    return (
        skew_safe_join(explode_ancestors(forest), offsets, "ancestor_id")
        .groupBy("node_id", "root_id")
        .agg(
            F.expr("sum(step) AS first_no"),
            F.expr("sum(step) + min(size) - 1 AS last_no"),
        )
    )


def _with_is_leaf(forest: DataFrame) -> DataFrame:
    parents = forest.selectExpr("parent_id AS node_id", "false AS is_leaf").distinct()
    return forest.join(parents, "node_id", "left").fillna({"is_leaf": True})


def _nearest_non_null(upper: Column, lower: Column) -> Column:
    return F.coalesce(lower, upper)
