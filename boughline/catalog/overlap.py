"""Find pairs of nodes that share products, as candidates for merging or cross-linking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.records import distinct_parent_ids
from boughline.operators.pairs import candidate_pairs
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize


def shared_products(products: DataFrame) -> DataFrame:
    """Return the exact set of node id pairs that co-occur in at least two products, with their Jaccard similarity.

    Generating all pairs is quadratic in the length of the longest parent list. A prefix filter avoids
    this by deferring each node's longest list. If two lists contain a pair, neither node defers the
    shorter one, so the pair is still generated, while a very long list is reduced to the nodes it shares
    with even longer lists. The deferred lists are then checked by key lookup for each candidate pair.
    """
    node_lists = materialize(_deduplicate_node_lists(products))
    entries = node_lists.selectExpr(
        "list", "size(nodes) AS length", "explode(nodes) AS node"
    )
    longest_list_expr = "max((length, list.id, list.is_single, list)).list AS longest"
    node_stats = materialize(
        entries.groupBy("node").agg(
            F.expr("sum(list.products) AS products"), F.expr(longest_list_expr)
        )
    )
    prefix_entries = skew_safe_join(
        entries.filter("length > 1"), node_stats, "node"
    ).filter("list <> longest")
    pairs = (
        candidate_pairs(
            materialize(prefix_entries.select("list", "node")), "list", "node"
        )
        .groupBy(F.expr("a AS node_a"), F.expr("b AS node_b"))
        .agg(F.expr("sum(list.products) AS counted"))
    )
    verified_pairs = _add_deferred_list_counts(pairs, node_stats, entries).filter(
        "shared_products > 1"
    )
    return verified_pairs.selectExpr(
        "node_a",
        "node_b",
        "shared_products",
        "products_a",
        "products_b",
        "shared_products / (products_a + products_b - shared_products) AS jaccard",
    )


def _add_deferred_list_counts(
    pairs: DataFrame, node_stats: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add each node's deferred list to the pair's count if that list also contains the other node."""
    node_lookup = node_stats.select("node", "products", "longest.id")
    single_product_entries = entries.filter("list.is_single").select(
        "list.id", "node", "list.id"
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        pairs = skew_safe_join(
            pairs,
            node_lookup.toDF(f"node_{side}", f"products_{side}", f"aside_{side}"),
            f"node_{side}",
        )
        join_keys = [f"aside_{side}", f"node_{other_side}"]
        pairs = skew_safe_join(
            pairs,
            single_product_entries.toDF(*join_keys, f"also_{side}"),
            join_keys,
            "left",
        )
    # If both nodes deferred the same list, count it only once.
    deferred_count = F.size(
        F.array_distinct(F.array_compact(F.array("also_a", "also_b")))
    )
    return pairs.withColumn("shared_products", F.col("counted") + deferred_count)


def _deduplicate_node_lists(products: DataFrame) -> DataFrame:
    """Collapse identical ``nodes`` lists into at most two weighted rows: one deferrable product and its duplicates."""
    list_counts = products.groupBy(
        F.sort_array(distinct_parent_ids()).alias("nodes")
    ).agg(F.expr("min(product_id) AS id"), F.expr("count(*) AS copies"))
    weighted_lists = list_counts.selectExpr(
        "nodes", "id", "stack(2, true, 1L, false, copies - 1) AS (is_single, products)"
    )
    return weighted_lists.filter("products > 0").selectExpr(
        "nodes", "(id, is_single, products) AS list"
    )
