"""Map stored products to nodes in the forest. A *placement* is a distinct resolved node that a product references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.enrich import open_documents, with_enriched_message
from boughline.catalog.forest import find_roots, lineage, explode_ancestors
from boughline.catalog.records import (
    PARENTS,
    explode_distinct_parents,
    distinct_parent_ids,
    explode_product_links,
    with_payload,
)
from boughline.functions import json_text
from boughline.operators.relational import skew_safe_join


def key_by_parent_id(forest: DataFrame) -> DataFrame:
    """Replace ``parent_id`` with each resolved node's own id, to use as the join key for product links."""
    return forest.drop("parent_id").withColumnRenamed("node_id", "parent_id")


def placements(products: DataFrame, forest: DataFrame) -> DataFrame:
    """Return one row per placement with the product and resolved node columns; ``parent_id`` identifies the node."""
    return skew_safe_join(
        explode_distinct_parents(products), key_by_parent_id(forest), "parent_id"
    )


def enrich_links(products: DataFrame, nested_forest: DataFrame) -> DataFrame:
    """Return one ``message`` per product link, containing the parent's ancestry or null if it is unresolved.

    Every product's ``doc`` must be a JSON object.
    """
    links = explode_product_links(open_documents(products))
    return with_enriched_message(
        skew_safe_join(links, key_by_parent_id(nested_forest), "parent_id", "left")
    )


def build_search_documents(products: DataFrame, nested_forest: DataFrame) -> DataFrame:
    """Return one message per product, with ``parents`` listing the ancestry of each placement in order."""
    links = explode_product_links(
        products.select("product_id", distinct_parent_ids().alias("parent_ids"))
    )
    placement_struct = F.struct("pos", lineage().alias("lineage"), "nested_doc")
    placements_by_product = (
        skew_safe_join(links, key_by_parent_id(nested_forest), "parent_id")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(placement_struct)).alias("placed"))
    )
    parents_json = F.expr("concat('[', concat_ws(',', placed.nested_doc), ']')")
    return (
        with_payload(products)
        .join(placements_by_product, "product_id", "left")
        .select(
            "product_id",
            F.expr("coalesce(array_size(placed), 0) AS placements"),
            F.expr("concat_ws(' | ', placed.lineage) AS lineages"),
            json_text.set_key("doc", PARENTS, parents_json).alias("message"),
        )
    )


def build_ancestor_facets(
    products: DataFrame, forest: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per product and node at or above its placements, with the minimum distance and placement count."""
    return (
        explode_ancestors(placements(products, forest))
        .groupBy("product_id", "ancestor_id", *extra_cols)
        .agg(F.expr("min(distance) AS distance"), F.expr("int(count(*)) AS placements"))
    )


def roll_up_products(products: DataFrame, forest: DataFrame) -> DataFrame:
    """Count the distinct products in each resolved node's subtree and aggregate their numeric prices."""
    products_with_price = with_payload(products, "price").withColumn(
        "price", json_text.as_number(F.col("payload.price"))
    )
    totals = (
        build_ancestor_facets(products_with_price, forest, "price")
        .groupBy(F.expr("ancestor_id AS node_id"))
        .agg(
            F.expr("count_if(distance = 0) AS direct_products"),
            F.expr("count(*) AS subtree_products"),
            F.expr("count(price) AS priced_products"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("avg(price) AS avg_price"),
        )
    )
    count_cols = ["direct_products", "subtree_products", "priced_products"]
    return (
        forest.select("node_id").join(totals, "node_id", "left").fillna(0, count_cols)
    )


def estimate_product_counts(
    products: DataFrame, forest: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the distinct product count of each resolved node's subtree, with a default standard error of 0.8%.

    Links are pre-aggregated into one HyperLogLog sketch per node, and only the sketches are rolled up.
    Unlike the exact rollup, no intermediate result scales with product count times depth.
    """
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("product_id"), precision)
    node_sketches = (
        explode_distinct_parents(products)
        .groupBy(F.expr("parent_id AS node_id"))
        .agg(sketch.alias("sketch"))
    )
    estimates = (
        explode_ancestors(forest.join(node_sketches, "node_id"))
        .groupBy(F.expr("ancestor_id AS node_id"))
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS products"))
    )
    return (
        forest.select("node_id", "depth")
        .join(estimates, "node_id", "left")
        .fillna({"products": 0})
    )


def find_lowest_common_ancestors(products: DataFrame, forest: DataFrame) -> DataFrame:
    """Find the lowest common ancestor of each product's placements within each tree.

    The longest common prefix of a set of paths equals that of its lexicographic minimum and maximum.
    """
    path_bounds = (
        placements(products, forest)
        .groupBy("product_id", "root_id")
        .agg(
            F.expr("int(count(*)) AS placements"),
            F.expr("min(path) AS least"),
            F.expr("max(path) AS greatest"),
        )
    )
    return path_bounds.withColumn(
        "shared", F.array_intersect("least", "greatest")
    ).selectExpr(
        "product_id",
        "root_id",
        "placements",
        "element_at(shared, -1) AS common_id",
        "size(shared) - 1 AS common_depth",
    )


def find_redundant_links(products: DataFrame, forest: DataFrame) -> DataFrame:
    """Return links that duplicate an earlier link or reference another's ancestor, with that other link's position."""
    link_keys = ["product_id", "parent_id"]
    links = (
        explode_product_links(products)
        .filter("parent_id IS NOT NULL")
        .select(*link_keys, "pos")
    )
    first_positions = links.groupBy(*link_keys).agg(F.expr("min(pos) AS first_pos"))
    descendant_positions = (
        explode_ancestors(skew_safe_join(links, key_by_parent_id(forest), "parent_id"))
        .filter("distance > 0")
        .groupBy("product_id", F.expr("ancestor_id AS parent_id"))
        .agg(F.expr("min(pos) AS descendant_pos"))
    )
    return (
        skew_safe_join(
            links,
            first_positions.join(descendant_positions, link_keys, "left"),
            link_keys,
        )
        .filter("pos > first_pos OR descendant_pos IS NOT NULL")
        .selectExpr(
            "product_id",
            "pos",
            "parent_id",
            "if(pos > first_pos, 'repeat', 'ancestor') AS reason",
            "if(pos > first_pos, first_pos, descendant_pos) AS covered_by_pos",
        )
    )


def find_unplaced_products(products: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return products with no placement and the reason: unresolved parents, unknown parents or no parents."""
    node_statuses = nodes.join(find_roots(nodes), "node_id", "left").selectExpr(
        "node_id AS parent_id", "root_id IS NOT NULL AS resolved"
    )
    links = products.select(
        "product_id", F.explode_outer(distinct_parent_ids()).alias("parent_id")
    )
    return (
        skew_safe_join(links, node_statuses, "parent_id", "left")
        .groupBy("product_id")
        .agg(
            F.expr("count_if(resolved) AS placements"),
            F.expr("int(count_if(NOT resolved)) AS waiting_parents"),
            F.expr("int(count(parent_id) - count(resolved)) AS unknown_parents"),
        )
        .filter("placements = 0")
        .selectExpr(
            "product_id",
            "if(waiting_parents > 0, 'waiting', if(unknown_parents > 0, 'unknown', 'no_parents')) AS reason",
            "waiting_parents",
            "unknown_parents",
        )
    )
