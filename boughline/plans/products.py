"""Queries on product placement in the stored node hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.catalog import overlap, placements
from boughline.catalog.forest import nest_forest
from boughline.catalog.records import with_payload
from boughline.plans.inputs import InputTables, output_path, writing
from boughline.scratch import materialize
from boughline.sources.tables import replace_table
from boughline.sources.text import write_lines
from boughline.sources.topics import decode_published, encode_messages


def product_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored product and listed parent, with the parent's full ancestry or null if unmatched."""
    inputs = InputTables(spark, data_dir)
    links = placements.enrich_links(
        with_payload(inputs.stored_products()), _build_nested_forest(inputs)
    )
    return links.select(
        "product_id", "pos", "parent_id", "root_id", "lineage", "message"
    )


def product_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich product topic messages with ancestry from the stored forest only."""
    inputs = InputTables(spark, data_dir)
    links = placements.enrich_links(
        inputs.product_records(), _build_nested_forest(inputs)
    )
    return links.select("product_seq", "pos", "product_id", "parent_id", "message")


def topic_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the enriched stored catalog as unkeyed messages to seed the output topic before the stream starts."""
    with writing(spark, output, "seeded_topic") as path:
        messages = encode_messages(
            product_left_join(spark, data_dir).select("product_id", "pos", "message")
        )
        return decode_published(replace_table(messages, path))


def product_parents_document(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one search document per product as JSON Lines, including the ancestry of all its parents."""
    inputs = InputTables(spark, data_dir)
    documents = materialize(
        placements.build_search_documents(
            inputs.stored_products(), _build_nested_forest(inputs)
        )
    )
    # Raw line breaks are safe to replace: in valid JSON they only occur as whitespace between tokens.
    write_lines(
        documents,
        F.regexp_replace("message", "[\r\n]", " "),
        output_path(spark, output, "documents"),
    )
    return documents


def product_ancestor_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's parent nodes and their ancestors for faceted search."""
    inputs = InputTables(spark, data_dir)
    return placements.build_ancestor_facets(inputs.stored_products(), inputs.forest())


def node_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts and prices through each tree, counting each product once per node."""
    inputs = InputTables(spark, data_dir)
    return placements.roll_up_products(inputs.stored_products(), inputs.forest())


def approx_subtree_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count of each subtree, for catalogs too large for the exact rollup."""
    inputs = InputTables(spark, data_dir)
    return placements.estimate_product_counts(inputs.stored_products(), inputs.forest())


def product_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest common ancestor of each product's placements within each tree."""
    inputs = InputTables(spark, data_dir)
    return placements.find_lowest_common_ancestors(
        inputs.stored_products(), inputs.forest()
    )


def product_redundant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that add messages but no ancestry: duplicates and ancestors of another listed parent."""
    inputs = InputTables(spark, data_dir)
    return placements.find_redundant_links(inputs.stored_products(), inputs.forest())


def unplaced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have no placement in the forest, along with the reason."""
    inputs = InputTables(spark, data_dir)
    return placements.find_unplaced_products(
        inputs.stored_products(), inputs.stored_nodes()
    )


def node_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return node pairs that share at least two products, as candidates for merging or cross-linking."""
    return overlap.shared_products(InputTables(spark, data_dir).stored_products())


def _build_nested_forest(inputs: InputTables) -> DataFrame:
    return nest_forest(
        materialize(
            with_payload(inputs.stored_nodes()).select("node_id", "parent_id", "doc")
        )
    )
