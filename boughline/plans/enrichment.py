"""Batch queries that join the product topic to the node topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.catalog import enrich, exchange, merges
from boughline.catalog.records import (
    decode_messages,
    node_records,
    explode_product_links,
    product_records,
)
from boughline.catalog.versions import (
    nest_versions,
    compute_resolve_times,
    resolve_versions,
    filter_resolved_records,
)
from boughline.jobs.enrich import enrich_topics
from boughline.plans.inputs import InputTables, output_folder, writing
from boughline.scratch import materialize
from boughline.sources.tables import replace_table, table_path
from boughline.sources.topics import decode_published, encode_messages


def enrich_batch_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the main job: publish the final enriched product messages, skipping interim ones with null ancestry."""
    topic_paths = table_path(data_dir, "node_messages"), table_path(
        data_dir, "product_messages"
    )
    return enrich_topics(spark, *topic_paths, output_folder(spark, output))


def join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-to-node left join as inserts and retractions, for consumers that can apply corrections."""
    inputs = InputTables(spark, data_dir)
    links = explode_product_links(materialize(inputs.product_records().drop("doc")))
    parents = enrich.select_parent_columns(filter_resolved_records(inputs.node_links()))
    return enrich.build_changelog(links, parents).select(*enrich.CHANGE_COLUMNS)


def changelog_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the output topic in one batch: every message that the main job publishes, with its ``at_seq``."""
    with writing(spark, output, "rebuilt_topic") as path:
        products, node_versions = _load_products_and_nodes(spark, data_dir)
        links = explode_product_links(enrich.open_documents(products))
        changelog = enrich.build_changelog(
            links, enrich.select_parent_columns(node_versions, "path", "nested_doc")
        )
        messages = enrich.with_enriched_message(
            enrich.filter_inserts(changelog)
        ).select("at_seq", *enrich.MESSAGE_COLUMNS)
        return decode_published(replace_table(encode_messages(messages), path))


def join_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final join result with the product's parent list and both documents as separate columns."""
    products, node_versions = _load_products_and_nodes(spark, data_dir)
    joined = enrich.join_final_state(
        products.selectExpr("*", "parent_ids listed"),
        enrich.select_parent_columns(node_versions, "nested_doc"),
    )
    key_columns = ("product_seq", "pos", "node_seq", "product_id", "parent_id")
    return joined.selectExpr(
        *key_columns, "listed AS parent_ids", "doc", "nested_doc AS parent_doc"
    )


def published_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the final enriched messages and flatten their ancestor chains into rows."""
    published = enrich.enrich_products(*_load_products_and_nodes(spark, data_dir))
    return exchange.unnest_ancestors(
        published.select("product_seq", "pos", "node_seq", "message")
    )


def published_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a serving table with the latest published message per product and parent."""
    with writing(spark, output, "latest_messages") as path:
        latest_messages = enrich.get_last_published_messages(
            *_load_products_and_nodes(spark, data_dir)
        )
        return replace_table(latest_messages, path).drop("message")


def correction_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and correction delays for links first published without ancestry."""
    inputs = InputTables(spark, data_dir)
    nodes = inputs.node_links()
    return enrich.summarize_correction_delays(
        inputs.product_records(), nodes, compute_resolve_times(nodes)
    )


def published_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages the main job publishes per parent id, and how many are caused only by re-sent nodes."""
    inputs = InputTables(spark, data_dir)
    return enrich.compute_fan_out(
        inputs.product_records(), compute_resolve_times(inputs.node_links())
    )


def enrich_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the links that are added, are removed or change ancestry when both topics are merged in."""
    with writing(spark, output, "link_changes") as path:
        inputs = InputTables(spark, data_dir)
        changes = merges.find_placement_changes(
            inputs.stored_nodes(),
            inputs.stored_products(),
            inputs.node_records(),
            inputs.product_records(),
        )
        return replace_table(changes, path)


def _load_products_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parse both topics once and return the product records and the resolved node records with nested documents."""
    decoded = materialize(decode_messages(InputTables(spark, data_dir).messages()))
    nodes = node_records(decoded)
    return product_records(decoded), nest_versions(resolve_versions(nodes), nodes)
