"""Queries that decode, validate and encode topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.catalog import audits, exchange, history, records
from boughline.plans.inputs import InputTables, output_path, writing
from boughline.sources.tables import replace_table
from boughline.sources.topics import decode_published, encode_messages


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages from both topics, returning the JSON text or the validation failure reason for each."""
    decoded = records.decode_messages(InputTables(spark, data_dir).messages())
    return decoded.selectExpr(
        "topic", "seq", "if(reason IS NULL, doc, NULL) AS doc", "reason"
    )


def node_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid node messages as a typed table of ID, parent and raw payload."""
    return replace_table(
        InputTables(spark, data_dir).node_records(),
        output_path(spark, output, "node_records"),
    )


def product_explode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode valid product messages and write one typed link per listed parent."""
    products = (
        InputTables(spark, data_dir)
        .product_records()
        .selectExpr("*", "size(parent_ids) AS parent_count")
    )
    columns = ("product_seq", "pos", "product_id", "parent_id", "parent_count", "doc")
    links = records.explode_product_links(products).select(*columns)
    return replace_table(links, output_path(spark, output, "links"))


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their original bytes, and return their positions and failure reasons."""
    invalid = records.get_invalid_messages(
        records.decode_messages(InputTables(spark, data_dir).messages())
    )
    return replace_table(invalid, output_path(spark, output, "invalid_messages")).drop(
        "msg_value"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's resume offset, offset gaps, nulls and out-of-order timestamps."""
    return audits.audit_offsets(InputTables(spark, data_dir).messages())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in each topic's free-form payloads, including their JSON types and first occurrence."""
    return audits.profile_json_keys(
        records.decode_messages(InputTables(spark, data_dir).messages())
    )


def product_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parents added or removed by each product update; published messages do not flag these changes."""
    return history.find_link_changes(InputTables(spark, data_dir).product_records())


def json_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored products as UTF-8 topic messages so a new consumer can bootstrap from the catalog."""
    messages = encode_messages(
        exchange.product_messages(InputTables(spark, data_dir).stored_products())
    )
    return decode_published(
        replace_table(messages, output_path(spark, output, "product_topic"))
    )


def node_replay_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored forest as topic messages, parents first, so a new consumer need not buffer any nodes."""
    with writing(spark, output, "node_topic") as path:
        messages = encode_messages(
            exchange.build_replay_messages(InputTables(spark, data_dir).stored_nodes())
        )
        return decode_published(replace_table(messages, path))
