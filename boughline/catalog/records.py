"""Decode and validate topic messages into node records, product records and links."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.functions import json_text
from boughline.functions.evaluation import with_column_evaluated_once
from boughline.sources.topics import NODES, PRODUCTS

# JSON keys defined by the message format. All other keys are arbitrary payload.
ID = "id"
PARENT_ID = "parentId"
PARENT_IDS = "parentIds"
PARENT = "parent"
PARENTS = "parents"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message once, returning its ids and JSON text or the ``reason`` it failed validation.

    A valid message is well-formed UTF-8 containing exactly one strict JSON object with a non-null
    ``id``; a product also requires a ``parentIds`` key, with any value. Ids are normalized to strings,
    so ``7`` equals ``"7"``. The raw bytes are retained only for invalid messages.
    """
    with_doc = messages.selectExpr("*", "try_validate_utf8(string(msg_value)) AS doc")
    fields, reason, columns = _build_decode_expressions()
    return (
        with_column_evaluated_once(with_doc, "fields", fields)
        .withColumn("reason", reason)
        .select(*columns)
    )


@cache
def _build_decode_expressions() -> tuple[Column, Column, tuple[Column | str, ...]]:
    """Build the expressions for :func:`decode_messages`, cached to avoid rebuilding them in every micro-batch."""
    missing_parent_ids = F.expr(
        f"topic = '{PRODUCTS}' AND fields.{PARENT_IDS} IS NULL"
    ) & ~json_text.has_key("doc", PARENT_IDS)
    reason = (
        F.when(F.expr("msg_value IS NULL OR length(msg_value) = 0"), "no_value")
        .when(F.isnull("doc"), "bad_encoding")
        .when(F.isnull("fields"), "not_object")
        .when(F.isnull(f"fields.{ID}"), "no_id")
        .when(missing_parent_ids, "no_parent_ids")
    )
    columns = (
        "topic",
        "seq",
        "topic_partition",
        "topic_offset",
        "sent_at",
        "reason",
        json_text.as_text(F.col(f"fields.{ID}")).alias("id"),
        json_text.as_text(F.col(f"fields.{PARENT_ID}")).alias("parent_id"),
        json_text.as_text_list(F.col(f"fields.{PARENT_IDS}")).alias("parent_ids"),
        "doc",
        F.expr("if(reason IS NULL, NULL, msg_value) AS msg_value"),
    )
    return (
        json_text.read_exact_fields("doc", ID, PARENT_ID, PARENT_IDS),
        reason,
        columns,
    )


def clear_payloads(decoded: DataFrame) -> DataFrame:
    """Set the payloads of decoded messages to null, for jobs that only need the ids."""
    return decoded.withColumn("doc", F.lit(None).cast("string"))


def get_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the topic position, failure reason, size and raw bytes of each invalid message."""
    return decoded.filter("reason IS NOT NULL").selectExpr(
        "topic",
        "seq",
        "topic_partition",
        "topic_offset",
        "reason",
        "length(msg_value) AS value_bytes",
        "msg_value",
    )


def node_records(decoded: DataFrame) -> DataFrame:
    """Return the valid node messages without deduplicating by id. A null ``parent_id`` marks a root."""
    return decoded.filter(f"topic = '{NODES}' AND reason IS NULL").selectExpr(
        "seq",
        "sent_at",
        "id AS node_id",
        "parent_id",
        "parent_id IS NULL AS is_root",
        "doc",
    )


def product_records(decoded: DataFrame) -> DataFrame:
    """Return the valid product messages. ``parent_ids`` is null unless the message's ``parentIds`` is an array."""
    return decoded.filter(f"topic = '{PRODUCTS}' AND reason IS NULL").selectExpr(
        "seq AS product_seq", "sent_at", "id AS product_id", "parent_ids", "doc"
    )


def explode_product_links(products: DataFrame) -> DataFrame:
    """Explode ``parent_ids`` into one row per element, with ``pos`` and ``parent_id``, keeping nulls and duplicates."""
    return products.selectExpr("*", "posexplode(parent_ids) AS (pos, parent_id)").drop(
        "parent_ids"
    )


def explode_distinct_parents(products: DataFrame) -> DataFrame:
    """Explode ``parent_ids`` into one ``parent_id`` row per distinct non-null element."""
    return products.select(
        "*", F.explode(distinct_parent_ids()).alias("parent_id")
    ).drop("parent_ids")


def distinct_parent_ids(column: str = "parent_ids") -> Column:
    """Return an array's distinct non-null elements in order of first occurrence, or an empty array for null input."""
    return F.expr(f"coalesce(array_except({column}, array(NULL)), array())")


def with_payload(stored: DataFrame, *keys: str) -> DataFrame:
    """Add a ``payload`` struct with the type-tagged values of the given top-level keys of a stored ``doc``.

    Stored documents have not been validated, so any ``doc`` that is not a JSON object is replaced with ``{}``.
    """
    parsed = with_column_evaluated_once(
        stored, "payload", json_text.read_fields("doc", *keys)
    )
    return parsed.withColumn("doc", F.expr("if(payload IS NULL, '{}', doc)"))


def with_name(stored: DataFrame) -> DataFrame:
    """Add a ``name`` column from the stored ``doc``'s top-level ``name`` field, or null if it is not a string."""
    return (
        with_payload(stored, "name")
        .withColumn("name", json_text.as_string(F.col("payload.name")))
        .drop("payload")
    )
