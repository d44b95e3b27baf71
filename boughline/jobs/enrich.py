"""Enrichment backfill that builds the output messages directly from the raw node and product topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.catalog.enrich import enrich_products
from boughline.catalog.records import (
    get_invalid_messages,
    node_records,
    product_records,
)
from boughline.catalog.versions import nest_versions, resolve_versions
from boughline.concurrency import run_concurrently
from boughline.jobs.screening import validate_messages
from boughline.scratch import scratch_scope
from boughline.sources.tables import replace_table
from boughline.sources.topics import decode_published, encode_messages, read_topics


def enrich_topics(
    spark: SparkSession,
    nodes_path: str,
    products_path: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Publish one message per link and resolved parent record, and return the published messages.

    Messages are written to ``output/published`` and invalid input to ``output/quarantine``, overwriting
    any previous run. With ``strict``, invalid input fails the job before anything is overwritten.
    """
    with scratch_scope(spark):
        decoded = validate_messages(
            read_topics(spark, nodes_path, products_path), strict
        )
        nodes = node_records(decoded)
        versions, _ = run_concurrently(
            spark,
            lambda: resolve_versions(nodes),
            lambda: replace_table(
                get_invalid_messages(decoded), f"{output}/quarantine"
            ),
        )
        messages = enrich_products(
            product_records(decoded), nest_versions(versions, nodes)
        )
        return decode_published(
            replace_table(encode_messages(messages), f"{output}/published")
        )
