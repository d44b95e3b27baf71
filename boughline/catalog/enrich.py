"""Join product links to resolved node records to build the final state, the changelog and the output messages.

Every product version is joined to every resolved version of its parent node. A link whose parent has no
resolved record yet is emitted with a null parent record, then corrected when the first record resolves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import lineage
from boughline.catalog.records import PARENTS, explode_product_links
from boughline.functions import json_text
from boughline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
)
from boughline.operators.relational import anti_join, skew_safe_join

INSERT = "+I"
RETRACT = "-D"

CHANGE_COLUMNS = (
    "change_kind",
    "product_seq",
    "pos",
    "node_seq",
    "product_id",
    "parent_id",
    "at_seq",
)
MESSAGE_COLUMNS = (
    "product_seq",
    "pos",
    "node_seq",
    "product_id",
    "parent_id",
    "lineage",
    "message",
)


def select_parent_columns(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and alias the resolved record columns needed to join with links, plus ``extra_cols``."""
    return versions.selectExpr(
        "node_id AS parent_id", "seq AS node_seq", "resolved_seq", *extra_cols
    )


def open_documents(products: DataFrame) -> DataFrame:
    """Replace ``doc`` with ``opened``, the JSON prefix up to the ``parents`` value, computed once for all its links."""
    return products.withColumn("opened", json_text.open_at_key("doc", PARENTS)).drop(
        "doc"
    )


def join_final_state(
    products: DataFrame,
    parents: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = lambda products: products,
) -> DataFrame:
    """Left join each product link to every resolved record of its parent.

    A parent id can be a hot key on both sides. Spark can split both sides of a skewed inner join but
    only one side of an outer join, so unmatched links are found with a separate anti join. It runs on a
    narrow projection, and only those links' products are joined back and passed through ``prepare`` again.
    """
    unmatched_links = anti_join(
        explode_product_links(products.select("product_seq", "parent_ids")),
        parents.select("parent_id"),
    )
    matched = skew_safe_join(
        explode_product_links(prepare(products)), parents, "parent_id"
    )
    unmatched = prepare(skew_safe_join(unmatched_links, products, "product_seq")).drop(
        "parent_ids"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def build_changelog(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the inserts and retractions that produce the :func:`join_final_state` result, each with its ``at_seq``."""
    return build_incremental_changelog(
        links.withColumn("link_is_new", F.lit(True)),
        parents.withColumn("parent_is_new", F.lit(True)),
    )


def build_incremental_changelog(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the changes caused by rows flagged with ``link_is_new`` or ``parent_is_new``."""
    match_seq_expr = "greatest(product_seq, resolved_seq)"
    matched_changes = (
        skew_safe_join(links, parents, "parent_id")
        .filter("link_is_new OR parent_is_new")
        .selectExpr("*", f"'{INSERT}' AS change_kind", f"{match_seq_expr} AS at_seq")
    )
    first_resolutions = parents.groupBy("parent_id").agg(
        F.expr("min(resolved_seq) AS resolved_seq"),
        F.expr("every(parent_is_new) AS parent_is_new"),
    )
    insert_condition = (
        "link_is_new AND (resolved_seq IS NULL OR resolved_seq > product_seq)"
    )
    retract_condition = "if(link_is_new, resolved_seq > product_seq, parent_is_new)"
    stack_expr = f"stack(2, '{INSERT}', product_seq, {insert_condition}, '{RETRACT}', {match_seq_expr}, {retract_condition})"
    unmatched_changes = (
        skew_safe_join(links, first_resolutions, "parent_id", "left")
        .selectExpr("*", f"{stack_expr} AS (change_kind, at_seq, is_due)")
        .filter("is_due")
    )
    return matched_changes.unionByName(
        unmatched_changes, allowMissingColumns=True
    ).drop("is_due", "link_is_new", "parent_is_new")


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Drop retractions, which an append-only topic cannot represent."""
    return changes.filter(F.col("change_kind") == INSERT)


def with_enriched_message(joined: DataFrame) -> DataFrame:
    """Add ``lineage`` and ``message``, the product JSON with ``parents`` set to the parent's nested JSON or null."""
    return joined.withColumns(
        {
            "lineage": lineage(),
            "message": json_text.close_with_value("opened", "nested_doc"),
        }
    )


def enrich_products(products: DataFrame, nested_versions: DataFrame) -> DataFrame:
    """Return the final enriched message for each link and each resolved record of its parent."""
    joined = join_final_state(
        products,
        select_parent_columns(nested_versions, "path", "nested_doc"),
        open_documents,
    )
    return with_enriched_message(joined).select(*MESSAGE_COLUMNS)


def get_last_published_messages(
    products: DataFrame, nested_versions: DataFrame
) -> DataFrame:
    """Return the last message and the number of messages the streaming job publishes per (product, parent) pair.

    Links and node versions are aggregated to avoid a many-to-many join: the match count is the product
    of their counts. The last message pairs the latest link with the highest-seq record among its last matches.
    """
    parent_stats = (
        select_parent_columns(nested_versions)
        .groupBy("parent_id")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("min(resolved_seq) AS first_resolved"),
            F.expr("max(node_seq) AS last_sent"),
            F.expr("max((resolved_seq, node_seq)) AS last"),
        )
    )
    links = explode_product_links(products).filter("parent_id IS NOT NULL")
    pairs = (
        skew_safe_join(links, parent_stats, "parent_id", "left")
        .groupBy("product_id", "parent_id", "versions", "last_sent", "last")
        .agg(
            F.expr("count(*) AS links"),
            F.expr("max(product_seq) AS product_seq"),
            F.expr(
                "count_if(first_resolved IS NULL OR first_resolved > product_seq) AS null_messages"
            ),
        )
        .selectExpr(
            "product_id",
            "parent_id",
            "greatest(product_seq, last.resolved_seq) AS at_seq",
            "product_seq",
            "if(product_seq >= last.resolved_seq, last_sent, last.node_seq) AS node_seq",
            "links * coalesce(versions, 0) + null_messages AS messages",
            "null_messages",
        )
    )
    with_product_doc = skew_safe_join(
        pairs, products.select("product_seq", "doc"), "product_seq"
    )
    with_docs = skew_safe_join(
        with_product_doc,
        nested_versions.selectExpr("seq AS node_seq", "nested_doc"),
        "node_seq",
        "left",
    )
    return with_docs.select(
        *pairs.columns, json_text.set_key("doc", PARENTS, "nested_doc").alias("message")
    )


def compute_fan_out(products: DataFrame, resolution_times: DataFrame) -> DataFrame:
    """Count the messages the streaming job publishes per referenced parent id, without generating them.

    ``resolution_times`` records when each node record resolves. ``repeated`` counts the messages caused
    only by a node being re-sent, which identifies the nodes whose re-sends flood the output topic.
    """
    parent_stats = resolution_times.groupBy(F.expr("node_id AS parent_id")).agg(
        F.expr("count(time) AS versions"), F.expr("floor(min(time)) AS first_resolved")
    )
    return (
        skew_safe_join(
            explode_product_links(products), parent_stats, "parent_id", "left"
        )
        .groupBy("parent_id", F.expr("coalesce(versions, 0) AS versions"))
        .agg(
            F.expr("count(*) AS links"),
            F.expr(
                "count(*) - count_if(first_resolved <= product_seq) AS null_messages"
            ),
        )
        .withColumn("repeated", F.expr("links * greatest(versions - 1, 0)"))
        .withColumn("messages", F.expr("links * versions + null_messages"))
    )


def summarize_correction_delays(
    products: DataFrame, nodes: DataFrame, resolution_times: DataFrame
) -> DataFrame:
    """Return hourly counts of links that matched immediately, late or never, with correction delays in seconds.

    ``resolution_times`` records when each record in ``nodes`` resolves. The delay is measured from the
    product's ``sent_at`` to that of the message that resolved its parent, and is clamped at zero.
    """
    first_resolutions = resolution_times.groupBy(F.expr("node_id AS parent_id")).agg(
        F.expr("bigint(floor(min(time))) AS released_by")
    )
    resolution_events = skew_safe_join(
        first_resolutions,
        nodes.selectExpr("seq AS released_by", "sent_at AS released_at"),
        "released_by",
    )
    delay_seconds = (
        F.greatest(micros_between("sent_at", "released_at"), F.lit(0))
        / MICROS_PER_SECOND
    )
    return (
        skew_safe_join(
            explode_product_links(products), resolution_events, "parent_id", "left"
        )
        .withColumn("delay", F.when(F.expr("released_by > product_seq"), delay_seconds))
        .groupBy(period_start("sent_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count_if(released_by <= product_seq) AS at_once"),
            F.expr("count(delay) AS corrected"),
            F.expr("count_if(released_by IS NULL) AS unmatched"),
            F.expr("avg(delay) AS avg_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )
