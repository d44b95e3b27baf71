"""Convert between tables and messages: export the stored forest as a topic and flatten published messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.catalog.records import (
    ID,
    PARENT,
    PARENT_ID,
    PARENT_IDS,
    PARENTS,
    with_payload,
)
from boughline.functions import json_text
from boughline.functions.evaluation import with_column_evaluated_once
from boughline.operators.ordered import count_before, with_running_aggregates
from boughline.operators.pointers import fold_to_root


def build_replay_messages(nodes: DataFrame) -> DataFrame:
    """Serialize resolved nodes as messages, numbered from 1 by depth and id so that parents precede their children."""
    depths = fold_to_root(nodes, "node_id", "parent_id", folds={})
    numbered = with_running_aggregates(
        depths, [], ["depth", "node_id"], earlier=count_before()
    )
    messages = _with_message(nodes, "node_id", PARENT_ID, json_text.quote("parent_id"))
    return messages.join(numbered, "node_id").selectExpr(
        "node_id", "parent_id", "depth", "earlier + 1 AS replay_no", "message"
    )


def product_messages(products: DataFrame) -> DataFrame:
    """Serialize stored products as messages, preserving null arrays and null elements as explicit JSON nulls."""
    return _with_message(
        products, "product_id", PARENT_IDS, F.to_json("parent_ids")
    ).select("product_id", "message")


def _with_message(
    stored: DataFrame, id_column: str, parent_key: str, parent_json: Column
) -> DataFrame:
    """Add ``message``: the stored ``doc`` with its id and parents set from the columns, which are authoritative."""
    message = json_text.set_keys(
        "doc", {ID: json_text.quote(id_column), parent_key: parent_json}
    )
    return with_payload(stored).withColumn("message", message)


def unnest_ancestors(published: DataFrame) -> DataFrame:
    """Explode each enriched ``message`` into one row per nested node, using only its JSON text and no shuffle.

    ``hop`` is 0 for the node under ``parents``. Traversal stops at the first node without a ``parentId``,
    since a ``parent`` key on a root is ordinary payload. Other columns of ``published`` are passed through.
    """
    objects = json_text.read_chain(
        "message", PARENTS, PARENT, texts=[ID, PARENT_ID], strings=["name"]
    )
    passthrough_cols = [name for name in published.columns if name != "message"]
    chains = with_column_evaluated_once(published, "objects", objects).selectExpr(
        *passthrough_cols,
        "objects[0] AS product",
        "slice(objects, 2, size(objects)) AS nodes",
    )
    ancestors_expr = f"slice(nodes, 1, int(array_position(transform(nodes, node -> node.{PARENT_ID} IS NULL), true)))"
    return chains.selectExpr(
        *passthrough_cols, "product", f"posexplode({ancestors_expr}) AS (hop, node)"
    ).select(
        *passthrough_cols,
        "hop",
        json_text.as_text(F.col(f"product.{ID}")).alias("product_id"),
        json_text.as_text(F.col(f"node.{ID}")).alias("ancestor_id"),
        json_text.as_string(F.col("node.name")).alias("ancestor_name"),
    )
