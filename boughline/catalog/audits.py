"""Data quality reports for the input topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.records import ID
from boughline.functions import json_text
from boughline.operators.ordered import with_running_aggregates, max_before
from boughline.scratch import materialize


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the next offset, missing offsets, null values and out-of-order timestamps per topic partition."""
    partition_cols = ["topic", "topic_partition"]
    offsets = materialize(
        messages.selectExpr(
            *partition_cols, "topic_offset", "sent_at", "msg_value IS NULL AS is_null"
        )
    )
    return (
        with_running_aggregates(
            offsets, partition_cols, ["topic_offset"], latest_sent=max_before("sent_at")
        )
        .groupBy(*partition_cols)
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(topic_offset) AS first_offset"),
            F.expr("max(topic_offset) + 1 AS next_offset"),
            F.expr(
                "max(topic_offset) + 1 - min(topic_offset) - count(*) AS missing_offsets"
            ),
            F.expr("count_if(is_null) AS null_values"),
            F.expr("count_if(sent_at < latest_sent) AS out_of_order"),
        )
    )


def profile_json_keys(decoded: DataFrame) -> DataFrame:
    """Count valid messages by topic, top-level key and JSON type, and report the first seq of each group."""
    members = decoded.filter("reason IS NULL").select(
        "topic", "seq", F.inline(json_text.read_members("doc"))
    )
    grouped = members.groupBy(
        "topic",
        F.expr("key AS key_name"),
        json_text.type_name(F.col("value")).alias("json_type"),
    )
    counts = materialize(
        grouped.agg(F.expr("count(*) AS records"), F.expr("min(seq) AS first_seq"))
    )
    # Every valid message has an id, so the id counts give the topic totals without a second scan.
    totals = (
        counts.filter(F.col("key_name") == ID)
        .groupBy("topic")
        .agg(F.expr("sum(records) AS valid"))
    )
    return counts.join(F.broadcast(totals), "topic").selectExpr(
        "topic",
        "key_name",
        "json_type",
        "records",
        "records / valid AS share",
        "first_seq",
    )
