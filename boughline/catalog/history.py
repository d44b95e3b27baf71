"""Catalog change history derived from the node and product topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boughline.catalog.records import distinct_parent_ids
from boughline.functions.times import utc_date
from boughline.operators.ordered import (
    count_before,
    last_before,
    with_running_aggregates,
)
from boughline.operators.pointers import fold_to_root, topmost
from boughline.scratch import materialize


def build_parent_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each node's parent as numbered periods; the current one has a null ``to_seq``."""
    previous_parent = last_before(F.struct("parent_id"))
    with_previous = with_running_aggregates(
        records, ["node_id"], ["seq"], previous=previous_parent, position=count_before()
    )
    period_starts = with_previous.filter(
        "position = 0 OR NOT previous.parent_id <=> parent_id"
    ).drop("previous")
    end_markers = records.groupBy("node_id").agg(F.expr("count(*) AS position"))

    # Each boundary (the next period's start or the end of a node's records) closes the preceding period.
    boundaries = materialize(
        period_starts.unionByName(end_markers, allowMissingColumns=True)
    )
    previous_start = last_before(F.struct("parent_id", "seq", "sent_at", "position"))
    periods = with_running_aggregates(
        boundaries,
        ["node_id"],
        ["position"],
        start=previous_start,
        number=count_before(),
    )
    return periods.filter("number > 0").selectExpr(
        "node_id",
        "int(number) AS period_no",
        "start.parent_id",
        "start.seq AS from_seq",
        "seq AS to_seq",
        "start.sent_at AS from_time",
        "position - start.position AS records",
    )


def find_link_changes(products: DataFrame) -> DataFrame:
    """Return the parents added or removed by each product record, compared with that product's previous record."""
    parent_sets = materialize(
        products.select(
            "product_id", "product_seq", distinct_parent_ids().alias("parents")
        )
    )
    with_previous = with_running_aggregates(
        parent_sets, ["product_id"], ["product_seq"], previous=last_before("parents")
    )
    differences = with_previous.withColumn(
        "previous", F.expr("coalesce(previous, array())")
    ).selectExpr(
        "*",
        "stack(2, 'added', array_except(parents, previous), 'removed', array_except(previous, parents))"
        " AS (action, changed)",
    )
    return differences.selectExpr(
        "product_seq", "explode(changed) AS parent_id", "product_id", "action"
    )


def build_daily_snapshots(records: DataFrame) -> DataFrame:
    """Snapshot the forest for each UTC date on which a record was sent, using each id's latest record as of that date.

    All dates are resolved together as a single forest keyed by (date, node id).
    """
    by_day = records.groupBy("node_id", utc_date("sent_at").alias("day"))
    daily_latest = materialize(by_day.agg(F.expr("max((seq, parent_id)) AS record")))
    # Each window partition and the date array are bounded by one entry per calendar day.
    node_window = Window.partitionBy("node_id").orderBy("day")
    all_dates = daily_latest.agg(F.collect_set("day")).scalar()
    validity_ranges = daily_latest.withColumns(
        {
            "record": F.max("record").over(node_window),
            "until": F.lead("day").over(node_window),
        }
    )
    snapshots = validity_ranges.withColumn("all_dates", all_dates).selectExpr(
        "explode(filter(all_dates, date -> date >= day AND (until IS NULL OR date < until))) AS snapshot_date",
        "node_id",
        "record.*",
    )
    snapshots = materialize(
        snapshots.selectExpr(
            "*",
            "(snapshot_date, node_id) AS node",
            "if(parent_id IS NULL, NULL, (snapshot_date, parent_id AS node_id)) AS parent",
        )
    )
    resolved = fold_to_root(
        snapshots.selectExpr("*", "node_id AS root_id"),
        "node",
        "parent",
        {"root_id": topmost},
    )
    return snapshots.join(resolved, "node", "left").select(
        "snapshot_date", "node_id", "seq", "parent_id", "root_id", "depth"
    )
