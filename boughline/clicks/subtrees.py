"""Aggregate clicks up the catalog hierarchy, joining on the website in each node's payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import resolve_forest
from boughline.catalog.records import with_payload
from boughline.functions import json_text
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize


def compute_subtree_traffic(nodes: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count the distinct websites, clicks and distinct users in each resolved node's subtree, itself included.

    Joining every node to every user of its websites would replicate the largest website's users for
    each node that includes it. Instead, each node takes the user count of its largest website and joins
    only the additional users from its other websites. That join is computed once per distinct set of
    websites, identified by a 128-bit hash.
    """
    node_sites = with_payload(nodes, "website").select(
        "node_id", json_text.as_string(F.col("payload.website")).alias("website")
    )
    subtree_sites = (
        resolve_forest(nodes)
        .join(node_sites.dropna(), "node_id")
        .selectExpr("explode(path) AS node_id", "website")
    )
    site_users = materialize(clicks.groupBy("website", "user_id").count())
    site_totals = site_users.groupBy("website").agg(
        F.expr("sum(count) AS clicks"), F.expr("count(*) AS users")
    )
    subtree_sites = materialize(
        skew_safe_join(subtree_sites.distinct(), site_totals, "website", "left").fillna(
            0
        )
    )

    node_totals = subtree_sites.groupBy("node_id").agg(
        F.expr("count(*) AS websites"),
        F.expr("sum(clicks) AS clicks"),
        F.expr("max((users, website)) AS largest"),
        F.expr(
            "concat(bit_xor(xxhash64(1, website)), ':', bit_xor(xxhash64(2, website))) AS site_set"
        ),
    )
    node_totals = materialize(node_totals)
    representatives = node_totals.groupBy(
        "site_set", F.expr("largest.website AS largest_site")
    ).agg(F.expr("min(node_id) AS node_id"))
    other_sites = skew_safe_join(subtree_sites, representatives, "node_id").filter(
        "users > 0 AND website <> largest_site"
    )
    added_counts = (
        _count_additional_users(other_sites, site_users)
        .join(representatives, "node_id")
        .select("site_set", "added")
    )
    return skew_safe_join(node_totals, added_counts, "site_set", "left").selectExpr(
        "node_id", "websites", "clicks", "largest.users + coalesce(added, 0) AS users"
    )


def _count_additional_users(other_sites: DataFrame, site_users: DataFrame) -> DataFrame:
    """Count, per node, the distinct users of its other websites who did not visit its ``largest_site``."""
    pair_cols = ["largest_site", "website"]
    candidates = skew_safe_join(
        site_users, other_sites.select(*pair_cols).distinct(), "website"
    )
    largest_site_users = site_users.selectExpr("website AS largest_site", "user_id")
    additional_users = skew_safe_join(
        candidates, largest_site_users, largest_site_users.columns, "left_anti"
    )
    node_users = skew_safe_join(
        additional_users, other_sites.select("node_id", *pair_cols), pair_cols
    )
    return node_users.groupBy("node_id").agg(F.expr("count(DISTINCT user_id) AS added"))
