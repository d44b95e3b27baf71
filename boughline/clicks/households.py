"""Cluster user ids that are connected through shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.operators.graphs import connected_components
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize


def cluster_users_by_ip(clicks: DataFrame) -> DataFrame:
    """Label each user with the minimum user id in their cluster, and the cluster's user and IP counts.

    Users of an IP are linked to its minimum user id instead of to each other, so a busy gateway adds
    only one edge per user. Empty user ids and IPs create no edges.
    """
    user_ips = materialize(
        clicks.filter("user_id <> ''").select("user_id", "user_ip").distinct()
    )
    ip_owners = (
        user_ips.filter("user_ip <> ''")
        .groupBy("user_ip")
        .agg(F.expr("min(user_id) AS owner"))
    )
    edges = materialize(
        skew_safe_join(user_ips, ip_owners, "user_ip", "left").drop("user_ip")
    )
    vertices = edges.groupBy(F.expr("user_id AS vertex")).agg(
        F.expr("count_if(user_id = owner) AS owned")
    )
    components = materialize(
        connected_components(vertices, edges.selectExpr("user_id AS a", "owner AS b"))
    )
    cluster_sizes = components.groupBy("component").agg(
        F.expr("count(*) AS users"), F.expr("sum(owned) AS addresses")
    )
    return skew_safe_join(components, cluster_sizes, "component").selectExpr(
        "vertex AS user_id",
        "component AS cluster_id",
        "users AS cluster_users",
        "addresses AS cluster_ips",
    )
