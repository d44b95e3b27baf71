"""Exact traffic aggregations across all countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.functions.times import HOUR, MINUTE, period_start
from boughline.operators.relational import top_per_group
from boughline.scratch import materialize, materialize_measuring

MINUTE_KEY = ("minute_start", "user_country", "website")
CELLS_PER_TASK = 100_000


def build_traffic_cube(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks, distinct users and time spent for every grouping set of country, network and website.

    Clicks are pre-aggregated to one row per user and cube cell. Those rows are repartitioned by user and
    website, with the partition count scaled to the row count, and only then expanded into the subtotals.
    This counts each user once per group while keeping tasks balanced and avoiding a shuffle of the expanded rows.
    """
    dimensions = ("user_country", "network_name", "website")
    agg_exprs = F.expr("sum(clicks) AS clicks"), F.expr("sum(total_time) AS total_time")
    events = clicks.selectExpr(
        *dimensions, "user_id", "1 AS clicks", "time_spent AS total_time"
    )
    cells, metrics = materialize_measuring(
        events.groupBy(*dimensions, "user_id").agg(*agg_exprs), count=F.count("*")
    )
    all_sites = (
        cells.groupBy("user_country", "network_name", "user_id")
        .agg(*agg_exprs)
        .withColumn("any_website", F.lit(1))
    )

    num_partitions = max(
        clicks.sparkSession.sparkContext.defaultParallelism,
        metrics["count"] // CELLS_PER_TASK + 1,
    )
    expanded = cells.unionByName(all_sites, allowMissingColumns=True).repartition(
        num_partitions, "user_id", "website"
    )
    for dim in ("user_country", "network_name"):
        expanded = expanded.selectExpr(
            *expanded.drop(dim).columns,
            f"posexplode(array({dim}, NULL)) (any_{dim}, {dim})",
        )
    group_cols = [*dimensions, *(f"any_{dim}" for dim in dimensions)]
    user_totals = expanded.groupBy(*group_cols, "user_id").agg(*agg_exprs)
    cube = user_totals.groupBy(*group_cols).agg(
        *agg_exprs, F.expr("count(user_id) AS users")
    )
    return cube.select(*dimensions, "clicks", "users", "total_time")


def rank_top_sites_by_country(clicks: DataFrame, count: int = 5) -> DataFrame:
    """Rank the top ``count`` websites by clicks per hour and country, with each one's share of the group's clicks."""
    group_cols = ["hour_start", "user_country"]
    hourly = clicks.withColumn("hour_start", period_start("logged_at", HOUR))
    counts = materialize(
        hourly.groupBy(*group_cols, "website").agg(F.expr("count(*) AS clicks"))
    )
    totals = counts.groupBy(*group_cols).agg(F.expr("sum(clicks) AS total"))
    top_sites = top_per_group(counts, group_cols, [F.desc("clicks"), "website"], count)
    return top_sites.join(totals, group_cols).selectExpr(
        *group_cols, "place", "website", "clicks", "clicks / total AS share"
    )


def summarize_by_minute(clicks: DataFrame) -> DataFrame:
    """Return the click count, total time spent and latest click timestamp per minute, country and website."""
    return (
        clicks.withColumn("minute_start", period_start("logged_at", MINUTE))
        .groupBy(*MINUTE_KEY)
        .agg(
            F.expr("count(*) AS clicks"),
            F.expr("sum(time_spent) AS total_time"),
            F.expr("max(logged_at) AS last_click_at"),
        )
    )
