"""Approximate aggregations using bounded-size sketches, each built in a single pass over the clicks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.functions.times import HOUR, MINUTE, period_start
from boughline.operators.relational import union_all

_MERGE_GROUPS = 1024


def build_user_sketches(clicks: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of users per website and minute, each at most 2^precision bytes."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("sketch")
    return clicks.groupBy(
        period_start("logged_at", MINUTE).alias("period_start"), "website"
    ).agg(sketch)


def estimate_users_by_grain(minute_sketches: DataFrame) -> DataFrame:
    """Estimate each website's distinct users by minute, by hour and overall by rolling up the minute sketches."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    hour_sketches = minute_sketches.groupBy(
        period_start("period_start", HOUR).alias("period_start"), "website"
    ).agg(merged_sketch)
    overall_sketches = hour_sketches.groupBy(
        F.expr("timestamp(NULL) AS period_start"), "website"
    ).agg(merged_sketch)
    return union_all(
        sketches.selectExpr(
            f"'{grain}' AS grain",
            "period_start",
            "website",
            "hll_sketch_estimate(sketch) AS users",
        )
        for grain, sketches in {
            "minute": minute_sketches,
            "hour": hour_sketches,
            "all": overall_sketches,
        }.items()
    )


def estimate_time_quantiles(clicks: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of time spent per website. Each is an observed value."""
    quantiles = F.percentile_approx(
        "time_spent", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        clicks.groupBy("website")
        .agg(F.expr("count(*) AS clicks"), quantiles.alias("q"))
        .selectExpr("website", "clicks", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_heavy_hitter_ips(clicks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every IP with at least ``min_share`` of the clicks that have an IP, and none below half that share.

    Each task keeps a frequent-items sketch whose count error is less than a quarter of ``min_share``,
    so the raw IPs are never shuffled. Sketches are merged in two stages, since a large scan produces
    too many for one task.
    """
    top_k = math.ceil(2 / min_share)
    grouped = clicks.filter("user_ip <> ''").groupBy(
        F.spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(user_ip, {8 * top_k}) AS sketch"),
        F.expr("count(*) AS clicks"),
    )
    # Combining zero sketches fails, so group by a constant key: empty input then has no group to combine.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {8 * top_k}), {top_k}) AS top"
        ),
        F.expr("sum(clicks) AS all_clicks"),
    )
    ip_counts = summary.selectExpr("inline(top) AS (user_ip, clicks)", "all_clicks")
    return ip_counts.filter(F.col("clicks") >= F.col("all_clicks") * (0.75 * min_share))
