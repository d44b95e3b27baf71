"""Windowed aggregations per website. Windows are epoch-aligned and end-exclusive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from boughline.functions.times import period_number, period_start

WINDOW_SECONDS = 10
WINDOW_KEY = ("window_start", "website")


def with_window(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start``, the start of the tumbling window containing ``logged_at``."""
    return clicks.withColumn("window_start", period_start("logged_at", window_seconds))


def count_clicks_per_window(
    clicks: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count ``clicks`` per tumbling window and website, for a batch or streaming DataFrame."""
    return _group_by_window(clicks, window_seconds).agg(F.expr("count(*) AS clicks"))


def count_clicks_per_sliding_window(
    clicks: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Count ``clicks`` per website in sliding windows that start every ``slide_seconds``.

    Clicks are pre-aggregated into tumbling panes, so only the pane counts are replicated across
    overlapping windows.
    """
    panes = count_clicks_per_window(clicks, math.gcd(window_seconds, slide_seconds))
    window = F.window(
        "window_start", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    counts = panes.groupBy(window, "website").agg(F.expr("sum(clicks) AS clicks"))
    return counts.selectExpr("window.start AS window_start", "website", "clicks")


def count_distinct_users(
    clicks: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the exact count of distinct ``users`` per window and website."""
    return _group_by_window(clicks, window_seconds).agg(
        F.expr("count(DISTINCT user_id) AS users")
    )


def compute_time_per_click(
    clicks: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return ``clicks``, ``total_time`` and ``avg_time`` (mean time per click) per window and website."""
    totals = _group_by_window(clicks, window_seconds).agg(
        F.expr("count(*) AS clicks"), F.expr("sum(time_spent) AS total_time")
    )
    return totals.selectExpr("*", "total_time / clicks AS avg_time")


def find_busiest_sites(counts: DataFrame) -> DataFrame:
    """Return the website with the most clicks per window, breaking ties by website in code point order."""
    return _select_top_ranked_site(counts, "-clicks")


def find_quietest_sites(counts: DataFrame) -> DataFrame:
    """Return the website with the lowest nonzero count per window, breaking ties by website in code point order."""
    return _select_top_ranked_site(counts, "clicks")


def detect_traffic_spikes(
    counts: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    lookback: int = 30,
    factor: int = 4,
    min_clicks: int = 5,
) -> DataFrame:
    """Return counts above ``factor`` times the website's moving average over the previous ``lookback`` windows.

    Windows without clicks count as 0. Each website has at most one row per window, which limits partition skew.
    """
    lookback_spec = (
        Window.partitionBy("website")
        .orderBy(period_number("window_start", window_seconds))
        .rangeBetween(-lookback, -1)
    )
    with_prior = counts.withColumn(
        "prior_clicks", F.coalesce(F.sum("clicks").over(lookback_spec), F.lit(0))
    )
    clicks = F.col("clicks")
    return with_prior.filter(
        (clicks >= min_clicks) & (clicks * lookback > F.col("prior_clicks") * factor)
    )


def _group_by_window(clicks: DataFrame, window_seconds: int) -> GroupedData:
    return with_window(clicks, window_seconds).groupBy(*WINDOW_KEY)


def _select_top_ranked_site(counts: DataFrame, rank_expr: str) -> DataFrame:
    top_sites = counts.groupBy("window_start").agg(
        F.expr(f"min(({rank_expr} AS rank, website, clicks)) AS site")
    )
    return top_sites.select("window_start", "site.website", "site.clicks")
