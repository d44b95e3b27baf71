"""User journeys: sessions, visits and transitions between websites. Clicks without a user id are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boughline.functions.times import MICROS_PER_SECOND, micros_between, period_number
from boughline.operators.graphs import page_rank
from boughline.operators.ordered import last_before, with_running_aggregates
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

VISITOR_KEY = ("user_id", "website")


def sessionize(clicks: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Split each user's clicks into sessions at inactivity gaps longer than ``gap_seconds``.

    Clicks in the same gap-length time slot always share a session, so they are pre-aggregated per slot.
    The window function then sees a few hundred rows per user and day, regardless of click volume.
    """
    slot_keys = ["user_id", "slot"]
    user_clicks = clicks.filter("user_id <> ''").withColumn(
        "slot", period_number("logged_at", gap_seconds)
    )
    site_stats = materialize(
        user_clicks.groupBy(*slot_keys, "website").agg(
            F.expr("min((logged_at, line_id, website)) AS first"),
            F.expr("max((logged_at, line_id, website)) AS last"),
            F.expr("count(*) AS clicks"),
            F.expr("sum(time_spent) AS total_time"),
        )
    )
    slots = site_stats.groupBy(*slot_keys).agg(
        F.expr("min(first.logged_at) AS start"), F.expr("max(last.logged_at) AS end")
    )
    session_starts = _with_island_start(slots, ["user_id"], gap_seconds).selectExpr(
        *slot_keys, "run_start AS session_start"
    )
    return (
        skew_safe_join(site_stats, session_starts, slot_keys)
        .groupBy("user_id", "session_start")
        .agg(
            F.expr("max(last).logged_at AS session_end"),
            F.expr("min(first).website AS entry_site"),
            F.expr("max(last).website AS exit_site"),
            F.expr("sum(clicks) AS clicks"),
            F.expr("count(DISTINCT website) AS websites"),
            F.expr("sum(total_time) AS total_time"),
        )
    )


def clicks_to_visits(clicks: DataFrame) -> DataFrame:
    """Convert each click to a single-click visit."""
    return clicks.filter("user_id <> ''").selectExpr(
        *VISITOR_KEY,
        "logged_at AS visit_start",
        "logged_at AS visit_end",
        "1L AS clicks",
        "bigint(time_spent) AS total_time",
    )


def merge_visits(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge visits per user and website that overlap or are at most ``gap_seconds`` apart.

    Visits that start in the same slot always merge, which bounds the window as in :func:`sessionize`.
    """
    sum_exprs = F.expr("sum(clicks) AS clicks"), F.expr("sum(total_time) AS total_time")
    slots = visits.groupBy(
        *VISITOR_KEY, period_number("visit_start", gap_seconds).alias("slot")
    ).agg(
        F.expr("min(visit_start) AS start"), F.expr("max(visit_end) AS end"), *sum_exprs
    )
    return (
        _with_island_start(slots, VISITOR_KEY, gap_seconds)
        .groupBy(*VISITOR_KEY, F.expr("run_start AS visit_start"))
        .agg(F.expr("max(end) AS visit_end"), *sum_exprs)
    )


def _with_island_start(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``run_start``, the start of the island containing each ``start``-``end`` interval (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    gap_micros = micros_between(
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        "start",
    )
    flagged = intervals.withColumn(
        "continues", gap_micros <= gap_seconds * MICROS_PER_SECOND
    )
    return flagged.withColumn(
        "run_start", F.max(F.expr("if(continues, NULL, start)")).over(window_spec)
    )


def count_transitions(clicks: DataFrame) -> DataFrame:
    """Count cross-site transitions in consecutive clicks, with distinct users and share of the source site's exits."""
    return _aggregate_transitions(_deduplicate_clicks(clicks))


def compute_site_pagerank(
    clicks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each website's PageRank on the transition graph. Scores sum to 1."""
    distinct_clicks = _deduplicate_clicks(clicks)
    websites = distinct_clicks.selectExpr("website AS vertex").distinct()
    edges = _aggregate_transitions(distinct_clicks).selectExpr(
        "from_site AS source", "to_site AS target", "share AS weight"
    )
    return page_rank(websites, edges, iterations, damping).withColumnRenamed(
        "vertex", "website"
    )


def _deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Parse once and drop duplicate lines, which add no transitions and cannot be split across slices."""
    return materialize(
        clicks.select("user_id", "logged_at", "line_id", "website").distinct()
    )


def _aggregate_transitions(distinct_clicks: DataFrame) -> DataFrame:
    user_clicks = distinct_clicks.filter("user_id <> ''")
    with_previous_site = with_running_aggregates(
        user_clicks,
        ["user_id"],
        ["logged_at", "line_id"],
        from_site=last_before("website"),
    )
    transitions = materialize(
        with_previous_site.filter("from_site <> website")
        .groupBy("from_site", F.expr("website AS to_site"))
        .agg(F.expr("count(*) AS moves"), F.expr("count(DISTINCT user_id) AS users"))
    )
    exit_counts = transitions.groupBy("from_site").agg(F.expr("sum(moves) AS exits"))
    return skew_safe_join(transitions, exit_counts, "from_site").selectExpr(
        *transitions.columns, "moves / exits AS share"
    )
