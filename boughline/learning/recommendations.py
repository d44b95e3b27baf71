"""Recommend websites by item-to-item nearest neighbours, without scoring every user against every website."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.operators.ordered import (
    count_before,
    last_before,
    with_running_aggregates,
)
from boughline.operators.relational import (
    semi_join,
    anti_join,
    skew_safe_join,
    top_per_group,
    union_all,
)
from boughline.scratch import materialize

# Added to a website's observation count, so that sparse data yields low similarity scores.
_SHRINKAGE = 5
_EXPANSION_FACTOR = 4
_BEATS_CUTOFF_SQL = "bar IS NULL OR (-score AS lag, neighbour AS site) < bar"


def evaluate_recommendations(clicks: DataFrame, k: int = 5) -> DataFrame:
    """Return recommendations with each user's ``held_out_site`` for leave-one-out evaluation.

    For users with at least three websites, the one with the latest first visit is excluded from training.
    """
    visits = clicks.filter("user_id <> ''").groupBy("user_id", "website")
    visits = materialize(visits.agg(F.expr("min((logged_at, line_id)) AS first_click")))
    held_out_site = F.expr(
        "if(count(*) > 2, max_by(website, first_click), NULL) AS held_out_site"
    )
    users = visits.groupBy("user_id").agg(held_out_site)
    training = (
        skew_safe_join(visits, users, "user_id")
        .filter("NOT website <=> held_out_site")
        .select(*visits.columns)
    )
    return recommend(materialize(training), k).join(users, "user_id")


def recommend(visits: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` unvisited websites for each user in ``visits``, or fewer if not enough remain.

    Two websites are similar if users first visit them consecutively, which needs one row per visit
    instead of all pairs of a user's websites. A candidate's score is its highest similarity to any
    website the user has visited. Remaining slots are filled with the most popular unvisited websites.

    The model keeps every pair, and the result is exact. Each website's neighbours are scanned in rank
    order, in growing batches, until the next one can no longer enter the top ``k``. Only candidates that
    beat a user's current cutoff are shuffled, and users whose results are final skip later iterations.
    """
    visits = materialize(
        with_running_aggregates(
            visits,
            ["user_id"],
            ["first_click"],
            previous=last_before("website"),
            position=count_before(),
        )
    )
    neighbours = materialize(_rank_neighbours(visits))
    visited = visits.select("user_id", "website")
    top_k = _get_popular_candidates(visits, k)
    frontier = visited
    start_rank = 0
    completed: list[DataFrame] = []
    while True:
        end_rank = max(_EXPANSION_FACTOR * start_rank, k)
        candidates = skew_safe_join(
            frontier,
            neighbours.filter(F.col("rank").between(start_rank, end_rank - 1)),
            "website",
        )
        candidates = candidates.filter(_BEATS_CUTOFF_SQL) if start_rank else candidates
        top_k = materialize(
            _rank_unvisited_sites(
                candidates.select("user_id", "neighbour", "score").union(top_k),
                visited,
                k,
            )
        )
        cutoffs = top_k.filter(F.col("place") == k).selectExpr(
            "user_id", "(-score AS lag, website AS site) AS bar"
        )
        next_neighbours = skew_safe_join(
            frontier.drop("bar"),
            neighbours.filter(F.col("rank") == end_rank),
            "website",
        )
        next_frontier = skew_safe_join(
            next_neighbours, cutoffs, "user_id", "left"
        ).filter(_BEATS_CUTOFF_SQL)
        frontier = materialize(next_frontier.select(*visited.columns, "bar"))
        if frontier.isEmpty():
            return union_all([*completed, top_k]).select("user_id", "place", "website")
        pending_users = frontier.select("user_id")
        completed.append(anti_join(top_k, pending_users))
        visited = materialize(semi_join(visited, pending_users))
        top_k = semi_join(top_k, pending_users).drop("place")
        start_rank = end_rank


def _rank_neighbours(visits: DataFrame) -> DataFrame:
    """Rank each website's neighbours by their share of its transitions, scaled to a positive integer score."""
    transitions = visits.filter("previous IS NOT NULL").selectExpr(
        "stack(2, previous, website, website, previous) AS (website, neighbour)"
    )
    counts = transitions.groupBy("website", "neighbour").count()
    totals = counts.groupBy("website").agg(
        F.expr(f"sum(count) + {_SHRINKAGE} AS total")
    )
    scored = skew_safe_join(counts, totals, "website").selectExpr(
        "website", "neighbour", "ceil(1e9 * count / total) AS score"
    )
    with_sort_key = materialize(scored.selectExpr("*", "-score AS lag"))
    return with_running_aggregates(
        with_sort_key, ["website"], ["lag", "neighbour"], rank=count_before()
    )


def _rank_unvisited_sites(
    candidates: DataFrame, visited: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unvisited websites.

    Visits are unioned in with a null score, so one shuffle both aggregates scores and excludes visited websites.
    """
    pairs = candidates.union(visited.selectExpr("*", "NULL")).groupBy(
        "user_id", F.expr("neighbour AS website")
    )
    scores = pairs.agg(
        F.expr("if(every(score IS NOT NULL), max(score), NULL) AS score")
    ).filter("score IS NOT NULL")
    return top_per_group(scores, ["user_id"], [F.desc("score"), "website"], k)


def _get_popular_candidates(visits: DataFrame, k: int) -> DataFrame:
    """Return the n + ``k`` most popular websites for a user who has visited n, scored below any neighbour."""
    popularity = visits.groupBy("website").agg(F.expr("-count(*) AS fewer_users"))
    ranking = with_running_aggregates(
        popularity, [], ["fewer_users", "website"], rank=count_before()
    )
    # Each visit generates one extra rank. A user's first visit also generates the top k ranks.
    ranks_sql = f"sequence(if(position = 0, 0, position + {k}), position + {k})"
    user_ranks = visits.selectExpr("user_id", f"explode({ranks_sql}) AS rank")
    return skew_safe_join(user_ranks, ranking, "rank").selectExpr(
        "user_id", "website", "-rank"
    )
