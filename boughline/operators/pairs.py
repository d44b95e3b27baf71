"""Candidate pair generation for similarity joins, splitting large groups into blocks to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.operators.relational import skew_safe_join


def candidate_pairs(
    members: DataFrame, group: str, item: str, leads: str = "true", tile: int = 64
) -> DataFrame:
    """Return the pairs of items in the same group where at least one item satisfies ``leads``.

    The result has ``group``, ``a`` and ``b``, with ``a < b``. ``members`` must be deduplicated and
    prefix-filtered: callers first drop the memberships that cannot produce a match, then use the SQL
    predicate ``leads`` to mark which remaining ones can start a pair. Each group is hashed into blocks
    of about ``tile`` items, with blocks that satisfy ``leads`` numbered first, and each pair of blocks
    gets its own join key.
    """
    group_counts = members.groupBy(group).agg(
        F.expr("count(*) AS size"), F.expr(f"count_if({leads}) AS leaders")
    )
    block_counts = group_counts.filter("size > 1 AND leaders > 0").selectExpr(
        group,
        f"ceil(leaders / {tile}) AS front",
        f"ceil((size - leaders) / {tile}) AS back",
    )
    block = F.expr(
        f"if({leads}, pmod(xxhash64({item}), front), front + pmod(xxhash64({item}), back)) AS block"
    )
    blocks = (
        skew_safe_join(members, block_counts, group)
        .groupBy(group, "front", "back", block)
        .agg(F.collect_list(item).alias("xs"))
    )
    left = blocks.filter("block < front").selectExpr(
        group, "block AS i", "explode(sequence(block, front + back - 1)) AS j", "xs"
    )
    right = blocks.selectExpr(
        group,
        "explode(sequence(0, least(block, front - 1))) AS i",
        "block AS j",
        "xs AS ys",
    )
    return (
        left.join(right, [group, "i", "j"])
        .selectExpr(group, "i = j AS same_block", "ys", "explode(xs) AS x")
        .selectExpr(group, "same_block", "x", "explode(ys) AS y")
        .filter("NOT same_block OR x < y")
        .selectExpr(group, "least(x, y) AS a", "greatest(x, y) AS b")
    )
