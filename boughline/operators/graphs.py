"""Connected components and PageRank implemented with DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.operators.pointers import fold_to_root, topmost
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize, materialize_measuring

STEPS_PER_CHECKPOINT = 5


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its ``component``: the smallest vertex reachable via undirected edges ``(a, b)``.

    Each round links every vertex to its smallest neighbour, if smaller than itself, and contracts the
    resulting trees into their roots. Two rounds at least halve the number of vertices that still have
    an edge, so the number of rounds is logarithmic even for long chains.
    """
    mappings = []
    while True:
        edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_measuring(edges, edges=F.count("a"))
        if not metrics["edges"]:
            break
        endpoints = edges.selectExpr("stack(2, b, a, a, NULL) AS (vertex, smaller)")
        trees = endpoints.groupBy("vertex").agg(
            F.min("smaller").alias("smaller"), F.col("vertex").alias("component")
        )
        mapping = fold_to_root(trees, "vertex", "smaller", {"component": topmost})
        mappings.append(mapping)
        edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)

    components = vertices.selectExpr("*", "vertex AS component")
    if not mappings:
        return components
    # Later mappings are smaller, so composing them in reverse joins the large tables only once.
    final_mapping = mappings.pop()
    for earlier_mapping in reversed(mappings):
        final_mapping = _relabel(earlier_mapping, "component", final_mapping)
    return _relabel(components, "component", final_mapping)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its component in ``mapping``, leaving unmapped vertices unchanged."""
    lookup = mapping.selectExpr(f"vertex AS {column}", "component AS _target")
    return (
        skew_safe_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )


def page_rank(
    vertices: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return each ``vertex`` with its PageRank ``score`` after exactly ``num_iterations`` iterations.

    Initial scores are uniform. ``edges`` has ``source``, ``target`` and a ``weight`` that sums to 1
    per source. Dangling vertices distribute their score evenly over all vertices. Vertices must not be null.

    The teleport and dangling contribution that every vertex receives is stored as the score of a
    virtual null vertex. Each iteration is then a single join and sum with no global aggregation, so
    several iterations run as one query that shuffles the edges once.
    """
    sources = edges.selectExpr("source AS vertex", "true AS has_edges").distinct()
    teleport_probs = skew_safe_join(vertices, sources, "vertex", "left").select(
        "vertex",
        F.when(F.col("has_edges"), 1.0 - damping).otherwise(1.0).alias("spread"),
    )
    teleport_probs, metrics = materialize_measuring(
        teleport_probs, vertices=F.count("vertex")
    )
    uniform_prob = 1.0 / max(metrics["vertices"], 1)
    teleports = teleport_probs.select(
        F.col("vertex").alias("target"), (F.col("spread") * uniform_prob).alias("gift")
    )

    damped_edges = edges.select(
        "source", "target", (F.col("weight") * damping).alias("weight")
    )
    edges = damped_edges.union(teleports.selectExpr("NULL", "target", "1D"))
    to_virtual = (
        skew_safe_join(edges, teleports, "target")
        .groupBy("source")
        .agg(F.lit(None), F.expr("sum(weight * gift)"))
    )
    edges = materialize(edges.union(to_virtual))

    scores = teleport_probs.select("vertex", F.lit(uniform_prob).alias("score"))
    scores = scores.union(teleports.agg(F.lit(None), F.sum("gift") * uniform_prob))
    for iteration in range(1, num_iterations + 1):
        scored_edges = skew_safe_join(
            edges, scores.withColumnRenamed("vertex", "source"), "source"
        )
        scores = scored_edges.groupBy(F.expr("target AS vertex")).agg(
            F.expr("sum(score * weight) AS score")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.filter("vertex IS NOT NULL")
