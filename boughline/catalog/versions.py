"""Resolve node records that can arrive out of order and more than once.

Each record gets a logical *time*: the seq of the message that unblocked it, plus a tiny fraction for each
hop that resolution propagated down the tree. A root's time is its own seq. Any other record resolves on
arrival or one hop after its parent id first resolves, whichever is later; if that never happens it is
*pending*. A resolved record then *binds* permanently to the latest record of its parent id that resolved
before it. The result matches that of a sequential consumer, without processing messages sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import lineage, nest_documents
from boughline.operators.ordered import last_before, with_running_aggregates
from boughline.operators.pointers import fold_to_root
from boughline.operators.relational import (
    semi_join,
    latest_per_key,
    skew_safe_join,
    union_all,
)
from boughline.scratch import materialize, materialize_measuring

TIME_TYPE = "decimal(30, 10)"
_HOP_DELAY = "0.0000000001"
_DELAY_TYPE = "decimal(15, 10)"
_RESOLVED_SEQ = "bigint(floor(time)) AS resolved_seq"
_JOINS_PER_PASS = 2
_MAX_FORK_WIDTH = 6


def compute_resolve_times(records: DataFrame) -> DataFrame:
    """Return ``seq``, ``node_id``, ``parent_id`` and ``time`` of every record; ``time`` is null if it is pending."""
    # No record depends on a leaf, so exclude leaves from the iteration.
    non_leaf_records = semi_join(
        records.select("seq", "node_id", "parent_id"),
        records.selectExpr("parent_id AS node_id"),
    )
    parent_times = _compute_first_resolve_times(non_leaf_records).selectExpr(
        "node_id AS awaited_id", "time AS parent_time"
    )
    time_sql = f"if(parent_id IS NULL, seq, nvl2(parent_time, greatest(seq, parent_time + {_HOP_DELAY}), NULL))"
    # Roots join on their own id to avoid skew on a null join key.
    joined = records.join(
        parent_times, F.expr("coalesce(parent_id, node_id) <=> awaited_id"), "left"
    )
    return materialize(
        joined.selectExpr(
            "seq", "node_id", "parent_id", f"CAST({time_sql} AS {TIME_TYPE}) AS time"
        )
    )


def filter_resolved_records(records: DataFrame) -> DataFrame:
    """Return the resolved records with ``time`` and ``resolved_seq``, for callers that need no ancestor chains."""
    return (
        compute_resolve_times(records)
        .filter("time IS NOT NULL")
        .selectExpr("*", _RESOLVED_SEQ)
    )


def _compute_first_resolve_times(records: DataFrame) -> DataFrame:
    """Return the ``time`` at which each ``node_id`` first resolves, or null.

    An id may have records under several parents, so this is a shortest-path problem on a cyclic graph,
    solved by relaxation until no time improves. An unsettled id tracks its best time so far and
    its *routes*: it also resolves ``delay`` after the id ``via`` does, but not before ``earliest``.
    Routes are composed with those of their target id (pointer jumping), so their reach triples in every pass.
    Each pass reads only the output of the previous pass.
    """
    edges = records.groupBy("node_id", "parent_id").agg(
        F.expr(f"CAST(min(seq) AS {TIME_TYPE}) AS earliest")
    )
    route_sql = f"struct(parent_id AS via, CAST({_HOP_DELAY} AS {_DELAY_TYPE}) AS delay, earliest)"
    unsettled = relevant = edges.selectExpr(
        "node_id",
        "parent_id AS share",
        "if(parent_id IS NULL, earliest, NULL) AS time",
        f"if(parent_id IS NULL, array(), array({route_sql})) AS routes",
    )
    settled_targets: list[DataFrame] = []
    pass_results: list[DataFrame] = []
    while True:
        relevant, metrics = materialize_measuring(
            union_all([_relax(unsettled, relevant), *settled_targets]),
            unsettled=F.expr("count_if(size(routes) > 0)"),
            improved=F.count_if("is_improved"),
        )
        pass_results.append(relevant)
        if not metrics["unsettled"] or not metrics["improved"]:
            return (
                union_all(pass_results)
                .groupBy("node_id")
                .agg(F.expr("min(time) AS time"))
            )
        unsettled = relevant.filter("size(routes) > 0")
        settled = relevant.filter("size(routes) = 0")
        target_ids = unsettled.selectExpr("explode(routes.via) AS node_id")
        settled_targets = [
            semi_join(settled, target_ids).withColumn("is_improved", F.lit(False))
        ]


def _relax(unsettled: DataFrame, relevant: DataFrame) -> DataFrame:
    """Run one relaxation pass: advance each route several times, then prune each id's dominated routes.

    An id with up to ``_MAX_FORK_WIDTH`` routes stores them in one row. An id with more keeps one row per
    ``share``, and incoming routes stop there and wait for its time instead of being composed. This bounds
    row size and may add passes, but never changes the result. A route is dropped once it cannot improve
    its id's time, or when it can only result from a cycle.
    """
    node_states = relevant.groupBy(F.expr("node_id AS next_id")).agg(
        F.expr("min(time) AS next_time"),
        F.expr("sum(size(routes)) AS width"),
        F.expr("max(routes) AS next_routes"),
    )
    passthrough_cols = ("node_id", "share", "former", "former_route")
    routes = skew_safe_join(
        unsettled, node_states.withColumnRenamed("next_id", "node_id"), "node_id"
    ).selectExpr(
        "node_id",
        f"if(width > {_MAX_FORK_WIDTH}, share, NULL) AS share",
        "next_time AS former",
        "explode_outer(routes) AS former_route",
    )
    routes = routes.selectExpr(*passthrough_cols, "former AS time", "former_route.*")
    for _ in range(_JOINS_PER_PASS):
        # Finished routes join on their own id to avoid skew on a null join key.
        routes = (
            routes.join(
                node_states, F.expr("coalesce(via, node_id) <=> next_id"), "left"
            )
            .selectExpr("*", "via IS NULL OR width > size(next_routes) AS waits")
            .selectExpr("*", "explode_outer(if(waits, NULL, next_routes)) AS next")
            .selectExpr(
                *passthrough_cols,
                "CAST(if(via IS NULL OR next_time IS NULL, time, least(time, greatest(earliest, next_time + delay)))"
                f" AS {TIME_TYPE}) AS time",
                "if(waits, via, next.via) AS via",
                f"CAST(if(waits, delay, delay + next.delay) AS {_DELAY_TYPE}) AS delay",
                f"CAST(greatest(earliest, next.earliest + delay) AS {TIME_TYPE}) AS earliest",
            )
        )
    dominated_sql = (
        "other <> route AND other.via = route.via AND other.delay <= route.delay"
    )
    pruned_routes_sql = (
        "filter(moved, route -> (route.earliest >= time) IS NOT TRUE"
        f" AND NOT exists(moved, other -> {dominated_sql} AND other.earliest <= route.earliest))"
    )
    return (
        routes.groupBy("node_id", "share", "former")
        .agg(
            F.expr("min(time) AS time"),
            F.expr("collect_set(former_route) AS unmoved"),
            F.expr(
                "collect_set(if(via <> node_id AND delay < 1, struct(via, delay, earliest), NULL)) AS moved"
            ),
        )
        .withColumn("useful", F.expr(pruned_routes_sql))
        .selectExpr(
            "node_id",
            "share",
            "time",
            f"if(size(useful) > {_MAX_FORK_WIDTH}, unmoved, useful) AS routes",
            "NOT time <=> former AS is_improved",
        )
    )


def bind_parents(resolve_times: DataFrame) -> DataFrame:
    """Return the resolved records with ``parent_seq``, the parent version that each one binds to.

    This is an as-of join. Each record is keyed by its own id as a version and by its parent id as a
    child. Each child takes the latest preceding version, which avoids a many-to-many join.
    A root is treated as its own child to avoid skew on a null partition key.
    """
    stacked = resolve_times.filter("time IS NOT NULL").selectExpr(
        "*",
        "stack(2, node_id, true, coalesce(parent_id, node_id), false) AS (listed_under, is_version)",
    )
    version_seq = last_before(F.expr("if(is_version, seq, NULL)"))
    bound_records = with_running_aggregates(
        stacked, ["listed_under"], ["time", "is_version", "seq"], parent_seq=version_seq
    )
    return bound_records.filter("NOT is_version").selectExpr(
        *resolve_times.columns, "nvl2(parent_id, parent_seq, NULL) AS parent_seq"
    )


def compute_version_depths(records: DataFrame) -> DataFrame:
    """Like :func:`resolve_versions` without ``chain`` and ``path``, in constant space per record."""
    bound_records = bind_parents(compute_resolve_times(records))
    initial_state = bound_records.selectExpr(
        "seq",
        "parent_seq",
        f"struct(node_id, parent_id, {_RESOLVED_SEQ}, parent_seq) AS own",
    )
    return fold_to_root(
        initial_state, "seq", "parent_seq", {"own": _keep_descendant_value}
    ).select("seq", "own.*", "depth")


def resolve_versions(records: DataFrame) -> DataFrame:
    """Return each resolved record with its ``time``, ``resolved_seq``, ``parent_seq`` and ``depth``.

    ``chain`` lists the seqs of the bound records from the root down, and ``path`` lists their ids. An id
    occurs twice in ``path`` if it was re-sent below its own descendant. ``records`` is read several times.
    """
    return resolve_chains(bind_parents(compute_resolve_times(records)))


def resolve_chains(bound_records: DataFrame) -> DataFrame:
    """Build the :func:`resolve_versions` output from :func:`bind_parents` rows, which must include all ancestors."""
    initial_state = bound_records.selectExpr(
        "*", "array(seq) AS chain", "array(node_id) AS path"
    )
    combiners = {"chain": F.concat, "path": F.concat, "time": _keep_descendant_value}
    return fold_to_root(initial_state, "seq", "parent_seq", combiners).selectExpr(
        "*",
        "path[depth] AS node_id",
        "get(path, depth - 1) AS parent_id",
        _RESOLVED_SEQ,
        "get(chain, depth - 1) AS parent_seq",
    )


def _keep_descendant_value(_upper: Column, lower: Column) -> Column:
    return lower


def nest_versions(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``nested_doc``: a resolved record's JSON with the nested JSON of its parent version."""
    # Every record has a matching document. A left join lets the optimizer drop the join when documents are unused.
    return versions.join(nest_documents(versions, records, "seq"), "seq", "left")


def find_pending_records(records: DataFrame) -> DataFrame:
    """Return records unreachable from any root, with the reason and whether another record of their id resolves."""
    resolve_times = compute_resolve_times(records)
    id_status = resolve_times.groupBy("node_id").agg(
        F.expr("count(time) > 0 AS id_resolved")
    )
    pending = resolve_times.filter("time IS NULL").join(
        records.select("seq", "sent_at"), "seq"
    )
    known_parents = id_status.selectExpr("node_id AS parent_id", "true AS parent_sent")
    return skew_safe_join(
        skew_safe_join(pending, id_status, "node_id"),
        known_parents,
        "parent_id",
        "left",
    ).selectExpr(
        "seq",
        "node_id",
        "parent_id",
        "sent_at",
        "if(parent_sent, 'parent_pending', 'parent_unknown') AS reason",
        "id_resolved",
    )


def build_lineage_table(versions: DataFrame) -> DataFrame:
    """Format each resolved record's chain as ``a > b`` and as ``[b : a : [a : null : null]]``."""
    prefixes_sql = "transform(path, (id, level) -> concat('[', id, ' : ', nvl(get(path, level - 1), 'null'), ' : '))"
    return versions.withColumn("lineage", lineage()).selectExpr(
        "seq",
        "node_id",
        "path[0] AS root_id",
        "depth",
        "lineage",
        f"concat(array_join(reverse({prefixes_sql}), ''), 'null', repeat(']', depth + 1)) AS display",
    )


def find_stale_chains(versions: DataFrame) -> DataFrame:
    """Find the ids whose latest record has a superseded ancestor version in its chain."""
    latest_seqs = latest_per_key(
        versions.select("node_id", "time", "seq"), ["node_id"], ["time", "seq"]
    ).select("seq")
    ancestors = versions.join(latest_seqs, "seq").selectExpr(
        "node_id",
        "seq",
        "posexplode(reverse(arrays_zip(chain, path))) AS (distance, ancestor)",
    )
    ancestors = ancestors.filter("distance > 0").selectExpr(
        "node_id",
        "seq",
        "distance",
        "ancestor.chain AS ancestor_seq",
        "ancestor.path AS ancestor_id",
    )
    return (
        skew_safe_join(
            ancestors, latest_seqs.toDF("ancestor_seq"), "ancestor_seq", "left_anti"
        )
        .groupBy("node_id", "seq")
        .agg(
            F.expr("int(count(*)) AS stale_ancestors"),
            F.expr("min_by(ancestor_id, distance) AS nearest_stale_id"),
            F.expr("min(distance) AS distance"),
        )
    )
