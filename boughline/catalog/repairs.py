"""Diagnose unresolved stored nodes: cycles, missing parents, and misspelled ids."""

from __future__ import annotations

import operator
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import find_roots, lineage, resolve_forest
from boughline.catalog.records import explode_distinct_parents
from boughline.operators.pointers import fold_to_root, find_cycle_members, topmost
from boughline.operators.relational import semi_join, skew_safe_join, union_all
from boughline.scratch import materialize


def find_nodes_blocked_by_cycles(nodes: DataFrame) -> DataFrame:
    """Return the nodes on or below a cycle, with the cycle's minimum id, its length and their distance to it."""
    cycle_members = find_cycle_members(nodes, "node_id", "parent_id")
    labeled = nodes.filter("parent_id IS NOT NULL").join(
        cycle_members, "node_id", "left"
    )
    acyclic = labeled.selectExpr(
        "node_id", "if(cycle_id IS NULL, parent_id, NULL) AS parent_id", "cycle_id"
    )
    blocked = fold_to_root(acyclic, "node_id", "parent_id", {"cycle_id": topmost})
    cycle_lengths = cycle_members.groupBy("cycle_id").agg(
        F.expr("int(count(*)) AS cycle_length")
    )
    return skew_safe_join(blocked, cycle_lengths, "cycle_id").selectExpr(
        "node_id", "cycle_id", "cycle_length", "depth AS distance"
    )


def find_missing_parent_ids(nodes: DataFrame, products: DataFrame) -> DataFrame:
    """Return each ``missing_id`` that a node or product references as a parent but that is not in ``nodes``."""
    referenced_ids = (
        nodes.select("parent_id")
        .dropna()
        .union(explode_distinct_parents(products).select("parent_id"))
        .distinct()
    )
    return referenced_ids.toDF("missing_id").join(
        nodes.selectExpr("node_id AS missing_id"), "missing_id", "left_anti"
    )


def compute_missing_parent_impact(nodes: DataFrame, products: DataFrame) -> DataFrame:
    """Count the children, descendants and distinct products blocked by each missing parent."""
    placeholder_roots = materialize(
        find_missing_parent_ids(nodes, products)
    ).selectExpr("missing_id", "NULL")
    subtrees = find_roots(
        nodes.select("node_id", "parent_id").dropna().union(placeholder_roots)
    )
    subtrees = subtrees.selectExpr(
        "root_id AS missing_id", "node_id AS parent_id", "depth"
    )
    node_counts = subtrees.groupBy("missing_id").agg(
        F.expr("count_if(depth = 1) AS children"),
        F.expr("count_if(depth > 0) AS blocked_nodes"),
    )
    product_counts = (
        skew_safe_join(explode_distinct_parents(products), subtrees, "parent_id")
        .groupBy("missing_id")
        .agg(F.expr("count(DISTINCT product_id) AS blocked_products"))
    )
    return node_counts.join(product_counts, "missing_id", "left").fillna(
        {"blocked_products": 0}
    )


def fuzzy_match_missing_parents(nodes: DataFrame, products: DataFrame) -> DataFrame:
    """Match each missing parent to stored ids within edit distance 1, ignoring surrounding spaces and ASCII case.

    A deletion index avoids pairwise comparisons. Each stored id is indexed by itself and by its
    single-character deletions, and each missing id probes only the keys consistent with at most one edit.
    Index entries are aggregated before the join, so even many similar ids yield one row per probe.
    """
    missing_ids = materialize(
        _normalize_ids(find_missing_parent_ids(nodes, products), "missing_id")
    )
    probes = _build_probe_keys(missing_ids)
    index_entries = _generate_deletion_variants(
        _normalize_ids(nodes, "node_id")
    ).selectExpr("node_id", "starts_run", _index_key_sql("cut", "shortened"))
    index_hits = (
        semi_join(index_entries, probes.select("entry"))
        .groupBy("entry")
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("count_if(starts_run) AS run_ids"),
            F.expr("min(node_id) AS first_id"),
        )
    )
    # Avoid overcounting: exact matches also hit every replace probe; longer ids hit once per repeated character.
    candidate_count_sql = """CASE edit WHEN 'none' THEN ids * (1 - length) WHEN 'insert' THEN run_ids ELSE ids END"""
    matches = (
        skew_safe_join(probes, index_hits, "entry")
        .groupBy("missing_id")
        .agg(
            F.expr(f"sum({candidate_count_sql}) AS candidates"),
            F.expr("min((int(edit <> 'none') AS edits, first_id)) AS best"),
        )
    )
    return missing_ids.join(matches, "missing_id", "left").selectExpr(
        "missing_id",
        "coalesce(candidates, 0) AS candidates",
        "best.first_id AS match_id",
        "best.edits",
    )


def preview_repairs(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the nodes that would resolve if each missing parent with exactly one fuzzy match were replaced by it.

    A repair may depend on an ancestor's repair, or create a cycle and resolve nothing, so the whole
    forest is resolved again. ``repairs`` is the number of repairs that a node depends on.
    """
    unique_matches = matches.filter("candidates = 1").selectExpr(
        "missing_id AS parent_id", "match_id"
    )
    repaired = skew_safe_join(nodes, unique_matches, "parent_id", "left").selectExpr(
        "node_id",
        "coalesce(match_id, parent_id) AS parent_id",
        "int(match_id IS NOT NULL) AS repairs",
    )
    newly_resolved = resolve_forest(materialize(repaired), repairs=operator.add).filter(
        "repairs > 0"
    )
    return newly_resolved.select(
        "node_id", "parent_id", "root_id", "repairs", lineage().alias("lineage")
    )


def _normalize_ids(ids: DataFrame, id_col: str) -> DataFrame:
    normalized = F.translate(
        F.trim(id_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return ids.select(id_col, normalized.alias("folded"))


def _generate_deletion_variants(ids: DataFrame) -> DataFrame:
    """Explode each id into one row per position ``cut`` with that character deleted; position 0 deletes nothing."""
    return ids.selectExpr(
        "*", "explode(sequence(0, length(folded))) AS cut"
    ).selectExpr(
        "*",
        "concat(left(folded, cut - 1), substr(folded, cut + 1)) AS shortened",
        "cut <= 1 OR substr(folded, cut, 1) <> substr(folded, cut - 1, 1) AS starts_run",
    )


def _build_probe_keys(missing_ids: DataFrame) -> DataFrame:
    """Build the index keys that look up the stored ids within one edit of each missing id."""
    variants = _generate_deletion_variants(missing_ids)

    def build_probes(
        edit_type: str, condition: str, position_sql: str, text_sql: str
    ) -> DataFrame:
        columns = (
            "missing_id",
            "length(folded) AS length",
            f"'{edit_type}' AS edit",
            _index_key_sql(position_sql, text_sql),
        )
        return variants.filter(condition).selectExpr(*columns)

    return union_all(
        [
            build_probes("none", "cut = 0", "0", "folded"),
            build_probes("replace", "cut > 0", "cut", "shortened"),
            build_probes("delete", "cut > 0 AND starts_run", "0", "shortened"),
            build_probes("insert", "true", "cut + 1", "folded"),
        ]
    )


def _index_key_sql(position_sql: str, text_sql: str) -> str:
    """Return SQL for an index key, hashed to 128 bits so that shuffle size grows linearly with id length."""
    return f"unhex(md5(concat(string({position_sql}), ':', {text_sql}))) AS entry"
