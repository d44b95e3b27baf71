"""Queries on the node hierarchy: the stored forest and the node topic, including re-sent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.catalog import forest_reports, history, merges, repairs, versions
from boughline.catalog.forest import lineage
from boughline.jobs.node_merge import merge_nodes
from boughline.plans.inputs import InputTables, output_path, writing
from boughline.sources.tables import replace_partitions, replace_table


def hierarchy_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored node that has a path to a root, with its root, depth and lineage."""
    forest = InputTables(spark, data_dir).forest()
    return forest.select(
        "node_id", "parent_id", "root_id", "depth", lineage().alias("lineage")
    )


def hierarchy_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per resolved stored node, containing its full ancestor chain."""
    return forest_reports.build_nested_nodes(
        InputTables(spark, data_dir).stored_nodes()
    )


def hierarchy_closure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ancestor-descendant closure table, which lets reports filter or group by subtree."""
    with writing(spark, output, "closure") as path:
        closure = forest_reports.build_closure_table(
            InputTables(spark, data_dir).forest()
        )
        return replace_table(closure, path)


def hierarchy_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subtree's height and its child, descendant and leaf counts."""
    return forest_reports.compute_subtree_sizes(InputTables(spark, data_dir).forest())


def hierarchy_level_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hierarchy as a flattened dimension table with a column per upper level and a breadcrumb of names."""
    with writing(spark, output, "levels") as path:
        levels = forest_reports.build_level_table(
            InputTables(spark, data_dir).stored_nodes()
        )
        return replace_table(levels, path)


def hierarchy_inherited_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolved node's own or nearest inherited tax code, and whether an inactive ancestor hides the node."""
    return forest_reports.resolve_inherited_values(
        InputTables(spark, data_dir).stored_nodes()
    )


def hierarchy_preorder_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each tree's nodes in preorder, giving menus a sort order and each subtree a contiguous range."""
    return forest_reports.compute_preorder_ranges(InputTables(spark, data_dir).forest())


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that can never resolve because they are in a parent cycle or descend from one."""
    return repairs.find_nodes_blocked_by_cycles(
        InputTables(spark, data_dir).stored_nodes()
    )


def hierarchy_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing parent ids, with the number of nodes and products each one blocks."""
    inputs = InputTables(spark, data_dir)
    return repairs.compute_missing_parent_impact(
        inputs.stored_nodes(), inputs.stored_products()
    )


def missing_parent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each missing parent id to stored ids that differ by case, whitespace or one character."""
    inputs = InputTables(spark, data_dir)
    return repairs.fuzzy_match_missing_parents(
        inputs.stored_nodes(), inputs.stored_products()
    )


def hierarchy_repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that would resolve to a root if every unambiguous parent id typo were corrected."""
    return repairs.preview_repairs(
        InputTables(spark, data_dir).stored_nodes(),
        missing_parent_matches(spark, data_dir),
    )


def hierarchy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each node record resolves and which version of its parent it embeds."""
    return versions.compute_version_depths(InputTables(spark, data_dir).node_links())


def hierarchy_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node records with no path to a root yet: orphans, cycle members and their descendants."""
    return versions.find_pending_records(InputTables(spark, data_dir).node_links())


def hierarchy_lineage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a readable lineage for every resolved node record, as of the time it resolved."""
    with writing(spark, output, "lineage") as path:
        lineages = versions.build_lineage_table(
            versions.resolve_versions(InputTables(spark, data_dir).node_links())
        )
        return replace_table(lineages, path)


def hierarchy_stale_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose published ancestry is stale because an ancestor was re-sent."""
    return versions.find_stale_chains(
        versions.resolve_versions(InputTables(spark, data_dir).node_links())
    )


def node_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the stored nodes and upsert the node topic into it, keeping the latest record per id."""
    inputs = InputTables(spark, data_dir)
    return merge_nodes(
        inputs.stored_nodes(),
        inputs.node_messages(),
        output_path(spark, output, "nodes"),
    )


def node_parent_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each node's parent history as validity intervals."""
    with writing(spark, output, "parent_history") as path:
        parent_history = history.build_parent_history(
            InputTables(spark, data_dir).node_links()
        )
        return replace_table(parent_history, path)


def hierarchy_daily_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an end-of-day snapshot of the hierarchy for each day of the node topic, partitioned by date."""
    with writing(spark, output, "snapshots") as path:
        snapshots = history.build_daily_snapshots(
            InputTables(spark, data_dir).node_records()
        )
        return replace_partitions(snapshots, path, ["snapshot_date"])


def hierarchy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose ancestry is changed by the node topic, including descendants that were not re-sent."""
    inputs = InputTables(spark, data_dir)
    return merges.find_ancestry_changes(inputs.stored_nodes(), inputs.node_records())
