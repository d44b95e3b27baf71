"""Tests for the core operators on deep hierarchies, cyclic graphs and skewed keys."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from boughline.operators import ordered, pointers
from boughline.operators.graphs import connected_components
from boughline.operators.pairs import candidate_pairs
from boughline.operators.relational import skew_safe_join, top_per_group
from tests.naive.tables import group_by, walk_to_root
from tests.support import assert_rows_equal, make_df, collect_rows, settings


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_fold_to_root_takes_few_passes_on_long_chain(spark):
    chain_df = spark.range(20_000).selectExpr(
        "id", "nullif(id - 1, -1) AS up", "id AS total"
    )
    with patch.object(
        pointers, "materialize_measuring", wraps=pointers.materialize_measuring
    ) as materialize_spy:
        result = pointers.fold_to_root(
            chain_df, "id", "up", {"total": lambda acc, x: acc + x}
        )
    assert_rows_equal(result, [(n, n, n * (n + 1) // 2) for n in range(20_000)])
    assert materialize_spy.call_count == 7


@pytest.mark.parametrize("length", [4, 5, 6, 25, 26])
def test_fold_to_root_terminates_at_any_depth_when_graph_has_cycle(spark, length):
    rows = [
        *((n, n - 1 if n else None) for n in range(length)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-4, 999),
    ]
    result = pointers.fold_to_root(
        make_df(spark, rows, "id int, up int"), "id", "up", {}
    )
    assert_rows_equal(result, [(n, n) for n in range(length)])


def test_finds_cycle_members_in_random_graph_with_long_cycle_and_tail(spark):
    rng = Random(5)
    parents = {n: rng.randrange(400) for n in range(400)}
    parents |= {1000 + n: 1000 + (n + 1) % 625 for n in range(625)}
    parents |= {n: n + 1 for n in range(700, 1000)} | {-1: None, -2: -1, -3: 9999}
    walks = {node: walk_to_root(parents, node) for node in parents}
    result = pointers.find_cycle_members(
        make_df(spark, parents.items(), "id int, up int"), "id", "up"
    )
    assert_rows_equal(
        result,
        [
            (node, min(visited))
            for node, (visited, end_node) in walks.items()
            if end_node == node
        ],
    )


@pytest.mark.parametrize(
    ("keys", "is_hot"), [(["key"], False), (["key"], True), ([], True)]
)
def test_running_aggregates_match_with_and_without_hot_key_splitting(
    spark, keys, is_hot
):
    rng = Random(7)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{n % 9}", "a"]),
            n,
            rng.choice([*[None] * 60, -n, n]),
        )
        for n in range(600)
    ]
    expected = []
    for group in group_by(rows, lambda row: row[: len(keys)]).values():
        for position, row in enumerate(group):
            preceding = [value for *_, value in group[:position] if value is not None]
            expected.append(
                (
                    *row,
                    position,
                    sum(preceding),
                    max(preceding, default=None),
                    preceding[-1] if preceding else None,
                )
            )

    coalescing_disabled = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with coalescing_disabled, patch.object(
        ordered, "_has_hot_key", return_value=is_hot
    ):
        result = ordered.with_running_aggregates(
            make_df(spark, rows, "key string, n int, value int"),
            keys,
            ["n"],
            position=ordered.count_before(),
            total=ordered.sum_before("value"),
            greatest=ordered.max_before("value"),
            nearest=ordered.last_before("value"),
        )
    assert_rows_equal(result, expected)


def test_running_aggregates_split_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("'hot' AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = ordered.with_running_aggregates(
            df, ["key"], ["id"], position=ordered.count_before()
        )
    assert result.filter("position <> id").isEmpty()
    assert (
        max(
            count
            for _, count in collect_rows(result.groupBy(F.spark_partition_id()).count())
        )
        < 100_000
    )


@pytest.mark.parametrize("leading_below", [99, 9, 0])
def test_candidate_pairs_are_complete_across_tiles(spark, leading_below):
    groups = {"large": range(40), "pair": [3, 1], "single": [5]}
    members_df = make_df(
        spark,
        [(name, item) for name, items in groups.items() for item in items],
        "name string, item int",
    )
    all_pairs = [
        (name, *pair)
        for name, items in groups.items()
        for pair in combinations(sorted(items), 2)
    ]
    result = candidate_pairs(
        members_df, "name", "item", leads=f"item < {leading_below}", tile=6
    )
    assert_rows_equal(result, [pair for pair in all_pairs if pair[1] < leading_below])


def test_connected_components_of_shuffled_path_star_and_isolated_vertex(spark):
    edges = [
        *pairwise(Random(9).sample(range(300), 300)),
        *((999, n) for n in range(300, 999)),
        (5, None),
        (6, 6),
    ]
    result = connected_components(
        spark.range(1001).toDF("vertex"), make_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        result, [(n, 0 if n < 300 else 300 if n < 1000 else n) for n in range(1001)]
    )


def test_skew_safe_join_splits_hot_key_between_two_aggregations(spark, capsys):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    counts_df = skewed_df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_threshold_conf):
        result = (
            skew_safe_join(skewed_df, counts_df, "key")
            .groupBy("key")
            .agg(F.max(F.expr("noise % count")))
        )
        assert "skew=true" in executed_plan(result, capsys)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 3, Partial" in executed_plan(
        top_per_group(df, ["key"], ["id"], 3), capsys
    )
