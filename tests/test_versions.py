"""Tests for resolving out-of-order and duplicate node records."""

from __future__ import annotations

from itertools import product as product_of
from random import Random
from unittest.mock import patch

import pytest

from boughline.catalog import versions
from boughline.plans.enrichment import published_unnest
from boughline.plans.hierarchy import hierarchy_versions
from tests.naive import topics
from tests.naive.tables import Tables
from tests.support import (
    assert_rows_equal,
    make_df,
    make_node_message,
    product,
    collect_rows,
    write_tables,
)

# Each scenario lists input records as "id" or "id>parent" in arrival order, then one expected tuple
# per resolved record: (arrival position, position at which it resolved, parent position, path).
SCENARIOS = {
    "a root releases a whole branch": (
        "d>c c>b b>a a",
        [(0, 3, 1, "abcd"), (1, 3, 2, "abc"), (2, 3, 3, "ab"), (3, 3, None, "a")],
    ),
    "earlier children keep the old parent": (
        "a b>a a c>a",
        [(0, 0, None, "a"), (1, 1, 0, "ab"), (2, 2, None, "a"), (3, 3, 2, "ac")],
    ),
    "a pending record hides no resolved one": (
        "a a>x b>a",
        [(0, 0, None, "a"), (2, 2, 0, "ab")],
    ),
    "a correction releases the children": (
        "a>x b>a a",
        [(1, 2, 2, "ab"), (2, 2, None, "a")],
    ),
    "orphans and cycles never resolve": ("o>m k>o x>y y>x s>s", []),
    "a node may be re-sent below its child": (
        "a b>a a>b",
        [(0, 0, None, "a"), (1, 1, 0, "ab"), (2, 2, 1, "aba")],
    ),
    "of parents released together the later counts": (
        "b>a c>b b>a a",
        [(0, 3, 3, "ab"), (1, 3, 2, "abc"), (2, 3, 3, "ab"), (3, 3, None, "a")],
    ),
}


@pytest.fixture(scope="module")
def resolved_stories(spark):
    records = [
        (
            100 * scenario_id + position,
            f"{scenario_id}{token[0]}",
            f"{scenario_id}{token[2]}" if ">" in token else None,
        )
        for scenario_id, (input_spec, _) in enumerate(SCENARIOS.values())
        for position, token in enumerate(input_spec.split())
    ]
    resolved_df = versions.resolve_versions(
        make_df(spark, records, "seq bigint, node_id string, parent_id string")
    )
    return collect_rows(
        resolved_df.selectExpr(
            "seq div 100", "seq % 100", "resolved_seq % 100", "parent_seq % 100", "path"
        )
    )


@pytest.mark.parametrize(("number", "story"), list(enumerate(SCENARIOS)))
def test_resolves_expected_versions_for_scenario(resolved_stories, number, story):
    actual = [
        (*row[1:4], "".join(node_id[-1] for node_id in row[4]))
        for row in resolved_stories
        if row[0] == number
    ]
    assert_rows_equal(actual, SCENARIOS[story][1])


def test_random_graphs_match_sequential_reference_implementation(spark, tmp_path):
    rng, edges = Random(11), []
    for graph_id in range(600):
        node_ids = [f"{graph_id}-{index}" for index in range(rng.randint(1, 12))]
        edges += [
            (rng.choice(node_ids), rng.choice([*node_ids, None, "unknown"]))
            for _ in range(rng.randint(1, 25))
        ]
    rng.shuffle(edges)
    data_dir = write_tables(
        tmp_path,
        node_messages=[
            make_node_message(seq - 3000, *edge) for seq, edge in enumerate(edges)
        ],
    )
    assert_rows_equal(
        hierarchy_versions(spark, data_dir), topics.hierarchy_versions(Tables(data_dir))
    )


def test_long_chain_sent_twice_leaf_first_converges_in_few_passes(spark):
    max_seq = 2**63 - 1
    records_df = spark.range(4000).selectExpr(
        f"{max_seq} - id AS seq",
        "string(id % 2000) AS node_id",
        "string(nullif(id % 2000 - 1, -1)) AS parent_id",
    )
    with patch.object(
        versions, "materialize_measuring", wraps=versions.materialize_measuring
    ) as materialize_spy:
        times_df = versions.compute_resolve_times(records_df)
    assert_rows_equal(
        times_df.selectExpr("seq", "bigint(floor(time))"),
        [(max_seq - n, max_seq - min(n, 2000)) for n in range(4000)],
    )
    assert materialize_spy.call_count <= 8


@pytest.mark.parametrize(
    ("width", "levels", "most_passes"), [(2, 40, 7), (3, 40, 8), (9, 6, 8)]
)
def test_graph_with_fully_connected_levels_converges_in_few_passes(
    spark, tmp_path, width, levels, most_passes
):
    edge_indices = product_of(range(1, levels), range(width), range(width))
    edges = [
        (f"{level}-{node_index}", f"{level - 1}-{parent_index}")
        for level, node_index, parent_index in edge_indices
    ]
    Random(5).shuffle(edges)
    edges[len(edges) // 2 : len(edges) // 2] = [
        (f"0-{node_index}", None) for node_index in range(width)
    ]
    data_dir = write_tables(
        tmp_path,
        node_messages=[make_node_message(seq, *edge) for seq, edge in enumerate(edges)],
    )
    with patch.object(
        versions, "materialize_measuring", wraps=versions.materialize_measuring
    ) as materialize_spy:
        assert_rows_equal(
            hierarchy_versions(spark, data_dir),
            topics.hierarchy_versions(Tables(data_dir)),
        )
    assert materialize_spy.call_count <= most_passes


def test_leaf_resolve_times_are_computed_outside_relaxation_loop(spark):
    parent_expr = (
        "CASE id WHEN 999 THEN NULL WHEN 998 THEN '999' ELSE '998' END AS parent_id"
    )
    with patch.object(versions, "_relax", wraps=versions._relax) as relax_spy:
        times_df = versions.compute_resolve_times(
            spark.range(1000).selectExpr(
                "id AS seq", "string(id) AS node_id", parent_expr
            )
        )
    assert_rows_equal(
        times_df.selectExpr("seq", "bigint(floor(time))"),
        [(n, 999) for n in range(1000)],
    )
    assert relax_spy.call_args_list[0].args[0].count() == 2


def test_nests_and_flattens_chain_exceeding_json_parser_depth_limit(spark, tmp_path):
    nodes = [
        make_node_message(
            level, f"n{level}", f"n{level - 1}" if level else None, name=str(level)
        )
        for level in range(1300)
    ]
    data_dir = write_tables(
        tmp_path, node_messages=nodes, product_messages=[product(0, "p", ["n1299"])]
    )
    expected = [
        (0, 0, 1299, 1299 - level, "p", f"n{level}", str(level))
        for level in range(1300)
    ]
    assert_rows_equal(published_unnest(spark, data_dir), expected)
