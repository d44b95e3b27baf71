"""Tests for sketch accuracy at high cardinality, similarity joins under skew, and parent proposals for orphans."""

from __future__ import annotations

from itertools import permutations
from random import Random
from unittest.mock import patch

import pytest

from boughline.catalog import overlap
from boughline.clicks import audiences, sketches
from boughline.learning.orphans import propose_parents
from boughline.operators.pairs import candidate_pairs
from boughline.plans import named_queries
from boughline.plans.inputs import InputTables
from boughline.sources.tables import STORED_NODE_SCHEMA
from tests.naive import CHECKS, EXPECTED
from tests.naive.tables import Tables
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_click_line,
    make_df,
    collect_rows,
    write_tables,
)


def count_candidates(module, run_join):
    """Run a similarity join and return its rows and the number of candidate pairs it generated."""
    with patch.object(module, "candidate_pairs", wraps=candidate_pairs) as spy:
        rows = collect_rows(run_join())
    return rows, candidate_pairs(*spy.call_args.args, **spy.call_args.kwargs).count()


def test_product_linked_to_all_nodes_adds_no_candidate_pairs(spark):
    product_rows = [
        ("all", [str(n) for n in range(20_000)]),
        *((f"p{n}", [str(n), str(n + 1)]) for n in range(0, 20_000, 2)),
    ]
    products_df = make_df(
        spark, product_rows, "product_id string, parent_ids array<string>"
    )
    rows, candidate_count = count_candidates(
        overlap, lambda: overlap.shared_products(products_df)
    )
    assert len(rows) == candidate_count == 10_000 and {row[2:] for row in rows} == {
        (2, 2, 2, 1.0)
    }


def test_duplicate_parent_lists_generate_candidate_pairs_once(spark):
    products_df = spark.range(5000).selectExpr(
        "string(id) AS product_id", "split('a b c d e', ' ') AS parent_ids"
    )
    rows, candidate_count = count_candidates(
        overlap, lambda: overlap.shared_products(products_df)
    )
    assert len(rows) == candidate_count == 10 and {row[2:] for row in rows} == {
        (5000, 5000, 5000, 1.0)
    }


@pytest.mark.parametrize("crawlers", [1, 2])
def test_crawlers_on_every_website_add_no_candidate_pairs(spark, crawlers):
    user_id_expr = (
        f"if(id % 5 < {crawlers}, concat('crawler', id % 5), string(id)) AS user_id"
    )
    clicks_df = spark.range(10_000).selectExpr(
        "string(id div 5) AS website", user_id_expr
    )
    assert count_candidates(
        audiences, lambda: audiences.find_similar_sites(clicks_df)
    ) == ([], 0)


def test_similarity_is_within_tolerance_when_audiences_exceed_sketch_size(spark):
    user_id_ranges = {
        "a": (0, 30_000),
        "b": (16_000, 46_000),
        "c": (0, 9_500),
        "d": (44_000, 80_000),
    }
    sites_df = make_df(
        spark,
        [(site, *bounds) for site, bounds in user_id_ranges.items()],
        "website string, low int, high int",
    )
    users_df = sites_df.selectExpr(
        "website", "explode(sequence(low, high - 1)) AS number"
    )
    clicks_df = users_df.selectExpr("website", "string(number) AS user_id")
    assert sorted(collect_rows(audiences.find_similar_sites(clicks_df))) == [
        ("a", "b", 30_000, 30_000, pytest.approx(14 / 46, abs=0.06)),
        ("a", "c", 30_000, 9_500, pytest.approx(9.5 / 30, abs=0.06)),
    ]


def test_sketch_estimates_are_within_tolerance_at_high_cardinality(spark):
    clicks_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id div 100) AS logged_at",
        "'w' AS website",
        "string(id % 250000) AS user_id",
        "if(id % 500 = 0, 'heavy', if(id % 1001 = 1, 'light', string(id))) AS user_ip",
        "int(id * 7919 % 600000) AS time_spent",
    )
    for grain, _, _, estimated_users in collect_rows(
        sketches.estimate_users_by_grain(sketches.build_user_sketches(clicks_df))
    ):
        assert estimated_users == pytest.approx(
            {"minute": 6_000, "hour": 245_000, "all": 250_000}[grain], rel=0.05
        )
    assert collect_rows(sketches.find_heavy_hitter_ips(clicks_df)) == [
        ("heavy", pytest.approx(1200, abs=300), 600_000)
    ]
    assert collect_rows(sketches.estimate_time_quantiles(clicks_df))[0][
        2:
    ] == pytest.approx((300_000, 540_000, 594_000), abs=3000)


def test_propose_parents_recovers_held_out_parents(spark, data_dirs):
    tables = Tables(data_dirs["sample"])
    orphan_ids = set(
        Random(1).sample(
            sorted(node for node, path in tables.paths.items() if len(path) > 3), 150
        )
    )
    nodes = [
        (
            node_id,
            "hidden" if node_id in orphan_ids else n.parent_id,
            n.doc,
            timestamp_at(0),
        )
        for node_id, n in tables.stored_nodes.items()
    ]
    products_df = InputTables(spark, tables.data_dir).stored_products()
    proposals_df = propose_parents(
        make_df(spark, nodes, STORED_NODE_SCHEMA), products_df
    )
    rows = [
        row
        for row in collect_rows(proposals_df)
        if row[0] in orphan_ids and orphan_ids.isdisjoint(tables.paths[row[0]][:-1])
    ]
    assert sum(
        root == tables.paths[node][0] for node, _, _, root, _ in rows
    ) >= 0.8 * len(rows)

    # The exact parent is recoverable only if the node shares a product with a sibling that is still resolved.
    recoverable_ids = {
        node
        for product in tables.stored_products.values()
        for node, sibling in permutations(tables.placements(product), 2)
        if node in orphan_ids
        and tables.parents[node] == tables.parents[sibling]
        and orphan_ids.isdisjoint(tables.paths[sibling])
    }
    assert (
        sum(parent == tables.parents[node] for node, _, parent, _, _ in rows)
        >= 0.8 * len(recoverable_ids)
        > 30
    )


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name.startswith("learn_")]
)
def test_models_handle_minimal_training_data(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        click_lines=[make_click_line(second, second) for second in range(7)],
        stored_nodes=[
            (node_id, parent_id, "{}", timestamp_at(0))
            for node_id, parent_id in {"a": None, "b": "a", "c": "gone"}.items()
        ],
        stored_products=[
            ("p", ["b", "a", "c"], "{}", timestamp_at(0)),
            ("q", None, "{}", timestamp_at(1)),
        ],
    )
    rows = collect_rows(named_queries()[name](spark, data_dir))
    if name in CHECKS:
        CHECKS[name](Tables(data_dir), rows)
    else:
        assert_rows_equal(rows, EXPECTED[name](Tables(data_dir)))
