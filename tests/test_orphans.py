"""Tests that the parent prediction model trains on every candidate, regardless of the number of trees."""

from __future__ import annotations

import json
from unittest.mock import patch

from pyspark.ml.classification import LogisticRegression

from boughline.learning import tallies
from boughline.learning.orphans import propose_parents
from tests.support import assert_rows_equal, make_df


def test_word_shared_by_all_trees_trains_on_every_pair_using_few_weighted_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "TILE_ENTRIES", 400)
    nodes = [(f"t{tree}", None, "{}") for tree in range(200)]
    nodes += [
        (f"n{n}", f"t{n % 200}", json.dumps({"name": f"common kind{n % 200}"}))
        for n in range(400)
    ]
    nodes.append(("orphan", "missing", json.dumps({"name": "common kind7"})))
    with patch.object(
        LogisticRegression, "fit", autospec=True, side_effect=LogisticRegression.fit
    ) as fit_spy:
        proposals_df = propose_parents(
            make_df(spark, nodes, "node_id string, parent_id string, doc string"),
            make_df(
                spark, [], "product_id string, parent_ids array<string>, doc string"
            ),
        )
    assert_rows_equal(
        proposals_df.select("node_id", "proposed_parent_id"), [("orphan", "t7")]
    )
    train_df = fit_spy.call_args.args[1]
    assert train_df.count() < 500
    assert_rows_equal(
        train_df.groupBy("label").sum("weight"), [(1.0, 400.0), (0.0, 400.0 * 199)]
    )
