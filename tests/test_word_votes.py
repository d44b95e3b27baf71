"""Tests that word voting scales to any number of labels without cross joining subjects and labels."""

from __future__ import annotations

from boughline.learning import tallies
from boughline.learning.words import (
    select_best_labels,
    join_candidate_evidence,
    count_word_labels,
)
from boughline.scratch import materialize
from tests.support import assert_rows_equal


def test_selects_best_labels_across_tiles_when_uniform_words_yield_no_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "TILE_ENTRIES", 1000)
    word_expr = (
        "explode(array(concat('brand', id div 30), concat('kind', id % 30))) AS word"
    )
    occurrences_df = spark.range(900).selectExpr(
        "id AS subject", "id AS label", word_expr
    )
    evidence_df = materialize(
        count_word_labels(occurrences_df).selectExpr("*", "count AS vote")
    )
    assert (
        join_candidate_evidence(
            occurrences_df.drop("label"), evidence_df, "subject"
        ).count()
        == 0
    )
    assert_rows_equal(
        select_best_labels(occurrences_df.drop("label"), evidence_df, "subject"),
        [(n, n) for n in range(900)],
    )
