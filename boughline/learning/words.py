"""A text classifier stored as a sparse table, for problems with too many classes for a dense model.

The table holds all word-label co-occurrence counts. To stop common words from causing a cross join of
entities and labels, each entity is first scored against its *candidates*: the labels that account for a
minimum share of any of its words' occurrences. If another label could still win, the entity is scored
against all labels, without materializing a row per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.learning.tallies import Runs, tally_votes, group_votes_by_label
from boughline.operators.relational import semi_join, skew_safe_join
from boughline.scratch import materialize

# This threshold affects performance only, not predictions.
_TYPICAL_SHARE = 0.05


def tokenize_words(text_col: str = "name") -> Column:
    """Return the distinct lower-case words of a text column."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def count_word_labels(tokens: DataFrame) -> DataFrame:
    """Return the ``count`` of each (``word``, ``label``) pair, along with the word's ``total``."""
    counts = tokens.groupBy("word", "label").count()
    return skew_safe_join(
        counts, counts.groupBy("word").agg(F.expr("sum(count) AS total")), "word"
    )


def select_best_labels(
    tokens: DataFrame, evidence: DataFrame, key_col: str
) -> DataFrame:
    """Return the ``label`` with the most votes for each entity with a known ``word``. Ties go to the smallest label.

    ``key_col`` identifies the entity, and ``evidence`` must include a positive integer ``vote`` per pair.
    A non-candidate label scores at most the sum of each word's highest vote below the candidate threshold.
    It can reach that bound only if it does not sort before any of the labels receiving those votes.
    """

    def read_best_labels(
        entities: pa.Table, labels: pa.Table, batches: Runs
    ) -> pa.Table:
        best_indices, best_scores = np.zeros((2, len(entities)), np.int64)
        for batch, sums in batches:
            best_indices[batch], best_scores[batch] = sums.argmax(axis=1), sums.max(
                axis=1
            )
        result = {
            key_col: entities[key_col],
            "label": labels["label"].take(best_indices),
            "lag": -best_scores,
        }
        return pa.table(result).filter(best_scores > 0)

    best = materialize(
        _select_top_label(
            _score_labels(join_candidate_evidence(tokens, evidence, key_col), key_col),
            key_col,
        )
    )
    top_pruned_votes = _select_top_label(
        evidence.filter(~_is_typical()).selectExpr("word", "label", "-vote AS lag"),
        "word",
    )
    bound = F.expr("(sum(lag) AS lag, max(label) AS label) AS bound")
    bounds = (
        skew_safe_join(tokens, top_pruned_votes, "word").groupBy(key_col).agg(bound)
    )
    to_rescore = (
        skew_safe_join(bounds, best, key_col, "left")
        .filter("lag IS NULL OR bound < (lag, label)")
        .select(key_col)
    )
    entity_words = (
        semi_join(tokens, to_rescore)
        .groupBy(key_col)
        .agg(F.expr("collect_list(word) AS words"))
    )
    rescored = tally_votes(
        entity_words,
        group_votes_by_label(evidence.filter("vote > 0")),
        read_best_labels,
        best.schema.toDDL(),
    )
    return _select_top_label(rescored.unionByName(best), key_col).select(
        key_col, "label"
    )


def join_candidate_evidence(
    tokens: DataFrame, evidence: DataFrame, key_col: str
) -> DataFrame:
    """Join each (``key_col``, ``word``) row to the word's evidence for each of the entity's candidate labels."""
    known_tokens = materialize(_known(tokens, evidence))
    return _join_label_votes(
        skew_safe_join(known_tokens, evidence.filter(_is_typical()), "word"),
        known_tokens,
        evidence,
        key_col,
    )


def _is_typical() -> Column:
    return F.col("count") >= F.col("total") * _TYPICAL_SHARE


def _known(tokens: DataFrame, evidence: DataFrame) -> DataFrame:
    word_stats = evidence.groupBy("word").agg(
        F.expr("count(*) AS _labels"), F.expr("max(total) AS _uses")
    )
    return skew_safe_join(tokens, word_stats, "word")


def _join_label_votes(
    candidate_pairs: DataFrame,
    known_tokens: DataFrame,
    evidence: DataFrame,
    key_col: str,
) -> DataFrame:
    """Return the votes of an entity's known words for each of its candidate labels.

    Each word is joined first to the smaller of its own labels and its entity's candidates. Both join
    orders give the same result.
    """
    candidates = materialize(candidate_pairs.select(key_col, "label").distinct())
    with_counts = skew_safe_join(
        known_tokens,
        candidates.groupBy(key_col).agg(F.expr("count(*) AS _candidates")),
        key_col,
    )
    word_votes = semi_join(
        skew_safe_join(with_counts.filter("_labels <= _candidates"), evidence, "word"),
        candidates,
    )
    token_candidates = skew_safe_join(
        with_counts.filter("_labels > _candidates"), candidates, key_col
    )
    votes = word_votes.unionByName(
        skew_safe_join(token_candidates, evidence, ["word", "label"])
    )
    return votes.drop("_labels", "_uses", "_candidates")


def _score_labels(votes: DataFrame, key_col: str) -> DataFrame:
    return votes.groupBy(key_col, "label").agg(F.expr("-sum(vote) AS lag"))


def _select_top_label(scores: DataFrame, key_col: str) -> DataFrame:
    return (
        scores.groupBy(key_col)
        .agg(F.expr("min((lag, label)) AS best"))
        .select(key_col, "best.*")
    )
