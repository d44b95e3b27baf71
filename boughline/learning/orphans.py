"""Propose a resolved parent for each orphan, a node whose parent record is missing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import find_roots
from boughline.catalog.records import explode_distinct_parents, with_name
from boughline.learning.tallies import (
    TileReader,
    Runs,
    tally_votes,
    group_votes_by_label,
)
from boughline.learning.words import count_word_labels, tokenize_words
from boughline.operators.relational import latest_per_key, skew_safe_join
from boughline.scratch import materialize, materialize_measuring

_FEATURES = (
    "sqrt(as_sibling)",
    "double(as_sibling > 0)",
    "log1p(children_links)",
    "log1p(children_links) * double(as_sibling > 0)",
    "sqrt(tree_by_products)",
    "sqrt(tree_by_words)",
    "log1p(clues)",
)
_TALLY_SCHEMA = "node_id string, tree string, tree_by_words double, children_links double, clues double, weight double"
# Bucket resolution for pooled examples: total buckets for the word vote, and buckets per unit for log-scaled counts.
_VOTE_STEPS = 128
_LOG_STEPS = 8


def propose_parents(nodes: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most likely resolved parent, its root and a confidence for the top node of each orphaned branch.

    Siblings tend to share products, and names within a tree tend to share words. A node's candidates are
    therefore the parents of nodes it shares products with, plus the roots suggested by those products and
    by the words in the node and product names. A logistic regression trained on resolved nodes, whose
    parents are known, weights these signals. The proposal is null if there is no evidence.

    Common words make nearly every tree a candidate for every node. All of these candidates are used in
    training and scoring, but those without product evidence are not materialized as individual rows. For
    training, they are bucketed by similar features and weighted by bucket size. For scoring, they are
    compared inside the tasks that sum their votes.
    """
    existing_ids = nodes.selectExpr("node_id AS parent_id")
    orphans = skew_safe_join(
        nodes.filter("parent_id IS NOT NULL"), existing_ids, "parent_id", "left_anti"
    )
    orphans = orphans.selectExpr("node_id", "parent_id AS missing_id")
    resolved_nodes = (
        nodes.select("node_id", "parent_id")
        .dropna()
        .join(find_roots(nodes).drop("depth"), "node_id")
    )
    model_nodes = resolved_nodes.unionByName(
        orphans.select("node_id"), allowMissingColumns=True
    )

    signals = materialize(
        skew_safe_join(_extract_signals(nodes, products), model_nodes, "node_id")
    )
    scored = _score_orphan_candidates(signals).select(
        "node_id", "candidate", "tree", "confidence"
    )
    return orphans.join(
        latest_per_key(scored, ["node_id"], ["confidence", "candidate"]),
        "node_id",
        "left",
    ).selectExpr(
        "node_id",
        "missing_id",
        "candidate AS proposed_parent_id",
        "tree AS proposed_root_id",
        "confidence",
    )


def _extract_signals(nodes: DataFrame, products: DataFrame) -> DataFrame:
    """Return each node's linked products, plus the words in its name and in the names of products that list it first."""
    product_names = with_name(products).selectExpr("get(parent_ids, 0)", "name")
    names = with_name(nodes).select("node_id", "name").union(product_names)
    words = names.select(
        "node_id",
        F.lit(False).alias("is_product"),
        F.explode(tokenize_words()).alias("clue"),
    ).distinct()
    return words.union(
        explode_distinct_parents(products).selectExpr("parent_id", "true", "product_id")
    )


def _score_orphan_candidates(signals: DataFrame) -> DataFrame:
    """Train on the candidates of resolved nodes and return each orphan's shortlisted candidates with a ``confidence``.

    Features are leave-one-out: a resolved node's own contribution is excluded, so it is scored like an orphan.
    """
    product_votes = materialize(_sum_product_votes(signals.filter("is_product")))
    profiles = materialize(_build_node_profiles(signals, product_votes))
    # A parent whose children have many product links gets votes by chance. This count lets the model correct for that.
    link_counts = profiles.groupBy(F.expr("parent_id AS candidate")).agg(
        F.expr("sum(own_links) AS links")
    )
    tokens = (
        signals.filter("NOT is_product")
        .selectExpr("node_id", "xxhash64(clue) AS word", "root_id AS label")
        .dropna()
    )
    evidence = materialize(count_word_labels(tokens))

    def sum_word_votes(
        condition: str, vote_sql: str, fallback_reader: TileReader
    ) -> DataFrame:
        trees = group_votes_by_label(evidence.withColumn("vote", F.expr(vote_sql)))
        trees = trees.join(link_counts.toDF("label", "links"), "label", "left").fillna(
            0
        )
        return materialize(
            tally_votes(
                profiles.filter(condition),
                trees,
                _make_named_tree_reader(fallback_reader),
                _TALLY_SCHEMA,
            )
        )

    is_resolved = "root_id IS NOT NULL"
    is_orphan = "root_id IS NULL"
    word_votes = sum_word_votes(
        is_resolved, "count / total", _make_pooled_example_reader()
    )
    own_tree_votes = skew_safe_join(
        tokens, evidence.filter("count > 1"), ["word", "label"]
    )
    own_tree_votes = own_tree_votes.selectExpr(
        "node_id", "label AS tree", "(count - 1) / total AS tree_by_words"
    )
    named_tree_votes = (
        word_votes.filter("weight IS NULL")
        .select(*own_tree_votes.columns)
        .union(own_tree_votes)
    )
    examples = _build_candidate_features(
        product_votes.filter(is_resolved), named_tree_votes, profiles, link_counts
    )
    coefficients, intercept = _fit(examples, word_votes.filter("weight IS NOT NULL"))

    word_votes = sum_word_votes(
        is_orphan, "count / (total + 1)", _make_best_tree_reader(coefficients)
    )
    orphan_candidates = _build_candidate_features(
        product_votes.filter(is_orphan), word_votes, profiles, link_counts
    )
    terms = (
        F.expr(feature) * coefficient for feature, coefficient in coefficients.items()
    )
    return orphan_candidates.withColumn(
        "confidence", 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    )


def _sum_product_votes(links: DataFrame) -> DataFrame:
    """Sum each node's product votes by ``tree`` and ``candidate`` parent."""
    tokens = links.selectExpr(
        "*", "explode(array(false, true)) AS for_parent"
    ).selectExpr(
        "*",
        "xxhash64(for_parent, clue) AS word",
        "if(root_id IS NULL, NULL, (root_id AS tree, if(for_parent, parent_id, root_id) AS candidate)) AS own_label",
    )
    evidence = materialize(
        count_word_labels(tokens.selectExpr("word", "own_label AS label").dropna())
    )
    share_sql = (
        "(count - int(label <=> own_label)) / (total + int(own_label IS NULL)) AS share"
    )
    votes = (
        skew_safe_join(tokens, evidence, "word")
        .selectExpr("*", "label.*", share_sql)
        .filter("share > 0")
    )
    return votes.groupBy("node_id", "root_id", "tree", "candidate").agg(
        F.expr("sum(if(for_parent, share, 0)) AS as_sibling"),
        F.expr("sum(if(for_parent, 0, share)) AS tree_by_products"),
    )


def _build_node_profiles(signals: DataFrame, product_votes: DataFrame) -> DataFrame:
    """Return each node's signal counts, ``words`` and ``named`` trees (its own tree and those its products vote for)."""
    profiles = signals.groupBy("node_id", "parent_id", "root_id").agg(
        F.expr("count(*) AS clues"),
        F.expr("count_if(is_product) AS own_links"),
        F.expr(
            "sort_array(collect_list(if(is_product, NULL, xxhash64(clue)))) AS words"
        ),
    )
    product_trees = (
        product_votes.filter("candidate = tree")
        .groupBy("node_id")
        .agg(F.expr("collect_list(tree) AS named"))
    )
    named_trees = F.expr("array_union(coalesce(named, array()), array(root_id))")
    return profiles.join(product_trees, "node_id", "left").withColumn(
        "named", named_trees
    )


def _make_named_tree_reader(fallback_reader: TileReader) -> TileReader:
    """Build a reader that emits a row for each ``named`` tree other than the node's own.

    Trees that are not in ``named`` are delegated to ``fallback_reader``.
    """

    def read(nodes: pa.Table, trees: pa.Table, batches: Runs) -> pa.Table:
        named_trees = nodes["named"].combine_chunks()
        columns = (
            pc.index_in(
                named_trees.flatten(), value_set=trees["label"].combine_chunks()
            )
            .fill_null(-1)
            .to_numpy()
        )
        rows, columns = (
            named_trees.value_parent_indices().to_numpy()[columns >= 0],
            columns[columns >= 0],
        )
        row_offsets = np.searchsorted(rows, np.arange(len(nodes) + 1))
        votes = np.zeros(len(rows))

        def extract_and_mask_named_votes() -> Runs:
            for batch, sums in batches:
                pair_slice = slice(row_offsets[batch.start], row_offsets[batch.stop])
                cells = rows[pair_slice] - batch.start, columns[pair_slice]
                votes[pair_slice], sums[cells] = sums[cells], 0
                yield batch, sums

        fallback_rows = fallback_reader(nodes, trees, extract_and_mask_named_votes())
        pairs = {
            "node_id": nodes["node_id"].take(rows),
            "tree": trees["label"].take(columns),
            "tree_by_words": votes,
        }
        is_other_tree = pc.not_equal(
            pairs["tree"], nodes["root_id"].take(rows)
        ).fill_null(True)
        return pa.concat_tables(
            [pa.table(pairs).filter(is_other_tree), fallback_rows],
            promote_options="default",
        )

    return read


def _make_pooled_example_reader() -> TileReader:
    """Build a reader that emits one example per bucket of similar candidates, with the bucket size as ``weight``."""

    def bucketize_log_scale(counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        log_counts = np.log1p(counts.to_numpy())
        buckets = np.unique(np.round(log_counts * _LOG_STEPS), return_inverse=True)[1]
        return buckets, np.expm1(
            np.bincount(buckets, log_counts) / np.bincount(buckets)
        )

    def read(nodes: pa.Table, trees: pa.Table, batches: Runs) -> pa.Table:
        (node_buckets, signals), (tree_buckets, links) = bucketize_log_scale(
            nodes["clues"]
        ), bucketize_log_scale(trees["links"])
        shape = len(signals), len(links), _VOTE_STEPS + 1
        counts, totals = np.zeros((2, np.prod(shape)))
        for batch, sums in batches:
            sqrt_votes = np.sqrt(sums)
            vote_buckets = np.ceil(_VOTE_STEPS * sqrt_votes / (1 + sqrt_votes)).astype(
                np.int64
            )
            bucket_ids = (
                (node_buckets[batch, None] * shape[1] + tree_buckets) * shape[2]
                + vote_buckets
            ).ravel()
            np.add.at(counts, bucket_ids, 1.0)
            np.add.at(totals, bucket_ids, sqrt_votes.ravel())
        bucket_ids = np.flatnonzero(totals)
        rows, columns, _ = np.unravel_index(bucket_ids, shape)
        features = {
            "tree_by_words": (totals[bucket_ids] / counts[bucket_ids]) ** 2,
            "children_links": links[columns],
        }
        return pa.table(
            {**features, "clues": signals[rows], "weight": counts[bucket_ids]}
        )

    return read


def _make_best_tree_reader(coefficients: dict[str, float]) -> TileReader:
    """Build a reader that emits each node's most likely tree, breaking ties by the largest label.

    Trees without product evidence differ in only two features, so only those are scored.
    """

    def read(nodes: pa.Table, trees: pa.Table, batches: Runs) -> pa.Table:
        link_terms = coefficients["log1p(children_links)"] * np.log1p(
            trees["links"].to_numpy()
        )
        best_indices = np.zeros(len(nodes), np.int64)
        votes = np.zeros(len(nodes))
        for batch, sums in batches:
            logits = np.where(
                sums > 0,
                coefficients["sqrt(tree_by_words)"] * np.sqrt(sums) + link_terms,
                -np.inf,
            )
            best_indices[batch] = len(trees) - 1 - logits[:, ::-1].argmax(axis=1)
            votes[batch] = sums[np.arange(len(sums)), best_indices[batch]]
        best_trees = {
            "node_id": nodes["node_id"],
            "tree": trees["label"].take(best_indices),
            "tree_by_words": votes,
        }
        return pa.table(best_trees).filter(votes > 0)

    return read


def _build_candidate_features(
    product_votes: DataFrame,
    word_votes: DataFrame,
    profiles: DataFrame,
    link_counts: DataFrame,
) -> DataFrame:
    """Return one feature row per node and candidate, with a binary ``label`` if the node's parent is known."""
    root_votes = product_votes.filter("candidate = tree").unionByName(
        word_votes, allowMissingColumns=True
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("as_sibling", "tree_by_products", "tree_by_words")
    )
    trees = materialize(root_votes.groupBy("node_id", "tree").agg(*sums))
    non_roots = product_votes.filter("candidate NOT IN (tree, node_id)").select(
        "node_id", "tree", "candidate", "as_sibling"
    )
    candidates = skew_safe_join(
        non_roots, trees.drop("as_sibling"), ["node_id", "tree"], "left"
    ).unionByName(trees.withColumn("candidate", F.col("tree")))
    enriched = skew_safe_join(candidates, link_counts, "candidate", "left").fillna(0)
    return skew_safe_join(
        enriched, profiles.drop("words", "named"), "node_id"
    ).selectExpr(
        "*",
        "double(candidate = parent_id) AS label",
        "links - if(label = 1, own_links, 0) AS children_links",
    )


def _fit(
    candidates: DataFrame, pooled_examples: DataFrame
) -> tuple[dict[str, float], float]:
    """Fit the model and return its coefficients and intercept. Without positive examples, every confidence is 0."""
    negatives = pooled_examples.withColumns(
        dict.fromkeys(("label", "as_sibling", "tree_by_products"), F.lit(0.0))
    )
    examples = candidates.withColumn("weight", F.lit(1.0)).unionByName(
        negatives, allowMissingColumns=True
    )
    features = {
        f"feature_{index}": F.expr(feature) for index, feature in enumerate(_FEATURES)
    }
    examples, metrics = materialize_measuring(
        examples.withColumns(features).select("label", "weight", *features),
        right=F.expr("count_if(label = 1)"),
    )
    if not metrics["right"]:
        return dict.fromkeys(_FEATURES, 0.0), -np.inf
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=15, weightCol="weight"
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    return (
        dict(zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )
