"""Tests that models use all training data at any class or feature cardinality, without leaking held-out rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from itertools import pairwise, product
from math import ceil
from random import Random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from boughline.learning import product_root, time_spent
from boughline.learning.orphans import propose_parents
from boughline.learning.recommendations import recommend
from boughline.learning.words import join_candidate_evidence, count_word_labels
from boughline.plans.models import (
    learn_product_root,
    learn_site_recommendations,
    learn_time_spent,
)
from boughline.scratch import materialize, materialize_measuring
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_click_line,
    make_df,
    collect_rows,
    write_tables,
)


def write_catalog(folder, products):
    """Write products from (name, root, write time in seconds) tuples, plus a root node for each tree."""
    root_rows = [
        (root, None, "{}", timestamp_at(0))
        for root in {root for _, root, _ in products}
    ]
    product_rows = [
        (str(n), [root], json.dumps({"name": name}), timestamp_at(second))
        for n, (name, root, second) in enumerate(products)
    ]
    return write_tables(folder, stored_nodes=root_rows, stored_products=product_rows)


def test_predicts_root_from_words_shared_across_many_trees(spark, tmp_path):
    products = [
        (f"brand{i} kind{j}", f"{i}-{j}", second)
        for i, j, second in product(range(25), range(25), range(3))
    ]
    rows = collect_rows(learn_product_root(spark, write_catalog(tmp_path, products)))
    assert len(rows) == 625 and all(
        actual == predicted for _, actual, predicted in rows
    )


def three_word_names(random):
    def make_examples(num_per_tree):
        trees = product(range(25), range(25), range(num_per_tree))
        return [
            (f"brand{i} kind{j} colour{random.randrange(100)}", f"{i}-{j}")
            for i, j, _ in trees
        ]

    return make_examples(20), [name for name, _ in make_examples(2)]


def tied_names(random):
    def make_name():
        return " ".join(f"word{n}" for n in random.sample(range(12), 3))

    return [(make_name(), str(tree)) for tree in range(400)], [
        make_name() for _ in range(100)
    ]


@pytest.mark.parametrize("make_names", [three_word_names, tied_names])
def test_predicted_roots_match_brute_force_scoring(spark, make_names):
    train_rows, test_names = make_names(Random(5))
    counts = defaultdict(Counter)
    for name, tree in train_rows:
        for word in name.split():
            counts[word][tree] += 1

    def predict_brute_force(name):
        scores = Counter()
        for word in name.split():
            total = counts[word].total()
            scores.update(
                {
                    tree: ceil(1e9 * (count / (total + 1)) ** 2)
                    for tree, count in counts[word].items()
                }
            )
        return min(scores, key=lambda tree: (-scores[tree], tree))

    model = materialize(
        product_root.fit(make_df(spark, train_rows, "name string, actual_root string"))
    )
    rows = collect_rows(
        product_root.predict(
            make_df(spark, [(name,) for name in set(test_names)], "name string"), model
        )
    )
    assert sorted(name for name, _ in rows) == sorted(set(test_names))
    predicted = dict(rows)
    assert sum(predicted[name] != predict_brute_force(name) for name in test_names) == 0


def test_rare_word_does_not_mask_best_parent_for_orphan(spark):
    def make_node(node_id, parent_id, name):
        return node_id, parent_id, json.dumps({"name": name})

    def make_name(i, j):
        return f"brand{i} kind{j} size{(i + j) % 25}"

    trees = list(product(range(25), range(25)))
    nodes = [make_node(f"{i}-{j}", None, "") for i, j in trees]
    nodes += [
        make_node(f"{i}-{j}-{n}", f"{i}-{j}", make_name(i, j))
        for i, j in trees
        for n in range(3)
    ]
    nodes += [make_node(f"other{n}", None, "") for n in range(50)] + [
        make_node(f"red{n}", f"other{n}", "red") for n in range(50)
    ]
    nodes.append(make_node("orphan", "missing", f"{make_name(3, 4)} red"))
    proposals_df = propose_parents(
        make_df(spark, nodes, "node_id string, parent_id string, doc string"),
        make_df(spark, [], "product_id string, parent_ids array<string>, doc string"),
    )
    assert_rows_equal(
        proposals_df.select("node_id", "proposed_parent_id"), [("orphan", "3-4")]
    )


def test_word_shared_by_all_labels_joins_only_to_each_subjects_candidates(spark):
    words_df = spark.range(2000).selectExpr(
        "id AS subject", "id AS label", "explode(array('common', string(id))) AS word"
    )
    evidence_df = join_candidate_evidence(
        words_df.drop("label"), count_word_labels(words_df), "subject"
    )
    assert_rows_equal(
        evidence_df.groupBy(F.expr("subject = label")).count(), [(True, 4000)]
    )


def test_fits_separate_effect_per_value_of_high_cardinality_feature(spark):
    train_df = spark.range(300_000).selectExpr(
        "string(id) AS website",
        "'n' AS network_name",
        "'US' AS user_country",
        "double(id % 2) AS actual",
    )
    predictions_df = time_spent.predict(train_df, time_spent.fit(train_df, sweeps=1))
    result = predictions_df.selectExpr("int(actual)", "round(predicted, 6)").distinct()
    assert_rows_equal(result, [(0, 0.333333), (1, 0.666667)])


def test_recommendations_match_brute_force_scoring(spark):
    random = Random(4)
    histories = [
        ["hub", *random.sample([f"w{n}" for n in range(60)], random.choice([1, 2]))]
        for _ in range(150)
    ]
    histories += [["hub", *(f"w{n}" for n in range(56))], ["alone"]]
    transition_counts = Counter(
        pair
        for sites in histories
        for a, b in pairwise(sites)
        for pair in ((a, b), (b, a))
    )
    site_totals = Counter(
        site for (site, _), count in transition_counts.items() for _ in range(count)
    )
    user_counts = Counter(site for sites in histories for site in sites)

    def get_rank_key(sites, site):
        similarity = max(
            ceil(1e9 * transition_counts[visited, site] / (site_totals[visited] + 5))
            for visited in sites
        )
        return -similarity, 0 if similarity else -user_counts[site], site

    expected = [
        (str(user), rank, site)
        for user, sites in enumerate(histories)
        for rank, (*_, site) in enumerate(
            sorted(get_rank_key(sites, site) for site in user_counts.keys() - sites)[
                :5
            ],
            1,
        )
    ]
    visits = [
        (str(user), site, order)
        for user, sites in enumerate(histories)
        for order, site in enumerate(sites)
    ]
    assert_rows_equal(
        recommend(
            make_df(spark, visits, "user_id string, website string, first_click int")
        ),
        expected,
    )


def predicted_roots(spark, folder, held_out):
    products = [
        ("saw", "a", 1),
        ("rake", "b", 1),
        *[(name, held_out, 0) for name in ("saw", "rake", "new")] * 9,
    ]
    return learn_product_root(spark, write_catalog(folder, products)).drop(
        "actual_root"
    )


def predicted_times(spark, folder, held_out):
    def get_time_spent(second):
        return (
            ord(held_out) ** 3
            if int(timestamp_at(second).timestamp()) % 7 == 0
            else second
        )

    clicks = [
        make_click_line(
            second, second, site=f"w{second % 3}", time=get_time_spent(second)
        )
        for second in range(42)
    ]
    return learn_time_spent(spark, write_tables(folder, click_lines=clicks)).drop(
        "actual"
    )


def predicted_sites(spark, folder, held_out):
    histories = [["x", "a"], ["y", "b"], *[["x", "y", held_out]] * 9]
    visits = [
        (user, second, site)
        for user, sites in enumerate(histories)
        for second, site in enumerate(sites)
    ]
    clicks = [
        make_click_line(line_id, second, f"u{user}", site)
        for line_id, (user, second, site) in enumerate(visits)
    ]
    return learn_site_recommendations(
        spark, write_tables(folder, click_lines=clicks)
    ).drop("held_out_site")


@pytest.mark.parametrize("predict", [predicted_roots, predicted_times, predicted_sites])
def test_held_out_data_does_not_affect_predictions(spark, tmp_path, predict):
    rows_a, rows_b = (
        collect_rows(predict(spark, tmp_path / held_out, held_out)) for held_out in "ab"
    )
    assert rows_a
    assert_rows_equal(rows_a, rows_b)


def test_spark_ml_still_works_after_materialize_measuring(spark):
    df, _ = materialize_measuring(spark.range(5), count=F.count("*"))
    train_df = df.select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert (
        LinearRegression()
        .fit(train_df)
        .transform(train_df)
        .select("prediction")
        .distinct()
        .count()
        == 5
    )
