"""Predict which tree a product belongs to from its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.forest import find_roots
from boughline.catalog.placements import key_by_parent_id
from boughline.catalog.records import explode_product_links, with_name
from boughline.functions.times import period_number
from boughline.learning.words import (
    select_best_labels,
    count_word_labels,
    tokenize_words,
)
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize
from boughline.sources.tables import replace_table


def propose_roots(products: DataFrame, nodes: DataFrame, model_path: str) -> DataFrame:
    """Train on four fifths of the labelled products, save the model, and predict the held-out and unlabelled ones.

    A product's ``actual_root`` is the root of its first resolved parent. Products whose ``written_at``
    second is divisible by 5 are held out, so the result can be used to measure accuracy.
    """
    examples = materialize(_build_examples(products, nodes))
    model = replace_table(fit(examples.filter("trains")), model_path)
    to_predict = examples.filter("NOT trains")
    predictions = predict(to_predict.select("name").distinct(), model)
    return skew_safe_join(to_predict, predictions, "name").select(
        "product_id", "actual_root", "predicted_root"
    )


def fit(examples: DataFrame) -> DataFrame:
    """Return the ``count`` per ``word`` and tree (``label``), along with the word's ``total``.

    The row with a null word stores the most frequent tree, the fallback for names with no known words.
    """
    evidence = count_word_labels(
        examples.select(
            F.explode(tokenize_words()).alias("word"), F.expr("actual_root AS label")
        )
    )
    majority_class = (
        examples.groupBy("actual_root")
        .count()
        .orderBy(F.desc("count"), "actual_root")
        .limit(1)
    )
    return evidence.unionByName(
        majority_class.withColumnRenamed("actual_root", "label"),
        allowMissingColumns=True,
    )


def predict(names: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the tree with the most votes for each distinct ``name``, or null if the model is empty.

    A word's vote is the square of the smoothed fraction of its occurrences in that tree. Votes are
    integers, so their sums do not depend on row order.
    """
    majority_class = model.filter("word IS NULL").first()
    tokens = names.select("name", F.explode(tokenize_words()).alias("word"))
    best_labels = select_best_labels(
        tokens,
        model.selectExpr("*", "ceil(1e9 * power(count / (total + 1), 2)) AS vote"),
        "name",
    )
    predicted = F.coalesce("label", F.lit(majority_class and majority_class.label))
    return names.join(best_labels, "name", "left").select(
        "name", predicted.alias("predicted_root")
    )


def _build_examples(products: DataFrame, nodes: DataFrame) -> DataFrame:
    resolved_links = skew_safe_join(
        explode_product_links(products),
        key_by_parent_id(find_roots(nodes)),
        "parent_id",
    )
    labels = resolved_links.groupBy("product_id").agg(
        F.expr("min_by(root_id, pos) AS actual_root")
    )
    is_training = F.isnotnull("actual_root") & (period_number("written_at", 1) % 5 != 0)
    labelled = (
        with_name(products).join(labels, "product_id", "left").fillna({"name": ""})
    )
    return labelled.select(
        "product_id", "name", "actual_root", is_training.alias("trains")
    )
