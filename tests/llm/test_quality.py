"""Test k-NN quality scoring against a brute-force cosine similarity ranking and on unseen synthetic texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from boughline.llm import quality
from boughline.llm.quality import (
    QualityModel,
    TermCounter,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    assert_filtered_docs,
    documents,
    generate_prose,
)
from tests.support import assert_rows_equal, make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed, num_words=40):
    """Generate synthetic prose corrupted in one of three ways, selected by the seed."""
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 8,
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_prose(seed, num_words).split()))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 5 + 3 * n)
        for n in range(160)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(160)] + [
        (None, 0),
        (1, None),
        (1, 0),
        (999, 0),
    ]
    return fit_quality(
        documents(spark, enumerate(texts)),
        make_df(spark, labels, LABEL_SCHEMA),
        sample_size=120,
        dimensions=24,
    )


def test_training_sample_is_capped_at_sample_size(model):
    assert model.vectors.shape == (120, 24)


def test_scores_match_brute_force_weighted_knn(spark, model):
    texts = [
        f"{generate_prose(n, n % 60)} {generate_low_quality_text(n, n % 23)}"
        for n in range(300, 900)
    ]
    actual = dict(
        collect_rows(
            score_quality(documents(spark, enumerate(texts)).coalesce(1), model).drop(
                "identity"
            )
        )
    )
    expected = []
    for text in texts:
        (counts,) = TermCounter().blocks(pa.array([text]))
        neighbours = sorted(
            zip(model.vectors @ model.embed(counts)[0], model.labels, strict=True)
        )[-quality.NEIGHBOURS :]
        similarities, labels = np.array(neighbours).T
        expected.append(np.average(labels, weights=similarities**quality.SHARPNESS))
    assert [actual[doc_id] for doc_id in range(len(texts))] == pytest.approx(
        expected, abs=1e-4
    )
    assert any(0.1 < score < 0.9 for score in expected)


def test_vote_includes_tied_neighbours_and_falls_back_to_class_prior():
    model = QualityModel(
        np.eye(2), np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]]), np.array([1, 0, 0, 1])
    )
    assert model.vote(np.array([[1.0, 0], [-1, 0]]), neighbours=1) == pytest.approx(
        [1 / 3, 1 / 2]
    )


def test_drops_low_quality_docs_based_on_full_text(spark, model):
    high_quality = [
        (1, generate_prose(1000, 80)),
        (1, generate_prose(1000, 80)),
        (None, generate_prose(1001, 30)),
        (2, f"{generate_low_quality_text(0, 9)} {LONG_TEXT}"),
    ]
    low_quality = [
        (1, generate_low_quality_text(1002)),
        (None, generate_low_quality_text(1003)),
        (3, generate_low_quality_text(1004)),
        (4, f"{generate_prose(1005, 30)} {generate_low_quality_text(0, 900)}"),
    ] * 2
    docs = documents(spark, high_quality + low_quality)
    assert_filtered_docs(drop_low_quality(docs, model), docs, high_quality)


def test_filter_applies_threshold_without_shuffle_and_preserves_schema(
    awkward, nothing, model, capsys
):
    scores = collect_rows(score_quality(awkward, model).select("doc_id", "score"))
    docs = awkward.selectExpr(
        "*", "parse_json('[1]') AS extra", "map(1, INTERVAL 1 MONTH) AS extra"
    )
    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_docs.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= quality.THRESHOLD],
    )
    assert drop_low_quality(nothing, model).isEmpty()
    filtered_docs.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_fits_and_scores_edge_case_docs(spark, awkward, nothing):
    fitted_model = fit_quality(
        awkward, make_df(spark, [(n, int(n > 3)) for n in range(12)], LABEL_SCHEMA)
    )
    scores = score_quality(awkward, fitted_model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1", "score < 0.5"
    )
    assert_rows_equal(
        scores,
        [(doc_id, True, not (text or "").strip()) for doc_id, text in EDGE_CASE_DOCS],
    )
    assert score_quality(nothing, fitted_model).isEmpty()


def test_scores_default_to_one_half_without_labels(spark, awkward):
    scores = score_quality(
        awkward, fit_quality(awkward, make_df(spark, [], LABEL_SCHEMA))
    )
    assert_rows_equal(scores.select("score"), [(0.5,)] * len(EDGE_CASE_DOCS))
