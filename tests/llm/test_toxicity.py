"""Test the string kernel against its definition and the SVM on unseen texts. All insults are synthetic test data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import sqrt
from random import Random

import numpy as np
import pytest

from boughline.llm.string_kernel import Example, StringKernelSVM, SubsequenceKernel
from boughline.llm.toxicity import KERNEL, THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_DOCS, LONG_TEXT, documents, generate_prose
from tests.support import assert_rows_equal, make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ["nitwit", "blockhead", "scoundrel", "dunce"]
OBFUSCATED_INSULTS = [
    "NITWIT!!",
    "n.i.t.w.i.t",
    "d u n c e",
    "du\u200bnce",
    "you,dunce",
]
OBFUSCATED_INSULTS += ["blockxhead", "scounndrel", "scouundrell"]


def subsequence_weights(text, kernel):
    text, weights = f"^{text}$", Counter()
    for order in kernel.orders:
        for indices in combinations(range(len(text)), order):
            gaps = indices[-1] - indices[0] + 1 - order
            weights[
                "".join(text[index] for index in indices)
            ] += kernel.decay**gaps * (gaps <= kernel.most_gaps)
    norm = sqrt(sum(weight**2 for weight in weights.values()))
    return Counter({key: weight / norm for key, weight in weights.items()})


@pytest.mark.parametrize("kernel", [KERNEL, SubsequenceKernel((1, 2, 5), 7, 0.5)])
def test_kernel_matches_brute_force_subsequence_sum(kernel):
    rng = Random(1)
    words = [
        "".join(rng.choices("abé\U0001f9f6", k=length)) for length in [*range(11)] * 3
    ]
    vectors = [subsequence_weights(word, kernel) for word in words]
    expected = [
        [sum(weight * right[key] for key, weight in left.items()) for right in vectors]
        for left in vectors
    ]
    assert kernel.matrix(words, words) == pytest.approx(np.array(expected))
    coefficients = np.linspace(-1, 1, len(words))
    assert StringKernelSVM.combining(kernel, words, coefficients).margins(
        words
    ) == pytest.approx(expected @ coefficients - 1)


def test_svm_reaches_exact_optimum_with_all_examples_as_landmarks():
    signed_costs = {
        "dunce": 5.0,
        "dance": -5.0,
        "ounce": -2.0,
        "nitwit": 3.0,
        "outwit": -1.0,
        "apple": -1.0,
    }
    words = list(signed_costs)
    costs = np.array(list(signed_costs.values()))
    examples = {
        word: Example(np.sign(cost), abs(cost)) for word, cost in signed_costs.items()
    }
    margins = StringKernelSVM.fit(KERNEL, examples, words).margins(words)
    dual_coefficients = costs * np.maximum(1 - np.sign(costs) * margins, 0)
    assert margins == pytest.approx(
        KERNEL.matrix(words, words) @ dual_coefficients - 1, abs=1e-5
    )
    assert (np.sign(margins) == np.sign(costs)).all()


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{generate_prose(n + 50, 4)[:-1]} {INSULTS[n % 4]} {generate_prose(n + 100, 4).lower()}"
        for n in range(40)
    ]
    # Near-duplicates of one toxic text must not cause its benign words to be classified as toxic.
    toxic += [
        f"The lighthouse keeper sleeps. You dunce. {generate_prose(n + 150, 2)}"
        for n in range(30)
    ]
    clean = [generate_prose(n, 9) for n in range(200, 600)] + [
        "They dance around the block.",
        "Go ahead and outwit them.",
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (0, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate(toxic + clean)),
        make_df(spark, labels, LABEL_SCHEMA),
        landmarks=64,
    )


def test_detects_plain_and_obfuscated_insults_at_any_position(spark, model):
    toxic = [
        f"{generate_prose(900, 50)} {word} {generate_prose(901, 9)}"
        for word in INSULTS + OBFUSCATED_INSULTS
    ] + [f"{LONG_TEXT} dunce"]
    clean = [
        "The lighthouse keeper sleeps.",
        "A dance, a block, a head and a nit.",
        "d u",
        "n c e",
        generate_prose(902, 500),
    ]
    scores = sorted(
        collect_rows(score_toxicity(documents(spark, enumerate(toxic + clean)), model))
    )
    assert [word for _, score, word in scores[: len(toxic)] if score < THRESHOLD] == []
    assert [word for _, score, word in scores[len(toxic) :] if score >= THRESHOLD] == []
    assert [word for *_, word in scores[:4]] == INSULTS


def test_scores_edge_case_docs_as_non_toxic(awkward, nothing, model):
    scores = score_toxicity(awkward, model).selectExpr(
        "doc_id", f"score BETWEEN 0 AND {THRESHOLD / 2}"
    )
    assert_rows_equal(scores, [(doc_id, True) for doc_id, _ in EDGE_CASE_DOCS])
    assert score_toxicity(nothing, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(n, 1) for n in range(12)], [(n, n % 2) for n in range(8)]]
)
def test_predicts_non_toxic_when_labels_are_uninformative(spark, awkward, labels):
    fitted_model = fit_toxicity(awkward, make_df(spark, labels, LABEL_SCHEMA))
    assert fitted_model.machine.margins(["dunce", "word", ""]).tolist() == [-1, -1, -1]
