"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM) and Nyström landmarks.

A few insults make a text toxic regardless of its length, so each sentence is treated as a bag of words
and scored by its most toxic word (multiple-instance SVM, Andrews et al., 2002). Each toxic sentence
contributes one positive word (its witness), and every word of a clean sentence is a negative. The
kernel matches subsequences, so the SVM also recognises insults with inserted or repeated letters.
Platt scaling converts a text's top margins (decision values) into its score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from math import log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boughline.llm.rows import select_identity_and_text, sample_labelled_docs
from boughline.llm.string_kernel import Example, StringKernelSVM, SubsequenceKernel
from boughline.llm.tasks import WordCache, TokenizedTexts, map_texts
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize, materialize_measuring, scratch_scope

SAMPLE_SIZE = 20_000
LANDMARKS = 768
KERNEL = SubsequenceKernel()
THRESHOLD = 0.7

_SENTENCE_END = r"(?<=\S\S[.!?])\s+|\n"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_MIN_SPELLED_OUT_LETTERS = 3

_INSULT_TOXIC_RATE = 0.98
_EXPECTED_INSULTS = 100
_MIN_ODDS = 20
_MIN_RATIO_TO_STRONGEST = 1 / 3
_ERROR_COST = 20.0
_MAX_MINING_ROUNDS = 5
_UNKNOWN_CHAR = "?"
_VIRTUAL_EXAMPLE = Example(margin=0.5, cost=_ERROR_COST / 2)

# Prior for the intercept and the weights of a text's top three margins: only the most toxic
# word counts, and the SVM decision boundary maps to THRESHOLD.
_PRIOR_SCALING = np.array([log(THRESHOLD / (1 - THRESHOLD)), 8, 0, 0])
_PRIOR_STRENGTH = 1
_TOP_MARGIN_COLUMNS = ("first", "second", "third")


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and the Platt ``scaling`` coefficients for a text's top margins."""

    machine: StringKernelSVM
    scaling: tuple[float, ...]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    landmarks: int = LANDMARKS,
    kernel: SubsequenceKernel = KERNEL,
) -> ToxicityModel:
    """Train on the sentences of at most ``sample_size`` texts labelled in ``labels`` (``doc_id``, ``label``).

    A text may be a single sentence. For longer texts, label 1 means at least one sentence is toxic.
    Words are counted and scored on the cluster; the driver only collects a small multiple of
    ``landmarks`` words and four numbers per text. If no word is associated with the toxic label, for
    example when there is only one class, the model classifies everything as clean.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(sample_labelled_docs(docs, labels, sample_size))
        svm = _fit_svm(
            materialize(_split_labelled_sentences(sample)), landmarks, kernel
        )
        if not svm.keys.size:
            return ToxicityModel(svm, tuple(_PRIOR_SCALING.tolist()))
        calibration = np.array(
            sorted(
                _with_top_margins(sample, svm)
                .select("label", *_TOP_MARGIN_COLUMNS)
                .collect()
            )
        )
        return ToxicityModel(
            svm, _fit_platt_scaling(calibration[:, 1:], calibration[:, 0])
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` between 0 and 1, and ``worst_word`` (the first on a tie).

    Each word is scored case-insensitively, both with non-letters stripped and split on non-letters.
    Consecutive single letters are also scored as one word. Null or empty texts are clean, duplicate
    rows and null ids are preserved, and empty input produces an empty result.
    """
    intercept, *weights = model.scaling
    log_odds = sum(
        (
            weight * F.col(name)
            for weight, name in zip(weights, _TOP_MARGIN_COLUMNS, strict=True)
        ),
        F.lit(intercept),
    )
    top_margins = _with_top_margins(select_identity_and_text(docs), model.machine)
    return top_margins.select(
        "identity.doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "worst_word"
    )


def _fit_svm(
    sentences: DataFrame, landmarks: int, kernel: SubsequenceKernel
) -> StringKernelSVM:
    """Fit an SVM that separates the positive words from all clean words, using hard negative mining.

    Words selected as positive in many sentences get up to twice the target margin, so more of their
    variants match. Virtual examples (positives with an unknown character inserted) keep the decision
    boundary from tightening around the exact spellings.
    """
    vocabulary = _build_vocabulary(sentences)
    positives = (
        _select_positive_words(sentences, vocabulary)
        .orderBy(F.desc("count"), "word")
        .take(4 * landmarks)
    )
    if not positives:
        return StringKernelSVM.combining(kernel, [], np.zeros(0))
    toxic_examples = {
        word: Example(min(max(log10(count), 1), 2), _example_cost(count))
        for word, count in positives
    }

    top_toxic = list(toxic_examples)[: landmarks // 2]
    variants = (
        f"{word[:i]}{_UNKNOWN_CHAR}{word[i:]}"
        for word in top_toxic
        for i in range(1, len(word))
    )
    toxic_examples |= dict.fromkeys(islice(variants, 2 * landmarks), _VIRTUAL_EXAMPLE)

    clean_words = vocabulary.filter("clean > 0 AND evidence <= 0").select(
        "word", "clean"
    )
    new_negatives = clean_words.orderBy(F.crc32("word") / F.sqrt("clean"), "word").take(
        2 * landmarks
    )
    clean_examples: dict[str, Example] = {}
    for rounds_left in reversed(range(_MAX_MINING_ROUNDS)):
        clean_examples |= {
            row.word: Example(-1, _example_cost(row.clean)) for row in new_negatives
        }
        shuffled_clean = sorted(
            clean_examples, key=lambda word: crc32(word[::-1].encode())
        )
        svm = StringKernelSVM.fit(
            kernel,
            toxic_examples | clean_examples,
            [*top_toxic, *shuffled_clean][:landmarks],
        )
        hard_negatives = (
            _sort_by_margin_desc(clean_words, svm).take(landmarks)
            if rounds_left
            else []
        )
        new_negatives = [
            row for row in hard_negatives if row.word not in clean_examples
        ]
        if not new_negatives or new_negatives[0].margin < 0:
            break
    return svm


def _with_top_margins(texts: DataFrame, svm: StringKernelSVM) -> DataFrame:
    """Replace ``text`` with its top three word margins, floored at -1, and the word with the highest margin."""
    margin_cache = WordCache(lambda words: pa.array(_compute_word_margins(words, svm)))

    def compute_top_margins(batch: pa.Array) -> list:
        words = _merge_spelled_out_words(TokenizedTexts.of(batch))
        margins = margin_cache(words.distinct).to_numpy()[words.indices]
        text_indices = words.owners()
        starts = words.offsets[:-1]
        top_margins, top_positions = [], []
        for _ in _TOP_MARGIN_COLUMNS:
            top_margins.append(np.maximum.reduceat(margins, starts))
            max_positions = np.flatnonzero(margins == top_margins[-1][text_indices])
            top_positions.append(max_positions[np.searchsorted(max_positions, starts)])
            margins[top_positions[-1]] = -np.inf
        return [
            *np.maximum(top_margins, -1),
            words.distinct.take(words.indices[top_positions[0]]),
        ]

    return map_texts(
        texts,
        compute_top_margins,
        "".join(f"{name} double, " for name in _TOP_MARGIN_COLUMNS)
        + "worst_word string",
    )


def _fit_platt_scaling(
    top_margins: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior, using Newton's method with a clipped step size."""
    features = np.column_stack([np.ones(len(top_margins)), top_margins])
    coefficients = _PRIOR_SCALING
    for _ in range(100):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (scores - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_SCALING
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, 2 * np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _split_labelled_sentences(sample: DataFrame) -> DataFrame:
    """Return one row per sentence: ``doc_id``, ``label``, its distinct ``words`` and their hash, ``sentence``."""
    sentences = sample.select(
        "doc_id", "label", F.explode(F.split("text", _SENTENCE_END)).alias("text")
    )
    normalized_text = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\s]+", "")
    words = F.array_distinct(F.regexp_extract_all(normalized_text, F.lit(r"\S+"), 0))
    return sentences.select("doc_id", "label", words.alias("words")).withColumn(
        "sentence", F.xxhash64("words")
    )


def _build_vocabulary(sentences: DataFrame) -> DataFrame:
    """Count the toxic-labelled (``marked``) and ``clean`` sentences containing each ``word``.

    ``evidence`` is the log odds that the word is an insult. Sentences are deduplicated and count as clean
    if they appear in any clean text, so duplicates of a toxic text do not make all its rare words look toxic.
    """
    distinct_sentences = sentences.groupBy("words").agg(F.min("label").alias("label"))
    occurrences = distinct_sentences.select("label", F.explode("words").alias("word"))
    counts, totals = materialize_measuring(
        occurrences.groupBy("word").agg(
            F.expr("count_if(label = 1) AS marked"),
            F.expr("count_if(label = 0) AS clean"),
        ),
        words=F.count("*"),
        marked=F.sum("marked"),
        clean=F.sum("clean"),
    )
    if not (totals["marked"] and totals["clean"]):
        return counts.withColumn("evidence", F.lit(0.0))
    base_rate = totals["marked"] / (totals["marked"] + totals["clean"])
    rate_given_insult = base_rate + _INSULT_TOXIC_RATE * (1 - base_rate)
    evidence = F.col("marked") * log(rate_given_insult / base_rate) + F.col(
        "clean"
    ) * log(1 - _INSULT_TOXIC_RATE)
    return counts.withColumn(
        "evidence", evidence - log(max(totals["words"] / _EXPECTED_INSULTS, _MIN_ODDS))
    )


def _select_positive_words(sentences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Select the highest-evidence word of each toxic-labelled sentence and count distinct sentences per word.

    A word is dropped if a much more frequent insult explains the label of every text it was selected in.
    """
    occurrences = sentences.filter("label = 1").withColumn("word", F.explode("words"))
    candidates = skew_safe_join(occurrences, vocabulary.filter("evidence > 0"), "word")
    selected = candidates.groupBy("doc_id", "sentence").agg(
        F.expr("max((evidence, word, marked)) AS witness")
    )
    frequency_ratio = F.col("witness.marked") / F.max("witness.marked").over(
        Window.partitionBy("doc_id")
    )
    return (
        selected.select("sentence", "witness.word", frequency_ratio.alias("share"))
        .groupBy("word")
        .agg(F.count_distinct("sentence").alias("count"), F.max("share").alias("share"))
        .filter(F.col("share") > _MIN_RATIO_TO_STRONGEST)
        .drop("share")
    )


def _sort_by_margin_desc(words: DataFrame, svm: StringKernelSVM) -> DataFrame:
    def compute_margins(texts: pa.Array) -> list[np.ndarray]:
        return [svm.margins(texts.to_numpy(zero_copy_only=False))]

    return map_texts(
        words.selectExpr("*", "word AS text"), compute_margins, "margin double"
    ).orderBy(F.desc("margin"), "word")


def _example_cost(sentence_count: int) -> float:
    return _ERROR_COST * (1 + log(sentence_count))


def _compute_word_margins(words: pa.Array, svm: StringKernelSVM) -> np.ndarray:
    """Split each word on non-letters and return the maximum margin over the parts and their concatenation."""
    parts = pc.split_pattern_regex(pc.utf8_lower(words), _NON_LETTER_PATTERN)
    variants = pa.concat_arrays(
        [pc.binary_join(parts, ""), parts.flatten()]
    ).dictionary_encode()
    margins = svm.margins(variants.dictionary.to_numpy(zero_copy_only=False))[
        variants.indices.to_numpy()
    ]
    joined_margins = margins[: len(words)]
    part_margins = margins[len(words) :]
    return np.maximum(
        joined_margins, np.maximum.reduceat(part_margins, parts.offsets.to_numpy()[:-1])
    )


def _merge_spelled_out_words(words: TokenizedTexts) -> TokenizedTexts:
    """Replace the first word in each sufficiently long run of single-letter words with the concatenated run."""
    is_letter = pc.match_substring_regex(words.distinct, r"^\PL*\pL\PL*$").to_numpy(
        zero_copy_only=False
    )
    positions = np.flatnonzero(is_letter[words.indices])
    run_starts = np.flatnonzero(
        np.diff(
            positions + np.searchsorted(words.offsets, positions, "right"), prepend=-2
        )
        > 1
    )
    run_offsets = np.append(run_starts, len(positions))
    is_long_run = np.diff(run_offsets) >= _MIN_SPELLED_OUT_LETTERS
    runs = pa.ListArray.from_arrays(
        run_offsets, words.distinct.take(words.indices[positions])
    ).filter(is_long_run)
    extended_vocabulary = pa.concat_arrays(
        [words.distinct, pc.binary_join(runs, "")]
    ).dictionary_encode()
    indices = words.indices.copy()
    indices[positions[run_starts[is_long_run]]] = extended_vocabulary.indices[
        len(words.distinct) :
    ]
    return TokenizedTexts(extended_vocabulary.dictionary, indices, words.offsets)
