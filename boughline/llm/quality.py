"""Quality scoring with k-nearest neighbours and latent semantic analysis (Deerwester et al., 1990).

Each word produces three hashed terms: its spelling, its shape (``Word,`` becomes ``Aa,``), and how
recently it occurred in the same text. The latent space is spanned by the top singular vectors of the
labelled sample's TF-IDF matrix. The sample embeddings are broadcast, and each document is compared with
all of them by exact cosine similarity, in blocks and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from boughline.llm.rows import select_identity_and_text, sample_labelled_docs
from boughline.llm.tasks import WordCache, TokenizedTexts, filter_texts, map_texts

SAMPLE_SIZE = 8192
DIMENSIONS = 48
NEIGHBOURS = 9
SHARPNESS = 16
THRESHOLD = 0.3

_SPELLINGS, _SHAPES, _RECENCIES = 736, 256, 32
NUM_TERMS = _SPELLINGS + _SHAPES + _RECENCIES
_SHAPE_RULES = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
_TEXTS_PER_BLOCK = 256


@dataclass(frozen=True)
class QualityModel:
    """The projection from term counts to the latent space, with the training sample's unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Return an L2-normalized embedding for each row of term counts."""
        return _normalize_rows(np.sqrt(counts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the fraction of each vector's neighbours with label 1, weighted by a power of cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        rows, columns = np.nonzero(
            (similarities >= np.partition(similarities, kth)[:, [kth]])
            & (similarities > 0)
        )
        weights = similarities[rows, columns].astype(float) ** SHARPNESS
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[columns], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )


class TermCounter:
    """Counts the hashed terms of texts within one task."""

    def __init__(self) -> None:
        self._terms_of = WordCache(_encode_spelling_and_shape)

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield matrices with one row of ``NUM_TERMS`` counts per text, in blocks of a few hundred texts."""
        words = TokenizedTexts.of(texts)
        doc_indices = words.owners()
        shapes, spellings = np.divmod(
            self._terms_of(words.distinct).to_numpy()[words.indices], _SPELLINGS
        )
        terms = np.stack(
            [
                spellings,
                _SPELLINGS + shapes,
                _SPELLINGS + _SHAPES + _compute_recency(words.indices, doc_indices),
            ]
        )
        for start in range(0, len(texts), _TEXTS_PER_BLOCK):
            count = min(_TEXTS_PER_BLOCK, len(texts) - start)
            word_slice = slice(words.offsets[start], words.offsets[start + count])
            flat_indices = (doc_indices[word_slice] - start) * NUM_TERMS + terms[
                :, word_slice
            ]
            yield np.bincount(
                flat_indices.ravel(), minlength=count * NUM_TERMS
            ).reshape(count, NUM_TERMS).astype(np.float32)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on the full text of up to ``sample_size`` documents listed in ``labels`` (``doc_id``, ``label``).

    ``sample_size`` bounds the data collected to the driver (4 KB per document) and broadcast
    (``dimensions`` values per document).
    """
    counter = TermCounter()

    def count_terms(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [row.tobytes() for block in counter.blocks(texts) for row in block],
                pa.binary(),
            )
        ]

    sample = map_texts(
        sample_labelled_docs(docs, labels, sample_size), count_terms, "counts binary"
    )
    rows = sorted(sample.select("doc_id", "label", "counts").collect())
    counts = np.frombuffer(b"".join(row.counts for row in rows), np.float32).reshape(
        -1, NUM_TERMS
    )
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tfidf = _normalize_rows(np.sqrt(counts) * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(rows))]
    sample_labels = np.array([row.label for row in rows])
    return QualityModel(
        idf[:, None] * components, _normalize_rows(tfidf @ components), sample_labels
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each row's ``identity``, ``doc_id`` and a ``score`` between 0 and 1, based only on its full text.

    All training examples tied with the k-th nearest neighbour are included in the vote. Null text is
    treated as empty, and text without words is scored as a single empty word. Text with no similar
    examples gets the sample's positive label rate, or 0.5 if there were no labels. Duplicate rows and
    null ids are preserved, and empty input returns no rows.
    """
    scorer = _make_scorer(docs.sparkSession, model, neighbours)
    scores = map_texts(
        select_identity_and_text(docs), lambda texts: [scorer(texts)], "score double"
    )
    return scores.select("identity", "identity.doc_id", "score")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving all columns. Runs in one scan without a shuffle."""
    scorer = _make_scorer(docs.sparkSession, model, NEIGHBOURS)
    return filter_texts(docs, lambda texts: scorer(texts) >= threshold)


def _make_scorer(
    spark: SparkSession, model: QualityModel, neighbours: int
) -> Callable[[pa.Array], np.ndarray]:
    model_bc = spark.sparkContext.broadcast(model)
    counter = TermCounter()

    def score_texts(texts: pa.Array) -> np.ndarray:
        scores = [
            model_bc.value.vote(model_bc.value.embed(block), neighbours)
            for block in counter.blocks(texts)
        ]
        return np.concatenate(scores)

    return score_texts


def _encode_spelling_and_shape(words: pa.Array) -> pa.Array:
    shapes = words
    for pattern, symbol in _SHAPE_RULES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_terms = _hash_to_buckets(shapes.dictionary, _SHAPES)[
        shapes.indices.to_numpy()
    ]
    return pa.array(
        shape_terms * _SPELLINGS + _hash_to_buckets(pc.utf8_lower(words), _SPELLINGS)
    )


def _hash_to_buckets(strings: pa.Array, num_buckets: int) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (np.fromiter(map(crc32, encoded), np.uint32) % num_buckets).astype(np.int32)


def _compute_recency(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in its text, or 0 if there is none."""
    sorted_ids, positions = np.divmod(
        np.sort(word_ids.astype(np.int64) * len(word_ids) + np.arange(len(word_ids))),
        len(word_ids),
    )
    is_repeat = (sorted_ids[1:] == sorted_ids[:-1]) & (
        doc_indices[positions[1:]] == doc_indices[positions[:-1]]
    )
    recency = np.zeros(len(word_ids), np.int32)
    recency[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return recency


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
