"""Shared helpers for Arrow tasks: size-bounded text batches, word tokenization, and a per-word result cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 << 20
MEMO_BYTES = 24 << 20


def configure_workers(spark: SparkSession) -> None:
    """Configure Python workers to import this library from the driver's path and to release freed memory.

    That path works on a single machine or when all nodes share an install location; otherwise use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    # Arrow's own allocator would retain its peak memory, on top of NumPy's, for the lifetime of the worker.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    python_paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, python_paths))
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this library importable on the workers."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with the columns ``func`` computes from it."""
    added_schema = StructType.fromDDL(schema)

    def transform_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *func(batch["text"])],
                [*passthrough.schema.names, *added_schema.names],
            )

    return map_batches(
        df, transform_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose ``text`` satisfies ``predicate``, treating null as empty. Only ``text`` is sent to Python."""

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0, bool), *(predicate(batch["text"]) for batch in slices)]
            )
        )

    configure_workers(df.sparkSession)
    return df.filter(is_accepted(F.coalesce("text", F.lit(""))))


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of ``text`` to bound task memory."""
    for batch in batches:
        for chunk in slices_within_budget(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[chunk]
            pa.default_memory_pool().release_unused()


def slices_within_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices costing at most ``budget``. An item over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Blank text produces a single empty word."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WordCache:
    """Memoizes an expensive per-word function, using at most ``MEMO_BYTES``.

    When full, the cache evicts its newer half, since a corpus's frequent words tend to be seen first.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self._function = func
        empty_array = pa.array([], pa.string())
        self._known = pa.record_batch({"word": empty_array, "value": func(empty_array)})

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's value for each of ``words``, which must be distinct."""
        input_indices = (
            pc.index_in(self._known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        cache = pa.concat_batches(
            [
                self._known,
                pa.record_batch(
                    {"word": cache_misses, "value": self._function(cache_misses)}
                ),
            ]
        )
        values = cache["value"].take(cache_indices)
        while cache.nbytes > MEMO_BYTES:
            cache = cache[: len(cache) // 2]
        self._known = cache
        return values
